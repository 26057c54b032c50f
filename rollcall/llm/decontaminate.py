"""Finds and removes passages of evaluation sets in training documents.

The phrases of a benchmark are its windows of consecutive words. Each shard
of documents gets an FM-index over its words, the phrases are searched in it
backwards, and the places where they occur are merged into spans to remove.
Before the index is built, words that no phrase could cover are left out:
those with no neighbour that also follows them somewhere in the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.fm_index import FMIndex
from rollcall.llm.words import words

#: Text that makes up one shard and one index.
SHARD_BYTES = 4 << 20
SPAN = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("start_byte", pa.int64()), ("end_byte", pa.int64())])


@dataclass
class Phrases:
    """The distinct windows of a set of items, by length, in numbers for words."""

    vocabulary: np.ndarray  # sorted hashes; the place of a hash plus 2 is its symbol
    seen: np.ndarray  # by the top bits of a hash: may be in the vocabulary
    pairs: np.ndarray  # sorted keys of words that follow each other
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # windows; start in and list of their items
    items: list[str]

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], n: int) -> Phrases:
        hashes, _, _, counts = words([(t or "").encode() for _, t in items])
        vocabulary, symbols = np.unique(hashes, return_inverse=True)
        symbols = symbols.astype(np.int64) + 2
        item = np.repeat(np.arange(len(items)), counts)
        seen = np.zeros(1 << 20, bool)
        seen[vocabulary >> np.uint64(44)] = True
        inner = item[1:] == item[:-1]
        pairs = np.unique((symbols[:-1] * (len(vocabulary) + 2) + symbols[1:])[inner])
        end, by_length = np.cumsum(counts), []
        for length in np.unique(np.minimum(counts[counts > 0], n)):
            start = np.concatenate([np.arange(e - c, e - length + 1) for c, e in zip(counts, end, strict=True) if min(c, n) == length])
            found, which = np.unique(symbols[start[:, None] + np.arange(length)], axis=0, return_inverse=True)
            links = np.unique(np.stack([which.ravel(), item[start]]), axis=1)
            by_length.append((found, np.searchsorted(links[0], np.arange(len(found) + 1)), links[1]))
        return cls(vocabulary, seen, pairs, by_length, [i for i, _ in items])

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 1 for words of no item."""
        out = np.ones(len(hashes), np.int64)
        if len(self.vocabulary):
            maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
            known = self.vocabulary[place] == hashes[maybe]
            out[maybe[known]] = place[known] + 2
        return out


def expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, start + count), one range after the other."""
    end = np.cumsum(count)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(start - end + count, count)


def occurrences(hashes: np.ndarray, counts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words phrases cover, and the (document, item) pairs that meet."""
    hit = np.zeros(len(hashes), bool)
    none = np.empty(0, np.int64)
    if not phrases.by_length or not len(hashes):
        return hit, none, none
    symbol, document = phrases.symbols(hashes), np.repeat(np.arange(len(counts)), counts)
    # Chains of words in which each follows the one before it in some item.
    linked = np.zeros(len(hashes) + 1, bool)
    both = np.flatnonzero((symbol[:-1] > 1) & (symbol[1:] > 1) & (document[1:] == document[:-1]))
    key = symbol[both] * (len(phrases.vocabulary) + 2) + symbol[both + 1]
    if len(phrases.pairs):
        place = np.minimum(np.searchsorted(phrases.pairs, key), len(phrases.pairs) - 1)
        linked[both[phrases.pairs[place] == key] + 1] = True
    begin = np.flatnonzero(~linked[:-1] & (symbol > 1))
    length = np.diff(np.append(np.flatnonzero(~linked[:-1]), len(hashes)))[symbol[~linked[:-1]] > 1]
    keep = length >= min(found.shape[1] for found, _, _ in phrases.by_length)
    begin, length = begin[keep], length[keep]
    if not len(begin):
        return hit, none, none
    # The text of the index: the chains, each followed by the separator 1.
    word = expand(begin, length + 1)
    last = np.cumsum(length + 1) - 1
    text = symbol[np.minimum(word, len(symbol) - 1)]
    text[last] = 1
    index = FMIndex(text)
    present = np.zeros(len(phrases.vocabulary) + 2, bool)
    present[text] = True
    docs, items, change = [none], [none], np.zeros(len(hashes) + 1, np.int64)
    for found, item_start, item_list in phrases.by_length:
        here = np.flatnonzero(present[found].all(axis=1))
        low, high = index.search(found[here])
        which = np.repeat(here, high - low)
        at = word[index.locate(expand(low, high - low))]
        np.add.at(change, at, 1)
        np.add.at(change, at + found.shape[1], -1)
        met = np.unique(np.stack([document[at], which]), axis=1)
        n = item_start[met[1] + 1] - item_start[met[1]]
        docs.append(np.repeat(met[0], n))
        items.append(item_list[expand(item_start[met[1]], n)])
    pairs = np.unique(np.stack([np.concatenate(docs), np.concatenate(items)]), axis=1)
    return np.cumsum(change)[:-1] > 0, pairs[0], pairs[1]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 32 << 20, remove: bool = False) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``documents`` (``doc_id``, ``text``, ...).

    Returns per document ``doc`` (its row), ``n_words``, ``n_hit``,
    ``spans`` (word and byte ranges to remove) and ``item_ids`` (as sorted
    strings). With ``remove``, the text in ``doc`` is already without them.
    An item shorter than ``window`` words is one phrase; one without words,
    and a null or empty text on either side, matches nothing. Repeated rows
    are judged each on its own; the order of rows does not matter.

    The benchmark is sent to every task in blocks of ``block_bytes``; a
    larger one takes a further pass over the documents for each block.
    """
    text = F.coalesce("text", F.lit(""))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), text.alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0)).alias("n")).first()["n"]
    n_blocks = max(1, -(-2 * size // block_bytes)) if size > block_bytes else 1
    doc = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("doc"))
    found = doc.withColumns({
        "n_words": F.lit(None).cast("long"), "n_hit": F.lit(0).cast("long"),
        "spans": F.expr("cast(array() as array<struct<first_word: long, end_word: long, start_byte: long, end_byte: long>>)"),
        "item_ids": F.expr("cast(array() as array<string>)"),
    })
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        phrases = documents.sparkSession.sparkContext.broadcast(Phrases.of([tuple(r) for r in rows], window))
        found = found.mapInArrow(_search(phrases, remove and block == n_blocks - 1), found.schema)
        if block < n_blocks - 1:
            found = found.checkpoint()
    return found


def _search(phrases, remove: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch["doc"].field("text").cast(pa.binary())])
            cuts = np.unique(np.searchsorted(size, np.arange(0, size[-1] if len(size) else 0, SHARD_BYTES)[1:], "left") + 1)
            for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if b > a:
                    yield _shard(batch.slice(a, b - a), phrases.value, remove)

    return search


def _shard(batch: pa.RecordBatch, phrases: Phrases, remove: bool) -> pa.RecordBatch:
    doc = batch["doc"]
    given = doc.field("text").cast(pa.binary()).to_pylist()
    texts = [t or b"" for t in given]
    hashes, starts, ends, counts = words(texts)
    hit, docs, items = occurrences(hashes, counts, phrases)
    first = np.concatenate([[0], np.cumsum(counts)])
    spans, item_ids = batch["spans"].to_pylist(), batch["item_ids"].to_pylist()
    for d in np.unique(docs):
        a, b = first[d], first[d + 1]
        old = [np.arange(s["first_word"], s["end_word"]) for s in spans[d]]
        mine = hit[a:b].copy()
        mine[np.concatenate(old).astype(np.int64) if old else []] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8)))
        spans[d] = [
            {"first_word": s, "end_word": e, "start_byte": starts[a + s], "end_byte": ends[a + e - 1]}
            for s, e in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)
        ]
        item_ids[d] = sorted({*item_ids[d], *(phrases.items[i] for i in items[np.searchsorted(docs, d) : np.searchsorted(docs, d, "right")])})
    if remove:
        kept = [_without(t, s) if s else t for t, s in zip(given, spans, strict=True)]
        fields = [pa.array(kept, pa.binary()).cast(f.type) if f.name == "text" else doc.field(f.name) for f in doc.type]
        doc = pa.StructArray.from_arrays(fields, fields=list(doc.type))
    n_hit = [sum(s["end_word"] - s["first_word"] for s in x) for x in spans]
    return pa.RecordBatch.from_arrays(
        [doc, pa.array(counts), pa.array(n_hit, pa.int64()), pa.array(spans, pa.list_(SPAN)), pa.array(item_ids, pa.list_(pa.string()))],
        ["doc", "n_words", "n_hit", "spans", "item_ids"],
    )


def _without(text: bytes, spans: list[dict]) -> bytes:
    out, at = [], 0
    for s in spans:
        out.append(text[at : s["start_byte"]])
        at = s["end_byte"]
    return b"".join([*out, text[at:]])


def remove_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with the passages they share with the benchmark cut out."""
    return find_passages(documents, benchmark, remove=True).select("doc.*")
