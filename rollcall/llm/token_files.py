"""Texts as token ids in compressed shards, readable from any document on.

Documents are sorted by ``doc_id`` across the shards. A shard is a row of a
Parquet table: its number, how many ids it holds, its documents with the ids
of each, and all ids packed by a grammar (``rollcall.llm.repair``). Spark's
writer puts a file in place only when its task has ended, so lost executors
leave no partial shards.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm.repair import Packed, pack
from rollcall.llm.words import pieces

SHARD = "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, ids binary"
SHARD_SCHEMA = pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("ids", pa.binary())])
SHARD_BYTES = 4 << 20
#: Distinct words kept with their ids, about 150 bytes each.
KNOWN_WORDS = 500_000
#: Words that the tokenizer encodes in one call; what it returns takes far more memory than the ids.
WORDS_AT_ONCE = 2000
#: Such a vocabulary parts a letter from a sign behind it, but for apostrophes.
SIGN_AFTER_LETTER = r"(\p{Ll})([!-&(-/:-@\[-`{}~])"


class Encoder:
    """Token ids of many texts by a tokenizers file, without special tokens.

    Vocabularies that lower-case and drop white space give a word the same
    ids wherever it stands. Their texts are cut at white space and between a
    letter and a sign, and each distinct part is encoded once. Other vocabularies get whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one = lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        self.by_word = one("Ab c,.\n\tD") == [*one("ab"), *one("c"), *one(",."), *one("d")]
        # Such texts must not be cut inside the strings of special tokens.
        special = pa.array([t.content for t in self.tokenizer.get_added_tokens_decoder().values()], pa.string())
        self.by_word &= pc.replace_substring_regex(special, SIGN_AFTER_LETTER, r"\1 \2").equals(special)
        # A plain word passes such a tokenizer's first steps unchanged.
        self.plain = self.by_word and [t.id for t in self.tokenizer.model.tokenize("abd")] == one("abd")
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.start = array("I"), array("q", [0])

    def _keep(self, words: list[str]) -> None:
        """Forgets all words but these: common ones are among those of any few texts."""
        known, ids, start = self.known, self.ids, self.start
        self.clear()
        for word in words:
            if (number := known.get(word)) is not None:
                self.known[word] = len(self.start) - 1
                self.ids.extend(ids[start[number] : start[number + 1]])
                self.start.append(len(self.ids))

    def _learn(self, parts: list[str]) -> None:
        start, more, tokenize = self.start, [], self.tokenizer.model.tokenize
        for part in parts:
            if self.plain and part.isascii() and part.isalpha():
                self.known[part] = len(start) - 1
                self.ids.extend([t.id for t in tokenize(part)])
                start.append(len(self.ids))
            else:
                more.append(part)
        for a in range(0, len(more), WORDS_AT_ONCE):
            some = more[a : a + WORDS_AT_ONCE]
            for part, coded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.known[part] = len(start) - 1
                self.ids.extend(coded.ids)
                start.append(len(self.ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        if not self.by_word:
            coded = [x.ids for x in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for x in coded for i in x], np.uint32), np.array([len(x) for x in coded], np.int64)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), SIGN_AFTER_LETTER, r"\1 \2"))
        flat = split.flatten().dictionary_encode()
        words = flat.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self._keep(words)
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        known = self.known
        start, number = np.frombuffer(self.start, np.int64), np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        first, count = start[number], (start[number + 1] - start[number]) if len(number) else number
        word = flat.indices.to_numpy()
        end = np.concatenate([[0], np.cumsum(count[word])])
        # Each word's place in the known ids, less its place in the result.
        place = np.repeat(first[word] - end[:-1], count[word])
        place += np.arange(end[-1])
        ids = np.frombuffer(self.ids, np.uint32)[place] if len(place) else np.empty(0, np.uint32)
        return ids, np.diff(end[split.offsets.to_numpy() - split.offsets[0].as_py()])


@cache
def encoder_of(path: str) -> Encoder:
    # A task has one core; further threads of the tokenizer would only hold memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of ``documents`` (``doc_id``, ``text``, ...) to ``path``.

    ``tokenizer`` is the path of a tokenizers file on every machine. Each
    text is followed by ``end_id``; a null or empty text is that id alone.
    Rows with the same ``doc_id`` stand together, ordered by text; a null
    ``doc_id`` comes first. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words known so far serve the worker's later tasks.
        encoder = encoder_of(tokenizer)
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = [range(n) for n in pc.binary_length(batch["text"]).to_pylist()]
            for a, b in pieces(sizes, SHARD_BYTES):
                ids, counts = encoder.encode(batch["text"].slice(a, b - a))
                end = np.cumsum(counts + 1) - 1
                out, text = np.full(len(ids) + len(end), end_id, np.uint32), np.ones(len(ids) + len(end), bool)
                text[end] = False
                out[text] = ids
                yield pa.RecordBatch.from_pydict({
                    "shard": [shard], "n_tokens": [len(out)], "doc_ids": [batch["doc_id"].slice(a, b - a).to_pylist()],
                    "doc_tokens": [(counts + 1).tolist()], "ids": [pack(out)],
                }, schema=SHARD_SCHEMA)
                shard += 1

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``.

    ``start`` counts the ids of all documents before it. ``ids`` are
    little-endian unsigned 32-bit numbers, or null without ``with_ids``.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, _, doc_ids, counts, data = (batch[i][row] for i in range(5))
                raw = memoryview(Packed(data.as_py()).read().astype("<u4").tobytes())
                counts = np.array(counts.as_py(), np.int64)
                end = np.cumsum(counts)
                own = [raw[4 * a : 4 * b] for a, b in zip((end - counts).tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard.as_py()] * len(own), pa.int64()), pa.array(doc_ids.as_py(), pa.int64()), pa.array(end - counts), pa.array(counts),
                    pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array([bytes(x) if with_ids else None for x in own], pa.binary()),
                ], ["shard", "doc_id", "place", "n_tokens", "ids_crc32", "ids"])

    shards = spark.read.schema(SHARD).parquet(path)
    documents = shards.mapInArrow(decode, "shard long, doc_id long, place long, n_tokens long, ids_crc32 long, ids binary")
    # One small row per shard, so that a single window can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return documents.join(starts, "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "ids")
