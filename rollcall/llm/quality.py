"""A quality score for texts from a small convolutional network over bytes.

Learned filters slide over overlapping chunks of the whole text. They see the
bytes of a chunk and whether it repeats what stands just before. The strongest
answer of each filter anywhere in the text counts, and the answers together
give one probability. Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.words import pieces

WIDTH, STRIDE, EMBED, FILTERS = 12, 4, 8, 32
PIECE_BYTES, ROWS = 1 << 16, 512


#: How many bytes back a chunk is compared with the text before it; texts lie
#: further apart than that.
REPEATS, GAP = range(2, 40), 40


def layout(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts behind each other with room between, the first chunk of each, and which chunks begin in a text."""
    padded = [t + bytes(GAP + -len(t) % STRIDE) for t in texts]
    sizes = np.array([len(p) // STRIDE for p in padded])
    start = np.cumsum(sizes) - sizes
    ends = np.zeros(sizes.sum() + 1, np.int8)
    ends[start] = 1
    ends[start + [max(len(t) - 1, 0) // STRIDE + 1 for t in texts]] -= 1
    return np.frombuffer(b"".join([*padded, bytes(WIDTH)]), np.uint8), start, np.cumsum(ends[:-1]) > 0


def repeats(data: np.ndarray) -> np.ndarray:
    """Two columns: whether each chunk's first bytes, and the whole chunk, repeat what stands shortly before."""
    n, parts = len(data) // STRIDE, WIDTH // STRIDE
    some, whole, equal = np.zeros(n, bool), np.zeros(n - parts, bool), np.zeros(n * STRIDE, bool)
    text = data[: len(equal)] != 0
    for back in REPEATS:
        np.equal(data[back : len(equal)], data[: max(len(equal) - back, 0)], out=equal[back:])
        equal[:back] = False
        equal &= text
        here = equal.view(np.uint32) == 0x01010101
        some |= here
        whole |= here[: n - parts] & here[1 : n - parts + 1] & here[2 : n - parts + 2]
    return np.stack([some[: n - parts], whole], axis=1)


@dataclass
class ByteNet:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, seed: int) -> ByteNet:
        r = np.random.default_rng(seed)
        normal = lambda *shape, scale: r.normal(0, scale, shape).astype(np.float32)
        return cls(normal(256, EMBED, scale=0.5), normal(WIDTH * EMBED + 2, FILTERS, scale=0.15), np.zeros(FILTERS, np.float32), normal(FILTERS, scale=0.2), np.zeros(1, np.float32))

    def answers(self, data: np.ndarray, again: np.ndarray) -> np.ndarray:
        """What each filter gives for each chunk."""
        values = self.embedding[data].ravel()
        n = len(data) // STRIDE - WIDTH // STRIDE
        chunks = np.empty((n, WIDTH * EMBED + 2), np.float32)
        chunks[:, :-2] = np.lib.stride_tricks.as_strided(values, (n, WIDTH * EMBED), (STRIDE * EMBED * 4, 4))
        chunks[:, -2:] = again
        return chunks @ self.filters

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        out = np.empty(len(texts))
        for a, b in pieces(texts, PIECE_BYTES):
            data, start, own = layout(texts[a:b])
            again = repeats(data)
            best, part = np.full((b - a, FILTERS), -np.inf, np.float32), PIECE_BYTES // STRIDE
            # A long text goes through in parts, of which the best answers count.
            for first in range(0, len(data) // STRIDE - WIDTH // STRIDE, part):
                answers = self.answers(data[first * STRIDE : (first + part) * STRIDE + WIDTH], again[first : first + part])
                answers[~own[first : first + len(answers)]] = -np.inf
                inside = np.flatnonzero((start < first + len(answers)) & (np.append(start[1:], len(data) // STRIDE) > first))
                found = np.maximum.reduceat(answers, np.maximum(start[inside] - first, 0))
                best[inside] = np.maximum(best[inside], found)
            pooled = np.maximum(best + self.filter_bias, 0)
            out[a:b] = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))
        return out

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        data, start, own = layout(texts)
        again = repeats(data)
        answers = self.answers(data, again)
        answers[~own] = -np.inf
        strongest = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(start, [*start[1:], len(answers)], strict=True)])
        pooled = answers[strongest, np.arange(FILTERS)] + self.filter_bias
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ self.weights + self.bias, -30, 30))) - labels).astype(np.float32) * importance / len(texts)
        back = error[:, None] * self.weights * (pooled > 0)
        chunk = data[strongest[..., None] * STRIDE + np.arange(WIDTH)]
        inputs = np.concatenate([self.embedding[chunk].reshape(len(texts), FILTERS, -1), again[strongest]], axis=2)
        filters = np.einsum("dfk,df->kf", inputs, back).astype(np.float32)
        to_bytes = np.einsum("df,kf->dfk", back, self.filters[:-2]).reshape(-1, EMBED)
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, chunk.ravel(), to_bytes)
        return [embedding, filters, back.sum(axis=0), error @ active, error.sum(keepdims=True)]

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, least_steps: int = 500, batch: int = 48, rate: float = 0.01, seed: int = 5) -> ByteNet:
        """Adam on batches of whole texts. Without two kinds of labels, the score is their mean."""
        if len(set(labels)) < 2:
            self.weights[:] = 0
            self.bias[:] = 0.0 if not len(labels) else 6.0 * (2 * labels[0] - 1)
            return self
        # Both kinds of labels count alike, however rare one is.
        importance = np.where(labels == 1, 0.5 / np.mean(labels == 1), 0.5 / np.mean(labels != 1)).astype(np.float32)
        r, step = np.random.default_rng(seed), 0
        values = [self.embedding, self.filters, self.filter_bias, self.weights, self.bias]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        steps = max(epochs * -(-len(texts) // batch), least_steps)
        while step < steps:
            order = r.permutation(len(texts))
            for a in range(0, len(texts), batch):
                step += 1
                which = order[a : a + batch]
                now = rate * max(1 - step / steps, 0.02)
                for v, m, s, g in zip(values, mean, square, self.gradients([texts[i] for i in which], labels[which], importance[which]), strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    v -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
        return self


def train(documents: DataFrame, labels: DataFrame, sample: int = 3000, seed: int = 3) -> ByteNet:
    """Fits a network to ``labels`` (``doc_id``, ``quality``) of ``documents``.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    number; this bounds what the driver reads. Labels that are null, and
    documents without text, are not used.
    """
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = documents.join(F.broadcast(chosen.withColumnRenamed("doc_id", "labelled")), F.col("doc_id") == F.col("labelled")).where("text is not null")
    rows = sorted((r.doc_id, r.text.encode(), r.quality) for r in rows.select("doc_id", "text", "quality").collect())
    return ByteNet.new(seed).fit([t for _, t, _ in rows], np.array([q for *_, q in rows], np.float32))


def with_scores(documents: DataFrame, model: ByteNet) -> DataFrame:
    """The columns of ``documents`` as ``doc``, and ``score`` from the whole ``text``.

    The score is a probability; null and empty texts get that of an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few rows at a time: with long texts, a batch takes much memory.
            for a in range(0, len(batch), ROWS):
                doc = batch["doc"].slice(a, ROWS)
                texts = [t or b"" for t in doc.field("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([doc, pa.array(model.score(texts))], ["doc", "score"])

    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("doc"))
    return rows.mapInArrow(score, rows.withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its number is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
