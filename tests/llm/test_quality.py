import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm.quality import ByteNet, held_out, train, with_scores


def made_up(n):
    """Random words; bad texts have signs on every word or repeat each word."""
    r, rows = random.Random(1), []
    for i in range(n):
        words = ["".join(r.choice("aeioulnrst") for _ in range(r.randrange(2, 9))) for _ in range(r.randrange(4, 300))]
        good = i % 4 > 0
        bad = [w + "***" for w in words] if i % 8 else [w for w in words for _ in range(6)]
        rows.append((i, " ".join(words if good else bad), int(good)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = made_up(400)
    return ByteNet.new(1).fit([t.encode() for _, t, _ in rows[:300]], np.array([q for *_, q in rows[:300]], np.float32), least_steps=250)


def test_held_out_accuracy(model):
    rows = made_up(400)[300:]
    scores = model.score([t.encode() for _, t, _ in rows])
    assert np.mean((scores >= 0.3) == [q for *_, q in rows]) >= 0.95


def test_a_score_depends_on_the_whole_text_alone(model):
    long = " ".join(t for _, t, good in made_up(400) if good).encode()
    texts = [b"", b"a", long, long + b" some*** more*** words***" * 9, b"x*** " * 9, b"\xff\x00" * 7]
    alone = [model.score([t])[0] for t in texts]
    assert np.allclose(model.score(texts), alone, atol=1e-5) and np.allclose(model.score(texts[::-1]), alone[::-1], atol=1e-5)
    assert alone[3] < alone[2] - 0.01, "the end of a long text counts"


def test_gradients(model):
    texts, labels, ones = [b"some words", b"x*** y***"], np.array([1, 0]), np.ones(2)
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := model.score(texts), 1 - s)))
    for values, slope in zip((model.embedding, model.filters, model.weights, model.bias), (g := model.gradients(texts, labels, ones))[:2] + g[3:], strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, step = values[at], 1e-2
        values[at] = old + step
        up = loss()
        values[at] = old - step
        down = loss()
        values[at] = old
        assert (up - down) / (2 * step) == pytest.approx(slope[at], rel=0.1, abs=1e-4)


def test_tables_with_odd_rows(spark):
    rows = [(i, t, "s") for i, t, _ in made_up(60)] + [(100, None, "s"), (101, "", "s"), (5, "again", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in made_up(60)] + [(100, 1), (7, None), (999, 0)], "doc_id long, quality int")
    scored = with_scores(documents, train(documents, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    for few in (labels.limit(0), labels.where("quality = 1")):
        assert with_scores(documents.limit(3), train(documents, few)).where("score >= 0.5").count() == 3
    assert with_scores(documents.limit(0), train(documents, labels.limit(0))).count() == 0
    assert 0 < labels.where(held_out()).count() < 30 and labels.where(held_out() & (F.col("doc_id") == 1)).count() in (0, 1)
