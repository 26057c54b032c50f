import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import repeated_passages
from rollcall.llm.repeated_passages import LENGTH, without_repeats
from rollcall.llm.sorted_runs import blocks, cut, decode, joined, merge, shared_prefix


def brute(texts):
    """Kept bytes and removed runs of texts in order."""
    seen, out = set(), []
    for text in texts:
        hit = bytearray(len(text))
        for at in range(len(text) - LENGTH + 1):
            stretch = text[at : at + LENGTH]
            if stretch in seen:
                hit[at : at + LENGTH] = b"\1" * LENGTH
            seen.add(stretch)
        edges = np.flatnonzero(np.diff(np.frombuffer(bytes(hit), np.uint8), prepend=0, append=0) % 256).tolist()
        out.append((bytes(c for c, h in zip(text, hit) if not h), list(zip(edges[::2], edges[1::2]))))
    return out


def made_up_texts(n, seed=3):
    """Texts made up for the test, with copies, altered copies and shared passages."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefgé", k=r.randint(1, 9))) for _ in range(300)]
    prose = lambda k: " ".join(r.choices(words, k=k))
    line, passage, texts = prose(12)[:70], prose(60), []
    for _ in range(n):
        kind = r.random()
        if kind < 0.3 and texts:
            old = r.choice(texts).split(" ")
            for _ in range(r.choice([0, 1, 5])):
                old[r.randrange(len(old))] = r.choice(words)
            texts.append(" ".join(old))
        else:
            texts.append(" ".join([prose(r.randint(1, 80)), r.choice([line, passage, passage[: r.randint(90, 110)], ""]), prose(r.randint(1, 80))]))
    return texts


def results(df):
    return {r["row"]["doc_id"]: (bytes(r["kept"]), [tuple(x) for x in r["removed"]]) for r in df.collect()}


@pytest.mark.parametrize("run", [300, 100_000])
def test_equals_brute_force(spark, monkeypatch, run):
    """With small runs, tasks merge several ranges each."""
    monkeypatch.setattr(repeated_passages, "RUN", run)
    texts = made_up_texts(250) + ["", None, "a" * 700, "ab" * 300, "a" * 99, "x" * 100, "x" * 100, "long " + "é" * 300 + " end"]
    df = spark.createDataFrame([(i - 5, t, "clash", 1) for i, t in enumerate(texts)], "doc_id int, text string, twin string, hash int").repartition(5)
    got = results(without_repeats(df))
    want = brute([(t or "").encode() for t in texts])
    assert [got[i - 5] for i in range(len(texts))] == want


def test_ranges_and_long_texts(spark, monkeypatch):
    """Small runs make many ranges; a text of several parts repeats across their borders."""
    monkeypatch.setattr(repeated_passages, "RUN", 500)
    r = random.Random(1)
    long = "".join(r.choices("abcdefgh ", k=600_000))
    texts = [long[200_000:300_000], long, long[500_000:] + long[:99]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert list(dict(sorted(results(without_repeats(df)).items())).values()) == brute([t.encode() for t in texts])


def test_repeated_ids_nulls_and_no_rows(spark):
    a, b = "".join(map(str, range(100))), "".join(map(str, range(500, 600)))
    df = spark.createDataFrame([(1, a), (1, a), (2, a + b), (None, b), (None, None)], "doc_id long, text string")
    got = sorted((r["row"]["doc_id"] or 9, bytes(r["kept"]).decode()) for r in without_repeats(df).collect())
    assert got == [(1, a), (1, a), (2, b), (9, ""), (9, "")]
    assert without_repeats(df.where(F.lit(False))).count() == 0


def test_runs_merge_and_keep_shared_lengths():
    r = np.random.default_rng(2)
    runs = [sorted({bytes(r.choice([97, 98], r.integers(1, 12)).astype(np.uint8)) for _ in range(n)}) for n in (1, 2500, 40, 300, 7)]
    coded = [list(blocks(keys, np.arange(len(keys))[:, None], i)) for i, keys in enumerate(runs)]
    whole = [joined(c) for c in coded]
    assert [k for k, *_ in whole] == runs
    out = [(whole[run][0][at], shared) for run, at, shared in merge([w[:2] for w in whole])]
    keys = [k for k, _ in out]
    assert keys == sorted(k for keys in runs for k in keys)
    assert [s for _, s in out] == [0, *(len(os.path.commonprefix(p)) for p in zip(keys, keys[1:]))]
    bounds = [runs[1][50], runs[1][400]]
    pieces = [(n, k) for b in coded[1] for n, piece in cut(b, bounds) for k in decode(piece)[0]]
    assert [n for n, _ in pieces] == [sum(b < k for b in bounds) for k in runs[1]]
    assert shared_prefix(b"abcd", b"abxd", 1) == 2
