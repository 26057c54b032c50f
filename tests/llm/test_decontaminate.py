import random
import re

import numpy as np

from rollcall.llm.decontaminate import find_passages, remove_passages
from rollcall.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(docs, items, n=10):
    out = {}
    for i, text in docs:
        w = WORD.findall(low(text))
        hit, met = set(), set()
        for item, t in items:
            v = WORD.findall(low(t))
            k = min(n, len(v))
            for p in {tuple(v[j:j + k]) for j in range(len(v) - k + 1)} if v else ():
                for a in range(len(w) - k + 1):
                    if tuple(w[a:a + k]) == p:
                        hit.update(range(a, a + k))
                        met.add(str(item))
        out[i] = (len(w), len(hit), sorted(met))
    return out


def made_up(seed):
    """Random texts over few words, so that phrases meet by copying and by chance."""
    r = random.Random(seed)
    text = lambda n: " ".join(r.choice(["a", "B", "ça", "é1", "dd", "e-f", "g."]) for _ in range(n))
    items = [(i, text(r.choice([3, 10, 14, 30]))) for i in range(8)] + [(90, None), (91, "?!"), (92, "")]
    docs = [(i, text(r.randrange(60)) + (" " + items[r.randrange(8)][1].replace("d", "D")) * (i % 3 == 0)) for i in range(60)]
    return [*docs, (100, None), (101, ""), (102, docs[0][1])], items


def test_equals_brute_force(spark):
    for seed, block in ((1, 32 << 20), (2, 200)):
        docs, items = made_up(seed)
        d = spark.createDataFrame([(*x, "s") for x in docs], "doc_id long, text string, n_words string")
        found = find_passages(d, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block)
        got = {r.doc.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
        assert got == brute(docs, items)
        assert any(x[1] for x in got.values()) and not all(x[1] for x in got.values())


def test_removal_leaves_the_rest(spark):
    phrase = " ".join(f"w{i}" for i in range(12))
    d = spark.createDataFrame([(1, f"Before it, {phrase.upper()}! After ít."), (2, "clean"), (3, None)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in remove_passages(d, spark.createDataFrame([(1, phrase)], "item_id long, text string")).collect()}
    assert out == {1: "Before it, ! After ít.", 2: "clean", 3: None}


def test_empty_tables(spark):
    d, b = "doc_id long, text string", "item_id long, text string"
    assert find_passages(spark.createDataFrame([], d), spark.createDataFrame([(1, "x")], b)).collect() == []
    assert find_passages(spark.createDataFrame([(1, "x y")], d), spark.createDataFrame([], b)).first().n_hit == 0


def test_index_finds_every_place():
    r = np.random.default_rng(3)
    text = np.concatenate([r.integers(1, 6, 400), np.full(50, 2)])
    index = FMIndex(text)
    for n in (1, 2, 5):
        patterns = np.array([text[i:i + n] for i in range(0, 440, 7)])
        low, high = index.search(patterns)
        for p, a, b in zip(patterns, low, high, strict=True):
            assert sorted(index.locate(np.arange(a, b))) == [i for i in range(len(text) - n + 1) if (text[i:i + n] == p).all()]
