import random

import pytest

from rollcall.llm.mixing import apportion, mix, mixed_documents, source_targets


def targets(sizes):
    """Targets by sharing again and again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        out = {s: 2 * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if s not in full and out[s] >= 2 * sizes[s]}
        if not above:
            return out
        full |= above


def test_targets_and_highest_quotients(spark):
    r = random.Random(2)
    for sizes in ({"a": 10, None: 5000, "é": 0, "B": 70, "b": 900}, {f"s{i}": r.randrange(1, 9000) for i in range(37)}):
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        want = targets(sizes)
        rows = apportion(source_targets(df), 64).collect()
        for row in rows:
            assert row.target == pytest.approx(want[row.source])
        quotients = sorted(((t / (2 * k + 1), s or "") for s, t in want.items() for k in range(400)), reverse=True)
        quotas = {s or "": 0 for s in want}
        for _, s in quotients[:round(sum(want.values()) / 64)]:
            quotas[s] += 1
        assert {r.source or "": r.quota for r in rows} == quotas


def test_taken_words(spark):
    r = random.Random(4)
    rows = [(i, r.choice(["x", "x", "x", "y", None, "Z"]), " ".join(["w"] * r.choice([0, 1, 30, 500, 9000])), 1) for i in range(300)]
    rows += [(900, "y", None, 1), (901, "y", "  \n\t a", 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(5)
    out = mix(df).collect()
    assert len(out) == len(rows) and sorted(out) == sorted(mix(df.repartition(3)).collect())
    by = {}
    for o in out:
        assert 0 <= o.taken <= 2 * o.size
        assert sum(p.end_word - p.first_word for p in o.parts) == o.size
        by.setdefault((o.source or "", o.target), []).append(o.taken)
    for (_, target), taken in by.items():
        assert abs(sum(taken) - target) <= 130
    texts = mixed_documents(df)
    assert texts.columns == df.columns
    assert sum(len((t.text or "").split()) for t in texts.collect()) == sum(o.taken for o in out) - sum(o.taken for o in out if o.doc_id == 901) + sum(len(t.text.split()) for t in texts.where("doc_id = 901").collect())


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []


def test_repeated_and_missing_ids_and_clashing_names(spark):
    rows = [(1, "a", "one two three", 5, 6), (1, "a", "four", 5, 6), (None, "a", "five six", 5, 6), (None, None, "seven eight nine ten", 5, 6), (2, "a", None, 5, 6)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, parts int, `size.x` int")
    out = mixed_documents(df, share=2.0, block_words=1)
    assert out.columns == df.columns
    assert sorted(r.text for r in out.collect()) == sorted(t for _, _, t, *_ in rows if t for _ in range(2))
