import math

import numpy as np

from rollcall.llm.embedding_links import embedding_links, learn_codes, near_cells
from tests.llm.test_near_duplicates import classes


def brute(rows):
    ok = {i: np.array(v, float) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    cos = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for a in ok for b in ok if a < b and cos(ok[a], ok[b]) >= 0.9]
    of = classes(links, [i for i, *_ in rows])
    return {i: (sum(i in x for x in links), of[i], of[i] == i) for i, *_ in rows}, links


def made_up(size, n, seed=1):
    r, rows = np.random.default_rng(seed), []
    for g in range(n):
        v = r.normal(size=size)
        for _ in range(r.choice([1, 1, 2, 12])):
            rows.append((int(1000 - len(rows)), (v + r.normal(size=size) * r.choice([0, 0.02, 0.1])).tolist()))
    return rows


def test_equals_brute_force(spark):
    rows = made_up(64, 60)
    v = rows[0][1]
    rows += [(1, None), (2, [0.0] * 64), (3, [math.nan, *v[1:]]), (4, [None, *v[1:]]), (5, []), (6, [x * 3 for x in v]), (7, v), (8, v), (9, [math.inf, *v[1:]])]
    df = spark.createDataFrame([(*x, 5) for x in rows], "vec_id long, embedding array<double>, kept int").repartition(3)
    want, _ = brute(rows)
    for part, place in ((2048, 256), (5, 256), (2048, 8)):
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links(df, part_rows=part, place_rows=place).collect()} == want


def test_recall_near_the_threshold(spark):
    r, rows = np.random.default_rng(2), []
    for i in range(400):
        a, b = np.linalg.qr(r.normal(size=(96, 2)))[0].T
        rows += [(2 * i, a.tolist()), (2 * i + 1, (0.905 * a + math.sqrt(1 - 0.905**2) * b).tolist())]
    out = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert out.where("n_links > 0").count() / 800 >= 0.9


def with_common_direction(pairs, seed=3):
    """Vectors in pairs at a cosine of 0.905; unrelated ones have about 0.5."""
    r, size = np.random.default_rng(seed), 96
    common = np.eye(size)[0]
    out = []
    for _ in range(pairs):
        a, b = np.linalg.qr(np.column_stack([common, r.normal(size=(size, 2))]))[0].T[1:]
        out += [common + a, common + 0.81 * a + math.sqrt(1 - 0.81**2) * b]
    return np.array(out) / math.sqrt(2)


def test_recall_with_a_common_direction(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(with_common_direction(1500))]
    out = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), place_rows=64)
    assert out.where("n_links = 1").count() / 3000 >= 0.9
    assert out.where("n_links > 1").count() == 0


def test_compared_pairs_grow_with_the_input(spark):
    compared = []
    for n in (1000, 4000):
        vectors = with_common_direction(n)
        items = spark.createDataFrame([(i.to_bytes(16), v.tobytes()) for i, v in enumerate(vectors)], "key binary, vector binary")
        cells, near = near_cells(items, learn_codes(vectors, len(vectors), 0.9, 64), 96, 2048)
        assert cells.groupBy("cell").count().where("count > 4").count() == 0
        compared.append(near.count() + cells.count())
    assert compared[1] < 6 * compared[0]


def test_small_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert embedding_links(spark.createDataFrame([], schema)).collect() == []
    assert [tuple(r) for r in embedding_links(spark.createDataFrame([(4, [1.0, 0.0]), (4, [1.0, 0.0])], schema)).collect()] == [(4, 1, 4, True)] * 2
