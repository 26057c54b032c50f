import random

from rollcall.llm.near_duplicates import near_duplicates, without_near_duplicates
from rollcall.llm.pairs import components


def classes(links, nodes):
    of = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def brute(rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    of = classes(links, sets)
    return {i: (of[i], sum(i in x for x in links)) for i in sets}


def made_up():
    """Random texts, copies, and chains of copies with ever more words changed."""
    r = random.Random(9)
    word = lambda: f"w{r.randrange(500)}"
    rows, i = [], 1000
    for _ in range(12):
        text = [word() for _ in range(r.choice([3, 6, 80, 300]))]
        for _ in range(r.choice([2, 9, 30])):
            i -= r.randrange(1, 4)
            rows.append((i, " ".join(text)))
            for _ in range(r.choice([0, 0, 1, 3])):
                text[r.randrange(len(text))] = word()
    return [*rows, (1, None), (2, ""), (3, " "), (4, "One"), (5, "one"), (6, "one two")]


def test_equals_brute_force(spark):
    rows = made_up()
    df = spark.createDataFrame([(*x, 0) for x in rows], "doc_id long, text string, class_id int").repartition(4)
    want = brute(rows)
    assert len({v[0] for v in want.values()}) < len(rows) - 40
    for settings in ({}, {"part_rows": 7, "part_bytes": 9000}):
        assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(df, **settings).collect()} == want
    assert {r.doc_id for r in without_near_duplicates(df).collect()} == {i for i, (c, _) in want.items() if i == c}


def test_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text), (7, text), (7, "something else"), (8, text + " more"), (9, "something else")]
    out = sorted(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [tuple(r) for r in out] == [(7, 7, 1), (7, 7, 2), (7, 7, 2), (8, 7, 2), (9, 7, 1)]


def test_components_of_chains_and_hubs(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(1000, i) for i in range(200, 260)] + [(r.randrange(300, 400), r.randrange(300, 400)) for _ in range(60)]
    got = {x.node: x.component for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == classes(links, nodes)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents_without_an_id_stay(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, text), (3, text), (4, text + " more"), (5, "another text")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(df).select("doc_id", "class_id", "n_links").collect()} == {(None, None, 0), (3, 3, 1), (4, 3, 1), (5, 5, 0)}
    assert sorted(r.doc_id or 0 for r in without_near_duplicates(df).collect()) == [0, 0, 3, 5]
