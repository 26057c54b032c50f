import hashlib

import pytest

from rollcall.llm.manifest import with_proofs
from rollcall.llm.open_tree import FANOUT, OpenTree, joint_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, proof string, other string"


def whole_tree(nodes):
    """Root and siblings of each node, level by level over the whole list."""
    found, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            run, k = nodes[p // FANOUT * FANOUT :][:FANOUT], p % FANOUT
            found[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            place[i] = p // FANOUT
        nodes = [joint_digest("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return nodes[0], found


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 255, 256, 257, 4096, 4097])
def test_appending_gives_the_witnesses_of_the_whole_tree(n):
    digests = [joint_digest(str(i)) for i in range(n)]
    tree = OpenTree()
    members = [tree.append(d) for d in digests]
    root, witnesses = whole_tree(digests)
    assert tree.close().digest == root
    assert [m.witness() for m in members] == witnesses


def digest_of(row):
    marked = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return hashlib.sha256("".join(marked).encode()).hexdigest()


def check(spark, rows):
    got = with_proofs(spark.createDataFrame(rows, SCHEMA), {"text": "other"}).collect()
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, digest_of(r))) for s in sources}
    trees = [whole_tree([digest_of(r) for r in of[s]]) for s in sources]
    root, above = whole_tree([t[0] for t in trees])
    wanted = []
    for source, (subroot, witnesses), upper in zip(sources, trees, above, strict=True):
        for row, witness in zip(of[source], witnesses, strict=True):
            folded = digest_of([*row[:4], row[6]])
            for left, right in witness + upper:
                folded = joint_digest(left + folded + right)
            wanted.append((row[0], digest_of(row), subroot, root, witness + upper, folded, folded == root))
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof], r.folded_root, r.verified) for r in got]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_odd_documents(spark):
    # Made-up rows: nulls everywhere, equal rows and numbers, a long text, a source of many.
    rows = [
        (1, None, None, None, None, "x", None), (None, "b", "en", 1, "", "x", ""), (None, None, "en", 2, "é", "x", "e"), (7, "é", "en", 3, "A", "x", "a"),
        (7, "é", "en", 3, "A", "x", "A"), (7, "é", "de", 3, "B" * 300_000, "x", "B"), (2, "", "", 0, "1:", None, "1:"), (-3, "Z", "-", -1, "-", "x", "-"),
        *((i, "many", "en", i, f"text {i}", "x", f"text {i}" if i % 3 else "changed") for i in range(300)),
    ]
    check(spark, rows)


def test_a_source_of_several_blocks(spark):
    check(spark, [(i, "s" if i % 5000 else None, "en", i, str(i), "x", str(i)) for i in range(4400)])


def test_one_document_and_none(spark):
    check(spark, [(5, "s", "en", 1, "a", "x", "b")])
    assert with_proofs(spark.createDataFrame([], SCHEMA)).collect() == []
