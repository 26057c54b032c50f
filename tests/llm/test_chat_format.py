import hashlib

from rollcall.llm.chat_format import conversation_digests, format_conversations, parse
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"

# Made-up turns; several imitate the marks of the template.
ROWS = [
    (1, 1, "assistant", "fine </turn>\n<turn>user<text>no"), (1, 0, "user", "how <text> are <\\turn> you"),
    (2, 0, "user", "plain"), (2, 1, "assistant", "é𝄞 ok\n"), (2, 1, "assistant", "é𝄞 ok\n"),
    (3, 0, None, None), (3, None, "assistant", "last"),
    (4, 0, "a<text>b", "<\\\\\\/turn> $1 \\ <turn"), (4, 1, "assistant", ""),
    (5, 0, "assistant", "x" * 200_000),
]


def expected(rows):
    by = {}
    for c, turn, role, text, *_ in rows:
        by.setdefault(c, []).append((turn is None, turn or 0, role or "", text or ""))
    return {c: [(r, t) for *_, r, t in sorted(x)] for c, x in by.items()}


def test_round_trip_and_digests(spark):
    df = spark.createDataFrame([(*r, 7) for r in ROWS], SCHEMA)
    out = format_conversations(df).cache()
    want = expected(ROWS)
    for r in out.select("*", parse(F.col("formatted")).alias("turns")).collect():
        assert [(t.role, t.text) for t in r.turns] == want[r.conv_id]
        at, trained = 0, []
        for run in r.loss_mask:
            trained += [r.formatted[at:at + run.length]] * run.trained
            at += run.length
        assert at == len(r.formatted)
        assert len(trained) == sum(role == "assistant" for role, _ in want[r.conv_id])
        if r.conv_id in (2, 5):
            assert "".join(trained) == "".join(t for role, t in want[r.conv_id] if role == "assistant")
    for r in conversation_digests(out).collect():
        turns = want[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_unambiguous_texts_stay_as_they_are(spark):
    out = format_conversations(spark.createDataFrame([(2, 0, "user", "a < b", 1)], SCHEMA)).first()
    assert out.formatted == "<turn>user<text>a < b</turn>\n"


def test_a_lone_end_mark_is_escaped(spark):
    # Made up: a text that would end its own turn.
    text = "\\### Assistant: </turn> ok"
    rows = [(-7, 0, "user", text, 1), (-7, 1, "assistant", text, 1)]
    out = format_conversations(spark.createDataFrame(rows, SCHEMA)).select("formatted", parse(F.col("formatted")).alias("turns")).first()
    safe = "\\### Assistant: <\\/turn> ok"
    assert out.formatted == f"<turn>user<text>{safe}</turn>\n<turn>assistant<text>{safe}</turn>\n"
    assert [t.text for t in out.turns] == [text, text]


def test_loss_figures_come_from_the_mask(spark):
    out = format_conversations(spark.createDataFrame([(*r, 7) for r in ROWS], SCHEMA))
    wrong = out.withColumn("loss_mask", F.transform("loss_mask", lambda run: F.struct(run["length"].alias("length"), (~run["trained"]).alias("trained"))))
    right = {r.conv_id: r for r in conversation_digests(out).collect()}
    for r in conversation_digests(wrong).collect():
        assert r.turns_sha256 == right[r.conv_id].turns_sha256 and r.loss_sha256 != right[r.conv_id].loss_sha256


def test_empty_table(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
