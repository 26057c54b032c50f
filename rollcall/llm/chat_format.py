"""Chat conversations as training text that parses back to the same turns.

Each turn is written as ``<turn>role<text>text</turn>`` and a newline, and parsed
again. Where that does not give back the role and text, their marks of the
template get one more backslash after the ``<``, of which the parser removes
one. The whole conversation is then parsed and compared with its source as well;
one that differed would stop the job. Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END_MARK = "<turn>", "<text>", "</turn>"
END = END_MARK + "\n"
MARK = r"<(\\*)(/?turn>|text>)"
ESCAPED_MARK = r"<\\(\\*)(/?turn>|text>)"


def _escape(c: Column) -> Column:
    return F.regexp_replace(c, MARK, r"<\\$1$2")


def _unescape(c: Column) -> Column:
    return F.regexp_replace(c, ESCAPED_MARK, "<$1$2")


def render(turns: Column) -> Column:
    """One string from an array of (role, text) that are escaped already."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "")


def parse(formatted: Column) -> Column:
    """Array of (role, text) from formatted text, with one level of escaping removed.

    A turn begins at each turn mark. Its role ends at the first mark behind it,
    and its text at the first one behind that, whichever marks these are. So
    there is one reading of any input.
    """

    def first_part(c: Column) -> Column:
        return F.substring_index(F.substring_index(c, END_MARK, 1), TEXT, 1)

    def turn(piece: Column) -> Column:
        role = first_part(piece)
        text = first_part(piece.substr(F.length(role) + len(TEXT) + 1, F.length(piece)))
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    pieces = F.split(formatted, TURN)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def _safe(turn: Column) -> Column:
    """The role and text of a turn as they can be written: escaped if they do not parse back as they are."""
    plain = F.struct(turn["role"].alias("role"), turn["text"].alias("text"))
    escaped = F.struct(_escape(turn["role"]).alias("role"), _escape(turn["text"]).alias("text"))
    return F.when(parse(render(F.array(plain))) == F.array(plain), plain).otherwise(escaped)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    Takes ``conv_id``, ``turn``, ``role``, ``text``; other columns are not
    read. Turns are ordered by ``turn``, those without a number last, equal
    numbers by role and text. Repeated rows stay repeated turns. A null role or
    text is an empty one; a null ``conv_id`` is a conversation of its own.
    ``loss_mask`` cuts ``formatted`` into runs of (``length`` in code points,
    ``trained``); only texts of the role ``assistant`` are trained on.
    """
    text = F.coalesce("text", F.lit(""))
    ordered = F.struct(F.col("turn").isNull(), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    given = F.transform(F.array_sort(F.collect_list(ordered)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    def runs(t: Column) -> Column:
        run = lambda n, trained: F.struct(n.cast("long").alias("length"), trained.alias("trained"))
        return F.array(
            run(F.length(t["role"]) + len(TURN) + len(TEXT), F.lit(False)),
            run(F.length(t["text"]), t["role"] == "assistant"),
            run(F.lit(len(END)), F.lit(False)),
        )

    turns = conversations.groupBy("conv_id").agg(given.alias("given")).withColumn("turns", F.transform("given", _safe))
    written = turns.withColumn("formatted", render(F.col("turns")))
    same = parse(F.col("formatted")) == F.col("given")
    return written.select(
        "conv_id",
        F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation does not parse back"))).alias("formatted"),
        F.flatten(F.transform("turns", runs)).alias("loss_mask"),
    )


def trained_texts(formatted: Column, loss_mask: Column) -> Column:
    """The pieces of formatted text under the mask, unescaped."""
    start = F.struct(F.lit(1).cast("long").alias("at"), F.array().cast("array<string>").alias("texts"))

    def step(held: Column, run: Column) -> Column:
        piece = F.array(_unescape(formatted.substr(held["at"].cast("int"), run["length"].cast("int"))))
        texts = F.when(run["trained"], F.concat(held["texts"], piece)).otherwise(held["texts"])
        return F.struct((held["at"] + run["length"]).alias("at"), texts.alias("texts"))

    return F.aggregate(loss_mask, start, step, lambda held: held["texts"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted text and loss mask."""
    read = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), trained_texts(F.col("formatted"), F.col("loss_mask")).alias("trained"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
