"""Chat formatting with a loss mask, in Spark expressions only.

The turns of a conversation are collected as structs and sorted; neighbouring turns
of one role merge into one block; blocks are concatenated as::

    <user>
    text</turn>
    <assistant>
    first text<and>second text</turn>

Texts and roles are escaped so that ``<`` only ever occurs in these marks: ``\\``
becomes ``\\b``, ``<`` becomes ``\\l`` and ``>`` becomes ``\\g``.  Reading is therefore
exact whatever a text holds.

NULL texts and roles count as empty.  Turns with equal numbers sort by role, then
text; a NULL number sorts first; repeated rows are repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
MERGED = "<and>"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    """Replace every character that marks use."""
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, segments) of ``turns`` (conv_id, turn, role, text).

    ``segments`` are structs of text and trained, in order: their texts joined are the
    formatted conversation (:func:`formatted_text`), and ``trained`` is the loss mask,
    true for texts of the trained role without their marks.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def pieces(t: Column, at: Column) -> Column:
        opening = F.concat(F.lit("<"), escape(t["role"]), F.lit(">\n"))
        before = F.when(at == 0, opening).when(
            F.get("turns", at - 1)["role"] == t["role"], F.lit(MERGED)
        ).otherwise(F.concat(F.lit(TURN_END), opening))
        return F.array(segment(before, F.lit(False)), segment(escape(t["text"]), t["role"] == trained_role))

    end = F.array(segment(F.lit(TURN_END), F.lit(False)))
    return sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), end).alias("segments"))


def formatted_text(segments: str | Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: str | Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def _locate(block: Column) -> Column:
    """Where the opening mark of a block ends."""
    return F.instr(block, ">\n")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, merged ones apart again."""
    blocks = F.filter(F.split(formatted, TURN_END, -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substr(b, _locate(b) + 2), MERGED, -1),
        lambda text: F.struct(
            unescape(F.substr(b, F.lit(2), _locate(b) - 2)).alias("role"), unescape(text).alias("text")
        ),
    )))


def digest_formatted(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained text, read back from formatted conversations."""
    read = conversations.select(
        "conv_id", formatted_text("segments").alias("formatted"), trained_text("segments").alias("loss")
    ).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
