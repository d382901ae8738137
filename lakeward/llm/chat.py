"""Chat formatting: one training text per conversation, with a loss mask.

A conversation's turns are sorted, and neighbouring turns of one role share a
block::

    ### user: first text<more>second text</turn>
    ### assistant: answer</turn>

Backslash, ``#`` and ``<`` inside texts and roles (and ``:`` inside roles) are
escaped, so a text can hold the template's own marks and is still read back
exactly.  Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ROLE_END, MORE, TURN_END = "### ", ": ", "<more>", "</turn>\n"

# Each control character and its escaped form; backslash is escaped first and
# restored last.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))
TEXT_ESCAPES = ESCAPES[:3]


def escape(text: Column, pairs=TEXT_ESCAPES) -> Column:
    for raw, safe in pairs:
        text = F.replace(text, F.lit(raw), F.lit(safe))
    return text


def unescape(text: Column, pairs=TEXT_ESCAPES) -> Column:
    for raw, safe in reversed(pairs):
        text = F.replace(text, F.lit(safe), F.lit(raw))
    return text


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and its ``segments``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``segments`` (text, loss) concatenate to ``formatted``; loss is true exactly
    on the texts of ``learn_role``.  Null texts and roles count as empty. Turns
    with equal numbers are ordered by role, then text, and repeated rows stay.
    A null ``conv_id`` is a conversation of its own; no rows give no rows.
    """
    said = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("_turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before, after = F.get("_turns", i - 1)["role"], F.get("_turns", i + 1)["role"]
        opening = F.concat(F.lit(BLOCK), escape(turn["role"], ESCAPES), F.lit(ROLE_END))
        return F.array(
            F.struct(F.when(before.eqNullSafe(turn["role"]), F.lit(MORE)).otherwise(opening).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learn_role).alias("loss")),
            F.struct(F.when(after.eqNullSafe(turn["role"]), F.lit("")).otherwise(F.lit(TURN_END)).alias("text"),
                     F.lit(False).alias("loss")))

    segments = talks.select("conv_id", F.flatten(F.transform("_turns", pieces)).alias("segments"))
    return segments.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were given."""
    blocks = F.filter(F.split(formatted, TURN_END, -1), lambda b: b != "")

    def texts(block: Column) -> Column:
        role = unescape(F.regexp_extract(block, "^### ([^:]*): ", 1), ESCAPES)
        body = F.regexp_replace(block, "^### [^:]*: ", "")
        return F.transform(F.split(body, MORE, -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, texts))


def read_learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")
