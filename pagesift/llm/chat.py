r"""Render conversations as training text, with a loss mask and a checked way back.

The grammar of a rendered conversation is a row of turns, each of them

    ### <role>: <text></turn>\n

The parser cuts after every ``</turn>`` and line feed, takes the role up to the first
colon, and undoes escapes. A turn is first rendered as it is. If parsing it does not give
back the same role and text (they hold marks of the template, or what looks like an
escape), its backslashes, angle brackets, number signs and colons are escaped, after
which it always does. Each rendered conversation is parsed once more as a whole and
compared with its source; ``intact`` tells the outcome.

Turns are ordered by ``turn``, then role and text; null turns come first. A null text or
role is an empty one. Repeated rows are turns of their own. Turns whose ``conv_id`` is null
form one conversation. The loss mask covers the texts of the role ``assistant``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPENING = "### "
CLOSING = "</turn>\n"
TRAINED_ROLE = "assistant"
#: Escapes. Every backslash is escaped first, so the others can be undone in any order before it.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c"))


def escaped(text: Column) -> Column:
    for sign, code in ESCAPES:
        text = F.replace(text, F.lit(sign), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for sign, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPENING), role, F.lit(": "), text, F.lit(CLOSING))


def parsed(chat: Column) -> Column:
    """The turns (role and text) of a rendered conversation."""
    # Each piece ends at a closing mark; nothing follows the last one.
    pieces = F.split(chat, CLOSING)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        colon = F.instr(piece, ": ")
        return F.struct(unescaped(F.substring(piece, F.lit(len(OPENING) + 1), colon - len(OPENING) - 1)).alias("role"),
                        unescaped(F.substring(piece, colon + 2, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``intact``.

    ``loss_spans`` holds first code point (from 1) and length of every text to train on.
    """
    source = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.select("conv_id", "turn", source.alias("said"))
    plain = rendered(F.col("said.role"), F.col("said.text"))
    safe = parsed(plain) == F.array("said")
    role = F.when(safe, F.col("said.role")).otherwise(escaped(F.col("said.role")))
    text = F.when(safe, F.col("said.text")).otherwise(escaped(F.col("said.text")))
    shown = turns.select("conv_id", "turn", "said", rendered(role, text).alias("shown"),
                         F.length(text).alias("n_chars"))
    chats = shown.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "said", "shown", "n_chars"))).alias("turns"))
    chats = chats.select("conv_id", "turns", F.array_join("turns.shown", "").alias("formatted"))

    def add_span(state: Column, turn: Column) -> Column:
        end = state["end"] + F.length(turn["shown"])
        span = F.struct((end - len(CLOSING) - turn["n_chars"] + 1).alias("start"), turn["n_chars"].alias("length"))
        trained = turn["said"]["role"] == TRAINED_ROLE
        return F.struct(end.alias("end"), F.when(trained, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return chats.select("conv_id", "formatted", F.aggregate("turns", start, add_span)["spans"].alias("loss_spans"),
                        (parsed(F.col("formatted")) == F.col("turns.said")).alias("intact"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of what a reader of the rendered conversations gets back.

    ``turns_sha256`` covers role, line feed, text and line feed of every parsed turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask.
    """
    read = formatted(turns).select("conv_id", "formatted", "intact", parsed(F.col("formatted")).alias("turns"), F.array_join(
        F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"], s["length"]))), "")
        .alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "intact")
