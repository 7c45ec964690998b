"""Chat conversations as training text with a loss mask.

Turns are collected per conversation, sorted, merged where neighbours share a
role, and written with this template::

    <|role|>user<|text|>first text<|next|>second text<|end|>

``<|next|>`` parts the texts of merged turns.  Inside texts and roles, control
strings are broken up by a backslash after their first character and
backslashes are doubled, so a text can hold any control string and is read back
unchanged.  Loss falls on the texts of assistant turns only.

All work is done by Spark expressions.  A null text or role counts as empty.
Turns sort by number, a null number first, then by role and text, so repeated
rows give repeated turns.  Rows without a conversation id form one conversation.
A formatted conversation is one value, so its turns meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings of this template and of other common ones.
CONTROL = r"<\||\[/?INST\]|</?s>|<</?SYS>>|<(?:start|end)_of_turn>"

LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, rf"(?={CONTROL})(.)", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def merged(turns: Column) -> Column:
    """Runs of neighbouring turns with one role: ``role`` and ``texts``."""
    starts = F.filter(F.sequence(F.lit(1), F.size(turns)), lambda i: (i == 1) | (
        F.element_at(turns, i).role != F.element_at(turns, F.greatest(i - 1, F.lit(1))).role))
    return F.transform(F.arrays_zip(starts.alias("start"), F.concat(
        F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))),
        F.array(F.size(turns) + 1)).alias("stop")), lambda run: F.struct(
            F.element_at(turns, run.start).role.alias("role"),
            F.transform(F.slice(turns, run.start, run.stop - run.start),
                        lambda t: t.text).alias("texts")))


def segments(runs: Column) -> Column:
    """The pieces of the formatted text, each with its loss flag."""
    def piece(text: Column | str, loss: Column | bool) -> Column:
        return F.struct((text if isinstance(text, Column) else F.lit(text)).alias("text"),
                        (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    return F.flatten(F.transform(runs, lambda run: F.concat(
        F.array(piece(F.concat(F.lit("<|role|>"), run.role, F.lit("<|text|>")), False)),
        F.flatten(F.transform(run.texts, lambda text, i: F.concat(
            F.when(i > 0, F.array(piece("<|next|>", False)))
            .otherwise(F.array().cast("array<struct<text:string,loss:boolean>>")),
            F.array(piece(text, run.role == LEARNED_ROLE))))),
        F.array(piece("<|end|>", False)))))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` (the whole text) and
    ``segments`` (the same text in pieces, each with a ``loss`` flag)."""
    turn = F.struct(F.col(turn_col).alias("turn"),
                    escaped(F.coalesce(role_col, F.lit(""))).alias("role"),
                    escaped(F.coalesce(text_col, F.lit(""))).alias("text"))
    grouped = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.collect_list(turn).alias("turns"))
    runs = grouped.select("conv_id", F.sort_array("turns").alias("turns")).select(
        "conv_id", merged(F.col("turns")).alias("runs"))
    return runs.select("conv_id", segments(F.col("runs")).alias("segments")).select(
        F.col("conv_id").alias(conv_col),
        F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, in order, as ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, r"<\|role\|>"), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        halves = F.split(block, r"<\|text\|>")
        texts = F.split(F.regexp_replace(halves[1], r"<\|end\|>", ""), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(
            unescaped(halves[0]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from them."""
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss),
                                       lambda s: unescaped(s.text)), "")
    return chats.select("conv_id", turns.alias("turns"), learned.alias("learned"),
                        F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
