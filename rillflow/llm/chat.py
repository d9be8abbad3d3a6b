"""Chat formatting: one training text per conversation, with its loss mask.

A conversation's rows are collected and sorted by turn.  Neighbouring turns
of one role become one message, and the messages are concatenated::

    <|turn|>user<|text|>first part<|next|>second part<|end|>
    <|turn|>assistant<|text|>answer<|end|>

Texts and roles cannot forge a mark: a backslash is put inside every ``<|``
(and one more into every ``<\\|``), which ``unescape`` takes out again.

Defined results: null text and null role count as empty; turns with equal
numbers are ordered by role and text; repeated rows are repeated turns; rows
without a conversation id form one conversation; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.expressions import bind

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"


def _literal(mark: str) -> str:
    return mark.replace("|", r"\|")


def escape(text: Column) -> Column:
    """Text in which no mark can occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that was given to ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    ``loss_mask`` has one entry per turn: how many characters of markup to
    skip, how many characters of text follow, and whether they are learnt.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(turns: Column) -> Column:
        def piece(t: Column, i: Column) -> Column:
            opens = (i == 0) | (F.get(turns, i - 1)["role"] != t["role"])
            closes = (i == F.size(turns) - 1) | (F.get(turns, i + 1)["role"] != t["role"])
            return F.struct(
                F.when(opens, F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT)).alias("head"),
                escape(t["text"]).alias("text"),
                F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("tail"),
                (t["role"] == learn_from).alias("learnt"))
        return F.transform(turns, piece)

    def assemble(p: Column) -> Column:
        text = F.array_join(F.transform(p, lambda x: F.concat(x["head"], x["text"], x["tail"])), "")
        mask = F.transform(p, lambda x, i: F.struct(
            (F.length(x["head"]) + F.when(i == 0, 0).otherwise(F.length(F.get(p, i - 1)["tail"]))).alias("skip"),
            F.length(x["text"]).alias("take"), x["learnt"].alias("learnt")))
        return F.struct(text.alias("formatted"), mask.alias("loss_mask"))

    made = grouped.select("conv_id", bind(bind(F.col("turns"), pieces), assemble).alias("made"))
    return made.select("conv_id", "made.formatted", "made.loss_mask")


def read_turns(formatted: Column) -> Column:
    """Roles and still escaped texts, in order, read from a formatted conversation."""
    messages = F.filter(F.split(formatted, _literal(END), -1), lambda m: m != F.lit(""))

    def turns(message: Column) -> Column:
        return bind(F.split(message, _literal(TEXT), -1), lambda parts: F.transform(
            F.split(F.get(parts, F.lit(1)), _literal(NEXT), -1),
            lambda text: F.struct(unescape(F.substring(F.get(parts, F.lit(0)), len(TURN) + 1, 1 << 30)).alias("role"), text.alias("text"))))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of what the formatted conversations hold, read back from them."""
    def digest(turns: Column) -> Column:
        every = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), unescape(t["text"]), F.lit("\n"))), "")
        learnt = F.array_join(F.transform(turns, lambda t, i: bind(
            F.get(F.col("loss_mask"), i),
            lambda m: F.when(m["learnt"], unescape(F.substring(t["text"], F.lit(1), m["take"]))).otherwise(F.lit("")))), "")
        return F.struct(F.size(turns).cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
                        bind(learnt, lambda x: F.struct(F.length(x).cast("long").alias("chars"),
                                                        F.sha2(x, 256).alias("sha256"))).alias("loss"))

    read = formatted.select("conv_id", "formatted", bind(read_turns(F.col("formatted")), digest).alias("d"))
    return read.select("conv_id", "d.n_turns", "d.turns_sha256", F.col("d.loss.chars").alias("loss_chars"),
                       F.col("d.loss.sha256").alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
