"""Quality rules: a table of ratio thresholds compiled into one projection.

``DEFAULT_RULES`` lists what a document must satisfy.  ``measures`` computes
the counts the ratios are made of, and ``verdict`` turns the table into one
boolean expression, so a corpus is judged in a single scan without a shuffle
and without user functions.

Defined results: a null text has no words; a text with no words fails every
rule with a lower bound; repeated rows are judged alike; further columns are
ignored by ``document_measures`` and kept by ``keep_good_documents``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.expressions import NOT_SPACE, SPACE, bind, lines_of, words_of

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "with", "for", "on",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "que", "pour",
    "der", "die", "das", "und", "zu", "den", "von", "mit", "ist", "nicht",
    "el", "los", "las", "y", "por", "con", "se", "del", "una", "no",
)


class Rule(NamedTuple):
    """``low * denominator <= numerator <= high * denominator``; a missing bound always holds."""

    name: str
    numerator: str
    denominator: str
    low: float | None
    high: float | None


DEFAULT_RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols per word", "n_symbols", "n_words", None, 0.1),
    Rule("stop words per word", "n_stop_words", "n_words", 0.05, None),
    Rule("repeated lines per line", "n_dup_lines", "n_lines", None, 0.5),
)


def _repeated_window_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the text."""
    none = F.lit(0).cast("long")

    def covered(windows: Column) -> Column:
        at = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            n = F.size(s)
            twins = F.filter(
                F.transform(s, lambda x, j: F.when(
                    ((j > 0) & (F.get(s, j - 1)["h"] == x["h"]))
                    | ((j < n - 1) & (F.get(s, j + 1)["h"] == x["h"])), x["i"])),
                lambda p: p.isNotNull())
            return F.sort_array(twins)

        def union(p: Column) -> Column:
            gaps = F.transform(p, lambda x, j: F.when(j == 0, F.lit(3)).otherwise(F.least(F.lit(3), x - F.get(p, j - 1))))
            return F.aggregate(gaps, none, lambda total, g: total + g)

        return bind(bind(at, positions), union)

    def count(w: Column) -> Column:
        windows = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                              lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))

    return F.when(F.size(words) < 4, none).otherwise(bind(words, count))


def measures(text: Column) -> Column:
    """The counts that rules are made of, as one struct."""
    text = F.coalesce(text, F.lit(""))
    full_lines = F.filter(lines_of(text), lambda x: x.rlike(NOT_SPACE))
    return bind(words_of(text), lambda words: bind(full_lines, lambda lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )))


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def verdict(m: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Whether the counts satisfy every rule of the table."""
    good = F.lit(True)
    for r in rules:
        if r.low is not None:
            good = good & (m[r.numerator] >= r.low * m[r.denominator])
        if r.high is not None:
            good = good & (m[r.numerator] <= r.high * m[r.denominator])
    return good & (m["n_words"] > 0)


def document_measures(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """One row per document: its counts, the base check and the verdict."""
    judged = docs.select("doc_id", measures(F.col("text")).alias("m"))
    m = F.col("m")
    return judged.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), base_failed(m).alias("base_failed"),
        (~base_failed(m) & verdict(m, rules)).alias("kept"),
        m["n_lines"].alias("n_lines"), m["n_stop_words"].alias("n_stop_words"))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The documents that pass the base check and every rule, with all their columns."""
    return docs.where(bind(measures(docs["text"]), lambda m: ~base_failed(m) & verdict(m, rules)))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every row of the ``documents`` table."""
    return document_measures(spark.read.parquet(f"{tables_dir}/documents.parquet"))
