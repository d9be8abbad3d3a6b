"""Line de-duplication by overlapping windows of three lines.

Every three neighbouring lines that hold words are hashed together.  A window
found more than once in the corpus stays at its first place, in order of
document id and line, and is covered everywhere else.  Covered lines are
merged per document and taken out, so a repeated block of any length goes as a
whole while single common lines stay.

Defined results: documents with fewer than three such lines stay as they are;
null text stays null; rows that repeat both id and text count as one document
and are treated alike; rows without an id come first; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.expressions import NOT_SPACE, bind, lines_of

WINDOW = 3


def _worded(lines: Column) -> Column:
    """Numbers of the lines that hold words."""
    numbers = F.transform(lines, lambda line, i: F.when(line.rlike(NOT_SPACE), i))
    return F.filter(numbers, lambda i: i.isNotNull())


def _windows(text: Column, size: int) -> Column:
    """Hashes of all windows, in order."""
    lines = F.filter(lines_of(text), lambda line: line.rlike(NOT_SPACE))
    return bind(lines, lambda x: F.transform(
        F.slice(x, 1, F.greatest(F.size(x) - (size - 1), F.lit(0))),
        lambda line, i: F.xxhash64(line, *[F.get(x, i + k) for k in range(1, size)])))


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc, text_hash, starts``: per document, the windows that occurred before."""
    seen = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash"),
                       F.posexplode(_windows(F.col("text"), size)).alias("start", "window"))
    place = F.struct("doc", "text_hash", "start")
    first = seen.groupBy("window").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    later = seen.join(first.select("window", "first"), "window").where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc", "text_hash").agg(F.collect_set("start").alias("starts"))


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``row, text, n_lines, n_removed``: each given row with its remaining text."""
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("hash"))
    covered = repeated_windows(docs, size)
    joined = given.join(covered, given["row"]["doc_id"].eqNullSafe(covered["doc"]) & (given["hash"] == covered["text_hash"]), "left")
    text = F.col("row")["text"]

    def without(lines: Column) -> Column:
        merged = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + size - 1))))
        gone = bind(_worded(lines), lambda numbers: F.transform(merged, lambda k: F.get(numbers, k)))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.struct(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n").alias("text"),
                        (F.size(lines) - F.size(left)).cast("long").alias("n_removed"))

    cleaned = F.when(F.col("starts").isNotNull(), bind(lines_of(text), without)).otherwise(
        F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_removed")))
    return joined.select("row", F.size(lines_of(text)).cast("long").alias("n_lines"), cleaned.alias("made")).select(
        "row", "made.text", "n_lines", "made.n_removed")


def keep_new_lines(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents with repeated blocks taken out of ``text``, in their own columns.

    A document of which no words are left goes; one that had none before stays.
    """
    made = remove_repeated_lines(docs, size).where((F.col("n_removed") == 0) | F.col("text").rlike(NOT_SPACE))
    return made.select(*[(F.col("text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with the text that is left and the lines taken out."""
    made = remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select(F.col("row.doc_id"), "n_lines", "n_removed", "text")
