"""Text files as logs: numbered lines, keyed lines and JSON lines.

Files dropped into an inbox are read as a table of ``file_name`` and
``content``.  A line ends at each ``\\n`` (a ``\\r`` just before it is
removed) and positions count from 1, blank lines included.  A trailing piece
without a line end is not a line yet; it is picked up once the writer
finishes it.

:func:`ingest_new_lines` is the resumable file source: each run emits only
the lines beyond the position stored for each file name, writes them under
its run id (so a retried run replaces its own output instead of adding to
it), and then stores the new positions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.json import IS_OBJECT, with_json
from rillflow.sources.logs import read_if_written
from rillflow.sources.outputs import output_folder, write_part


def line_count(content: str = "content") -> Column:
    """Number of complete lines of a text."""
    return F.size(F.split(F.col(content), "\n", -1)) - 1


def file_lines(files: DataFrame, content: str = "content", after: str | None = None) -> DataFrame:
    """One row per complete line: the file's other columns, ``position`` and ``line``.

    ``after`` names a column with the position already read; only lines beyond it are taken.
    """
    parts = F.split(F.col(content), "\n", -1)
    read = F.lit(0) if after is None else F.col(after).cast("int")
    complete = F.slice(parts, read + 1, F.greatest(F.size(parts) - 1 - read, F.lit(0)))
    others = [c for c in files.columns if c != content]
    exploded = files.select(*others, F.posexplode(complete).alias("__pos", "__line"))
    return exploded.select(*others, (F.col("__pos") + 1 + read).cast("bigint").alias("position"),
                           F.regexp_replace(F.col("__line"), r"\r\z", "").alias("line"))


def latest_versions(files: DataFrame) -> DataFrame:
    """Each file at its highest version: file_name, content."""
    return (files.groupBy("file_name")
            .agg(F.max_by("content", "version").alias("content")))


def keyed_lines(files: DataFrame, separator: str = "|") -> DataFrame:
    """Lines split into key and value at the first separator; lines without one are dropped."""
    lines = file_lines(latest_versions(files))
    at = F.instr(F.col("line"), separator)
    return (lines.where(at > 0)
            .select("file_name", "position", F.substring_index(F.col("line"), separator, 1).alias("key"),
                    F.expr(f"substr(line, instr(line, '{separator}') + {len(separator)})").alias("value")))


def keyed_line_rejects(files: DataFrame, separator: str = "|") -> DataFrame:
    lines = file_lines(latest_versions(files))
    return (lines.where(F.instr(F.col("line"), separator) == 0)
            .select("file_name", "position", F.lit("no_separator").alias("reason")))


SCORE_LINE_FIELDS = {"score": "double", "product_id": "bigint", "player_id": "bigint"}


def json_line_outcomes(files: DataFrame, fields: dict = SCORE_LINE_FIELDS,
                       required: tuple[str, ...] = ("score", "player_id")) -> DataFrame:
    """Non-blank lines of each file's latest version decoded as JSON, with ``outcome`` accepted or a reject reason."""
    return line_outcomes(file_lines(latest_versions(files)), fields, required)


def line_outcomes(lines: DataFrame, fields: dict = SCORE_LINE_FIELDS, required: tuple[str, ...] = ("score", "player_id")) -> DataFrame:
    """Non-blank lines decoded as JSON, beside their other columns."""
    others = [c for c in lines.columns if c != "line"]
    lines, d = with_json(lines.where(F.trim(F.col("line")) != ""), F.col("line"), fields), F.col("json")
    outcome = F.when(~d[IS_OBJECT], F.lit("malformed"))
    for f in required:
        outcome = outcome.when(d[f].isNull(), F.lit(f"null_{f}"))
    outcome = outcome.otherwise(F.lit("accepted"))
    return lines.select(*others, *[d[f].alias(f) for f in fields], outcome.alias("outcome"))


def ingest_new_lines(spark: SparkSession, files: DataFrame, state_dir: str, run_id: int) -> DataFrame:
    """One resumable run of the file source.

    ``files`` is the current snapshot (``file_name``, ``content``).  Lines
    beyond each file's stored position are appended to ``state_dir/lines``
    under ``run=<run_id>`` with a null key, then the positions reached are
    stored under ``state_dir/positions``.  Returns the lines of this run, read
    back from where they were written.
    """
    lines_dir = os.path.join(state_dir, "lines")
    pos_dir = os.path.join(state_dir, "positions")
    stored = _stored_positions(spark, pos_dir, run_id)
    lines = file_lines(files.select("file_name", "content"))
    if stored is not None:
        lines = (lines.join(stored, "file_name", "left")
                 .where(F.col("stored_position").isNull() | (F.col("position") > F.col("stored_position")))
                 .drop("stored_position"))
    out = lines.select("file_name", "position", F.lit(None).cast("string").alias("key"), "line")
    run_path = os.path.join(lines_dir, f"run={run_id}")
    out.write.mode("overwrite").parquet(run_path)
    emitted = spark.read.parquet(run_path)
    reached = emitted.groupBy("file_name").agg(F.max("position").alias("stored_position"))
    if stored is not None:
        reached = (reached.unionByName(stored).groupBy("file_name")
                   .agg(F.max("stored_position").alias("stored_position")))
    reached.write.mode("overwrite").parquet(os.path.join(pos_dir, f"run={run_id}"))
    return emitted.withColumn("run", F.lit(run_id))


def _stored_positions(spark: SparkSession, pos_dir: str, run_id: int) -> DataFrame | None:
    """Positions committed by earlier runs (a retried run ignores its own)."""
    pos = read_if_written(spark, pos_dir)
    if pos is None:
        return None
    return (pos.where(F.col("run") < F.lit(run_id)).groupBy("file_name")
            .agg(F.max("stored_position").alias("stored_position")))


def emitted_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Everything the file source has appended so far, with the run that emitted it."""
    return spark.read.parquet(os.path.join(state_dir, "lines"))


# ---------------------------------------------------------------- queries

def ingest_keyed_lines(spark: SparkSession, tables_dir: str, name_part: str = "/players/", output: str | None = None) -> DataFrame:
    """Keyed text lines of the player files, split at the first '|'; lines without one are written to ``rejects``."""
    files = spark.read.parquet(f"{tables_dir.rstrip('/')}/source_files.parquet")
    files = files.where(F.col("file_name").contains(name_part))
    write_part(keyed_line_rejects(files), output_folder(files, "keyed-lines", output), "rejects")
    return keyed_lines(files)


def ingest_json_lines(spark: SparkSession, tables_dir: str, name_part: str = "/scores/", output: str | None = None) -> DataFrame:
    """JSON score lines of the score files as typed records with null keys; others are written to ``rejects``."""
    rejects = json_line_rejects(spark, tables_dir, name_part)
    write_part(rejects, output_folder(rejects, "json-lines", output), "rejects")
    files = spark.read.parquet(f"{tables_dir.rstrip('/')}/source_files.parquet")
    rows = json_line_outcomes(files.where(F.col("file_name").contains(name_part)))
    return (rows.where(F.col("outcome") == "accepted")
            .select("file_name", "position", "player_id", "product_id", "score"))


def json_line_rejects(spark: SparkSession, tables_dir: str, name_part: str = "/scores/") -> DataFrame:
    """JSON score lines set aside: not JSON, or a null score or player id."""
    files = spark.read.parquet(f"{tables_dir.rstrip('/')}/source_files.parquet")
    rows = json_line_outcomes(files.where(F.col("file_name").contains(name_part)))
    return rows.where(F.col("outcome") != "accepted").select("file_name", "position", F.col("outcome").alias("reason"))
