"""Leaderboards kept current from score files that grow.

Writers append JSON score lines to files in a folder; each snapshot of a file
arrives as its next version.  A micro-batch takes the lines beyond the position
stored for each file, sets aside those that are not scores, and merges the rest
into the stored boards.  A line therefore counts once, however many versions
hold it, and its time is that of the first version that had it.

The versions of a file arrive in order, as they are states of one growing file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.operators.topk import top_k_distinct
from rillflow.plans.leaderboard import BOARD_SIZE, ENTRY, enrich
from rillflow.session import work_dir
from rillflow.sources.lines import file_lines, line_count, line_outcomes
from rillflow.sources.logs import read_table
from rillflow.streaming.common import merge_batch, read_log_stream, read_upserted, run_available, write_batch

FILES = "file_name string, version int, modified_at timestamp, content string"
LINE_ORDER = ["timestamp", "file_name", "position"]


def lines_reached(files: DataFrame, stored: DataFrame | None) -> DataFrame:
    """How many lines each version holds (``lines``) and how many were there before it (``before``).

    ``stored`` has the position reached per file in earlier batches.
    """
    counts = files.groupBy("file_name", "version").agg(F.max(line_count()).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.max("lines").over(earlier), F.lit(0)]
    if stored is not None:
        counts = counts.join(stored, "file_name", "left")
        before.append(F.col("reached"))
    return counts.select("file_name", "version", "lines", F.greatest(*before).alias("before"))


def new_lines(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Lines that a version is the first to hold: file_name, version, modified_at, position and line."""
    grown = files.join(counts.where("lines > before").drop("lines"), ["file_name", "version"])
    return file_lines(grown, after="before").drop("before").dropDuplicates(["file_name", "position"])


def top_scores(scores: DataFrame) -> DataFrame:
    return top_k_distinct(scores, ["product_key"], "score", LINE_ORDER, ENTRY, k=BOARD_SIZE)


def start_file_boards(spark: SparkSession, tables_dir: str, files_dir: str, state_dir: str, name_part: str = "/scores/",
                      max_files_per_trigger: int | None = None) -> None:
    """Take in everything that the files gained since the last call, then stop.

    Snapshots are read from ``source_files*.parquet`` in ``files_dir``.  Below
    ``state_dir`` are ``boards`` (upserted per game), ``positions`` (upserted
    per file), the decoded ``lines`` and the ``rejects``.
    """
    players, products = (read_table(spark, tables_dir, name) for name in ("player_log", "product_log"))
    positions, boards, lines, rejects = (os.path.join(state_dir, part) for part in ("positions", "boards", "lines", "rejects"))

    def take_in(files: DataFrame, batch_id: int) -> None:
        stored = read_upserted(files.sparkSession, positions, ["file_name"], before=batch_id) if batch_id else None
        counts = lines_reached(files, stored)
        write_batch(line_outcomes(new_lines(files, counts)), lines, batch_id)
        taken = files.sparkSession.read.parquet(f"{lines}/batch_id={batch_id}")
        write_batch(taken.where("outcome <> 'accepted'").select("file_name", "position", F.col("outcome").alias("reason")), rejects, batch_id)
        scores = taken.where("outcome = 'accepted'").select(
            "player_id", "product_id", "score", F.col("modified_at").alias("timestamp"), "file_name", "position",
            F.lit(0).alias("partition"), F.col("position").alias("offset"))
        merge_batch(enrich(scores, players, products), top_scores, boards, ["product_key"], batch_id)
        write_batch(counts.groupBy("file_name").agg(F.max(F.greatest("lines", "before")).alias("reached")), positions, batch_id)

    files = read_log_stream(spark, files_dir, "source_files", max_files_per_trigger, schema=FILES).where(F.col("file_name").contains(name_part))
    run_available(files.writeStream.foreachBatch(take_in), os.path.join(state_dir, "checkpoint"))


def file_boards(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current boards, with the file and line of each score."""
    return read_upserted(spark, os.path.join(state_dir, "boards"), ["product_key"]).select(
        "product_id", "rank", "player_id", "player_name", "game_name", "score", "file_name", "position")


def file_boards_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three scores of each game from growing score files, continuously."""
    state = work_dir(spark, "file-boards")
    start_file_boards(spark, tables_dir, tables_dir, state)
    return file_boards(spark, state)
