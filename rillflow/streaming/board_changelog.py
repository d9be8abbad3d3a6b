"""Every game's board after every score, kept right while scores arrive in any order.

A score may arrive after later-timed ones.  It then gets the board of its own
place in time, and boards already given for later scores are corrected.  Three
tables make this cheap, each written by micro-batch:

* ``scores``: the enriched scores, by day;
* ``tops``: the top scores of each game and day, from which the board at the
  start of any day follows without reading scores;
* ``log``: the boards as records keyed by game, new and corrected ones only.

A micro-batch recomputes the days it brings scores for, and those that start
from another board than before.  Most late scores reach no board, so later
days stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.topk import boards_in_blocks, carried_boards, top_k_distinct
from rillflow.plans.leaderboard import BOARD_SIZE, ENTRY, HIGH_SCORES, SEQ, accepted_scores, enrich, score_outcomes
from rillflow.session import work_dir
from rillflow.sources.logs import COORDINATES, read_table
from rillflow.sources.outputs import as_records
from rillflow.streaming.common import BATCH_ID, read_log_stream, read_upserted, run_available, write_batch

DAY = ["product_key", "day"]
SCORE_COLUMNS = ["topic", *SEQ, *ENTRY, *DAY]


class BoardTables:
    """The stored tables of one changelog job, and the step that takes in a micro-batch."""

    def __init__(self, state_dir: str, players: DataFrame, products: DataFrame) -> None:
        self.scores, self.tops, self.log = (os.path.join(state_dir, name) for name in ("scores", "tops", "log"))
        self.players, self.products = players, products

    def _starts(self, tops: DataFrame) -> DataFrame:
        return carried_boards(tops, "product_key", "day", "score", "rank", ENTRY, BOARD_SIZE)

    def take(self, log: DataFrame, batch_id: int) -> None:
        """Add the scores of a micro-batch and write the boards that it adds or changes.

        A retried batch sees only what earlier batches left, and replaces its
        own output.
        """
        spark = log.sparkSession
        scores = enrich(accepted_scores(log), self.players, self.products).withColumn("day", F.to_date("timestamp")).select(SCORE_COLUMNS)
        if batch_id:
            days = _days(scores)
            scores = scores.join(self._scores_of(spark, days, batch_id).select(COORDINATES), COORDINATES, "left_anti")
        write_batch(scores, self.scores, batch_id)
        new = spark.read.schema(scores.schema).parquet(f"{self.scores}/{BATCH_ID}={batch_id}")
        touched = new.select(DAY).distinct()
        before = read_upserted(spark, self.tops, DAY, before=batch_id) if batch_id else None
        known = new if before is None else new.unionByName(before.join(touched, DAY, "left_semi"), allowMissingColumns=True)
        tops = top_k_distinct(known.select(*SEQ, *ENTRY, *DAY), DAY, "score", SEQ, ENTRY, k=BOARD_SIZE)
        write_batch(tops, self.tops, batch_id)
        tops = spark.read.schema(tops.schema).parquet(f"{self.tops}/{BATCH_ID}={batch_id}")
        if before is None:
            starts, redone = self._starts(tops), new
        else:
            games = touched.select("product_key").distinct()
            before = before.join(games, "product_key", "left_semi")
            starts = self._starts(before.join(touched, DAY, "left_anti").unionByName(tops))
            changed = _boards(starts).join(_boards(self._starts(before)).withColumnRenamed("board", "earlier"), DAY, "left").where(
                ~F.col("board").eqNullSafe(F.col("earlier"))).select(DAY)
            changed = changed.unionByName(touched).distinct()
            days = _days(changed)
            redone = self._scores_of(spark, days, batch_id + 1).join(changed, DAY, "left_semi")
            starts = starts.join(changed, DAY, "left_semi")
        boards = boards_in_blocks(redone, starts, "product_key", "day", "score", SEQ, ENTRY, ["topic", "day"], BOARD_SIZE)
        if before is not None:
            given = self._boards_of(spark, days, batch_id).select(*COORDINATES, F.col("board").alias("earlier"))
            boards = boards.join(given, COORDINATES, "left").where(~F.col("board").eqNullSafe(F.col("earlier"))).drop("earlier")
        value = F.to_json(F.struct(F.col("board").alias("high_scores")))
        rows = as_records(boards, HIGH_SCORES, F.col("product_key"), value, F.col("timestamp"), [*COORDINATES, "board"])
        write_batch(rows.withColumn("day", F.to_date("timestamp")), self.log, batch_id)

    def _scores_of(self, spark: SparkSession, days: list, before: int) -> DataFrame:
        scores = spark.read.parquet(self.scores)
        return scores.where((F.col(BATCH_ID) < before) & F.col("day").isin(days)).drop(BATCH_ID)

    def _boards_of(self, spark: SparkSession, days: list | None = None, before: int | None = None) -> DataFrame:
        """The latest board given for each score: its coordinates and ``board``."""
        log = spark.read.parquet(self.log)
        if days is not None:
            log = log.where((F.col(BATCH_ID) < before) & F.col("day").isin(days))
        return log.groupBy(*(F.col(f"row.{c}").alias(c) for c in COORDINATES)).agg(F.max_by("row.board", BATCH_ID).alias("board"))

    def current(self, spark: SparkSession) -> DataFrame:
        """Every score with its board as known now."""
        return self._boards_of(spark)


def _days(rows: DataFrame) -> list:
    """The few days that rows fall in, to read only these from the stored tables."""
    return [r.day for r in rows.select("day").distinct().collect()]


def _boards(starts: DataFrame) -> DataFrame:
    return starts.groupBy(DAY).agg(F.sort_array(F.collect_list("entry")).alias("board"))


def start_board_changelog_stream(spark: SparkSession, tables_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> BoardTables:
    """Take in all scores available, then stop; calling it again resumes from the checkpoint."""
    tables = BoardTables(state_dir, *(read_table(spark, tables_dir, name) for name in ("player_log", "product_log")))
    scores = read_log_stream(spark, tables_dir, "score_log", max_files_per_trigger)
    run_available(scores.writeStream.foreachBatch(tables.take), os.path.join(state_dir, "checkpoints", "boards"))
    rejects = score_outcomes(read_log_stream(spark, tables_dir, "score_log", max_files_per_trigger)).where(
        ~F.col("outcome").isin("accepted", "skipped")).select(*COORDINATES, F.col("outcome").alias("reason"))
    run_available(rejects.writeStream.format("parquet").option("path", os.path.join(state_dir, "rejects")), os.path.join(state_dir, "checkpoints", "rejects"))
    return tables


def board_changelog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board of a game after every accepted score, from a continuous job over the score log."""
    tables = start_board_changelog_stream(spark, tables_dir, work_dir(spark, "board-changelog-stream"))
    entries = tables.current(spark).select("partition", "offset", F.posexplode("board").alias("place", "entry"))
    return entries.select("partition", "offset", "entry.product_id", (F.col("place") + 1).alias("rank"),
                          "entry.player_id", "entry.player_name", "entry.game_name", "entry.score")
