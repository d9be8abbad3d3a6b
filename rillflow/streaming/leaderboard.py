"""The leaderboard as a continuous job.

Each micro-batch of the score log is decoded and enriched by the same plans as
the batch job, reduced to the top scores of each game, and merged with the
boards that earlier batches left.  So a game costs a few rows per task whatever
its share of the scores, and the boards it changes are upserted.

An equal score keeps the entry with the earliest (timestamp, partition,
offset), whatever order micro-batches deliver records in, so the board table
equals the batch boards once all input is processed, and repeated copies of a
record change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.topk import top_k_distinct
from rillflow.plans.leaderboard import BOARD_SIZE, ENTRY, SEQ, accepted_scores, enrich, score_outcomes
from rillflow.session import work_dir
from rillflow.sources.logs import read_table
from rillflow.streaming.common import merge_batch, read_log_stream, read_upserted, run_available


def top_scores(scores: DataFrame) -> DataFrame:
    return top_k_distinct(scores, ["product_key"], "score", SEQ, ENTRY, k=BOARD_SIZE)


def start_leaderboard_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Run the continuous leaderboard over everything available, then stop.

    Boards go to ``state_dir/boards`` (upserted per game), undecodable score
    records to ``state_dir/rejects``; progress is kept under
    ``state_dir/checkpoints``.  Calling it again resumes where it stopped.
    """
    players, products = (read_table(spark, tables_dir, name) for name in ("player_log", "product_log"))
    boards_dir = os.path.join(state_dir, "boards")
    run_available(read_log_stream(spark, tables_dir, "score_log", max_files_per_trigger).writeStream.foreachBatch(
        lambda log, batch_id: merge_batch(enrich(accepted_scores(log), players, products), top_scores, boards_dir, ["product_key"], batch_id)),
        os.path.join(state_dir, "checkpoints", "boards"))
    rejects = (score_outcomes(read_log_stream(spark, tables_dir, "score_log", max_files_per_trigger))
               .where(~F.col("outcome").isin("accepted", "skipped"))
               .select("topic", "partition", "offset", F.col("outcome").alias("reason")))
    run_available(rejects.writeStream.format("parquet").option("path", os.path.join(state_dir, "rejects")),
                  os.path.join(state_dir, "checkpoints", "rejects"))


def board_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The materialized boards: one row per game and rank."""
    return read_upserted(spark, os.path.join(state_dir, "boards"), ["product_key"])


def leaderboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming leaderboard over the score log, materializing current boards."""
    state = work_dir(spark, "leaderboard-stream")
    start_leaderboard_stream(spark, tables_dir, state)
    return board_table(spark, state).select("product_id", "rank", "player_id", "player_name", "game_name", "score")
