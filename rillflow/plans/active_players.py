"""How many different players each game has, by day and by week.

A day's scores are reduced to one small sketch for each game, stored in a table
with a folder per load and day.  Sketches merge, so a count over any games and
days reads sketches alone, and no score twice.  A day that is loaded again
takes the place of its earlier load.

Counts are exact for up to about two thousand players, and within 1% of the
exact number, as a standard error, beyond.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.plans.leaderboard import enriched_scores
from rillflow.sources.outputs import output_folder
from rillflow.streaming.common import read_by_day

# Registers of a sketch, as a power of two.
SKETCH_SIZE = 14
ALL_GAMES = "all"


def load_days(scores: DataFrame, table_dir: str, load: int) -> None:
    """Store the sketches of the days that ``scores`` (``timestamp``, ``product_id``, ``player_id``) hold whole.

    Loads count upwards; of several loads of a day the last one holds.
    """
    days = scores.groupBy(F.to_date("timestamp").alias("day"), F.col("product_id").cast("string").alias("game")).agg(
        F.hll_sketch_agg("player_id", SKETCH_SIZE).alias("players"))
    days.write.mode("overwrite").partitionBy("day").parquet(os.path.join(table_dir, f"version={load}"))


def player_counts(spark: SparkSession, table_dir: str, days: int = 7) -> DataFrame:
    """Players per day and game, and those of the ``days`` days up to it, from stored sketches alone.

    A score without a game counts for all games together.
    """
    stored = read_by_day(spark, table_dir, schema="game string, players binary, version int, day date")
    whole = stored.groupBy("day").agg(F.hll_union_agg("players").alias("players")).withColumn("game", F.lit(ALL_GAMES))
    sketches = stored.where("game IS NOT NULL").select("day", "game", "players").unionByName(whole)
    # Each sketch also counts for the days that follow it.
    spread = sketches.select("game", "players", F.col("day").alias("of"), F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
    own = F.when(F.col("of") == F.col("day"), F.hll_sketch_estimate("players"))
    return spread.groupBy("day", "game").agg(F.max(own).alias("players_day"), F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players_week")).where(
        "players_day IS NOT NULL")


def active_players(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Different players of each game and of all games, on each day and in the week up to it.

    Sketches are stored in ``players`` below the output folder.
    """
    scores = enriched_scores(spark, tables_dir)
    table = os.path.join(output_folder(scores, "active-players", output), "players")
    load_days(scores, table, 0)
    return player_counts(spark, table)
