"""Careers of players: how each one's scores in each game developed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.scan import running, running_values, time_block
from rillflow.operators.topk import normalized_score
from rillflow.plans.leaderboard import SEQ, enriched_scores
from rillflow.sources.outputs import kept

CAREER = ["player_id", "product_id"]


def progress_of(scores: DataFrame) -> DataFrame:
    """One row per player and game, from scores with ``timestamp``, ``partition`` and ``offset``.

    ``improvements`` counts scores above all earlier ones, and
    ``longest_climb`` the scores of the longest run in which each beats the
    one before it.  Null ids are values like any other.
    """
    # A player's day in one game is small, and longer blocks leave fewer to carry values over.
    block, score, place = time_block(F.col("timestamp"), "day"), F.col("score"), F.col("place")
    ordered = running_values(scores.withColumn("score", normalized_score(score)), CAREER, SEQ, {
        "place": ("count", None, True), "best_before": ("max", score, False), "before": ("last", score, False)}, block)
    # A climb starts at each score that does not beat the one before it.
    start = F.when(F.col("before").isNull() | (score <= F.col("before")), place)
    ordered = running(ordered, CAREER, SEQ, start, "max", block, "climb_start")
    return ordered.groupBy(*CAREER).agg(
        F.max_by("player_name", F.struct(*SEQ)).alias("player_name"), F.count(F.lit(1)).alias("scores"),
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"), F.max("score").alias("best_score"),
        F.min_by("timestamp", F.struct(-score, *SEQ)).alias("best_at"), F.count_if(score > F.col("best_before")).alias("improvements"),
        F.max(place - F.col("climb_start") + 1).cast("bigint").alias("longest_climb"))


def player_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's career in each game, from all enriched scores."""
    scores = enriched_scores(spark, tables_dir).select(*CAREER, "player_name", "score", *SEQ)
    return progress_of(kept(scores, "career-scores"))
