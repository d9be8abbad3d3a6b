"""The offline sentiment job as a continuous, restartable stream.

The job is stateless per record, so every micro-batch is transformed with the
batch code and written under its batch id (a retried batch replaces its own
output).  Output rows carry the coordinates of their record and token, so a
record stored twice in the log is counted once when the table is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.plans.sentiment import SENTIMENT_COLUMNS, entity_mentions, offline_sentiment, offline_translation, \
    post_outcomes
from rillflow.session import work_dir
from rillflow.streaming.common import read_batches, read_log_stream, run_available, write_batch


def _sentiment_batch(batch: DataFrame, out_dir: str, rejects_dir: str, batch_id: int) -> None:
    posts = post_outcomes(batch)
    accepted = (posts.where(F.col("outcome") == "accepted")
                .withColumn("text", offline_translation(F.col("text"), F.col("lang"))))
    rows = offline_sentiment(entity_mentions(accepted), keep=("topic", "partition", "offset", "position"))
    write_batch(rows, out_dir, batch_id)
    rejects = (posts.where(F.col("outcome").isin("malformed", "null_retweet", "null_lang"))
               .select("topic", "partition", "offset", F.col("outcome").alias("reason")))
    write_batch(rejects, rejects_dir, batch_id)


def start_sentiment_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    posts = read_log_stream(spark, tables_dir, "post_log", max_files_per_trigger)
    out_dir, rejects_dir = os.path.join(state_dir, "sentiment"), os.path.join(state_dir, "rejects")
    run_available(posts.writeStream.foreachBatch(lambda df, bid: _sentiment_batch(df, out_dir, rejects_dir, bid)),
                  os.path.join(state_dir, "checkpoints", "sentiment"))


def sentiment_table(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = read_batches(spark, os.path.join(state_dir, "sentiment"))
    return rows.dropDuplicates(["topic", "partition", "offset", "position"]).select(*SENTIMENT_COLUMNS)


def entity_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offline sentiment job run continuously; returns all sentiment rows written."""
    state = work_dir(spark, "entity-sentiment-stream")
    start_sentiment_stream(spark, tables_dir, state)
    return sentiment_table(spark, state)
