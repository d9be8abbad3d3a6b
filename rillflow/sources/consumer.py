"""Resumable log consumption with committed positions.

A consumer run reads every record at or after the committed position of its
(topic, partition), up to an optional stop position, writes what it read
under its run id and then commits the next offsets.  A retried run replaces
its own output and ignores its own commit, so nothing is lost or read twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sources.logs import next_offsets, read_if_written, scan_from_offsets


def committed_positions(spark: SparkSession, state_dir: str, before_run: int) -> DataFrame | None:
    """Next offsets committed by runs before ``before_run``: topic, partition, start_offset."""
    pos = read_if_written(spark, os.path.join(state_dir, "commits"))
    if pos is None:
        return None
    return (pos.where(F.col("run") < F.lit(before_run)).groupBy("topic", "partition")
            .agg(F.max("next_offset").alias("start_offset")))


def poll(log: DataFrame, committed: DataFrame | None, stop: DataFrame | None = None) -> DataFrame:
    """Records from the committed positions on, below ``stop`` (topic, partition, stop_offset) if given."""
    records = log if committed is None else scan_from_offsets(log, committed)
    if stop is not None:
        records = (records.join(stop.select("topic", "partition", "stop_offset"), ["topic", "partition"], "left")
                   .where(F.col("stop_offset").isNull() | (F.col("offset") < F.col("stop_offset")))
                   .drop("stop_offset"))
    return records


def consume_run(spark: SparkSession, log: DataFrame, state_dir: str, run_id: int,
                stop: DataFrame | None = None) -> DataFrame:
    """One consumer run: read, write under ``run=<run_id>``, then commit next offsets."""
    committed = committed_positions(spark, state_dir, run_id)
    out_path = os.path.join(state_dir, "records", f"run={run_id}")
    poll(log, committed, stop).write.mode("overwrite").parquet(out_path)
    read = spark.read.parquet(out_path)
    reached = next_offsets(read)
    if committed is not None:
        reached = (reached.unionByName(committed.withColumnRenamed("start_offset", "next_offset"))
                   .groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")))
    reached.write.mode("overwrite").parquet(os.path.join(state_dir, "commits", f"run={run_id}"))
    return read


def consumed(spark: SparkSession, state_dir: str) -> DataFrame:
    """All records read by all runs so far."""
    return spark.read.parquet(os.path.join(state_dir, "records"))
