"""Pulses per patient and minute, counted continuously with one clock for each log partition.

A partition's clock is the highest event time at its offsets so far, so a
partition that runs ahead makes no pulse of another one late.  Offsets give
the order, however rows arrive: a partition is cut into blocks of offsets, and
all that a block needs to know of earlier ones is how far the clock had come.
A micro-batch counts the blocks it brings pulses for, and those that now start
from another clock.

Tables, each written by micro-batch: ``pulses`` (decoded records), ``clocks``
(the highest time of each block), ``counts`` (pulses of each block by patient
and minute), ``windows`` (one current row per patient and minute), ``metrics``
(rows and largest count of each batch) and ``rejects``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.time import window_start
from rillflow.plans.vitals import GRACE_MS, PULSE_FIELDS, WINDOW_MS, vital_outcomes
from rillflow.session import work_dir
from rillflow.sources.logs import COORDINATES, distinct_records
from rillflow.streaming.common import BATCH_ID, read_by_day, read_log_stream, read_upserted, run_available, upsert_by_day, write_batch

PARTITION = ["topic", "partition"]
BLOCK = [*PARTITION, "block"]
KEYS = ["patient", "window_start"]
BLOCK_SIZE = 1 << 16


def clock_at_start(clocks: DataFrame) -> DataFrame:
    """How far the clock of a partition had come when each of its blocks begins."""
    earlier = Window.partitionBy(PARTITION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return clocks.select(*BLOCK, F.max("highest").over(earlier).alias("start"))


def block_counts(pulses: DataFrame, starts: DataFrame) -> DataFrame:
    """Counted and late pulses of each block by patient and minute.

    A pulse without a time of its own takes the clock's; it is late if its
    minute and the grace after it had passed on the clock.
    """
    earlier = Window.partitionBy(BLOCK).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.col("start"), F.max("payload_time").over(earlier))
    timed = pulses.join(starts, BLOCK).withColumn("before", before).withColumn("event_time", F.coalesce("payload_time", "before"))
    minute = window_start(F.col("event_time"), WINDOW_MS)
    late = F.unix_millis(minute) + F.lit(WINDOW_MS + GRACE_MS) <= F.unix_millis(F.greatest("event_time", "before"))
    placed = timed.where(F.col("event_time").isNotNull() & F.col("patient").isNotNull()).select(
        *BLOCK, "patient", minute.alias("window_start"), "event_time", late.alias("late"))
    return placed.groupBy(*BLOCK, *KEYS).agg(F.count_if(~F.col("late")).alias("pulse_count"), F.count_if("late").alias("late_count"),
                                             F.max(F.when(~F.col("late"), F.col("event_time"))).alias("last_pulse_at"))


class PulseTables:
    """The stored tables of one counting job, and the step that takes in a micro-batch."""

    def __init__(self, state_dir: str, block_size: int = BLOCK_SIZE) -> None:
        self.pulses, self.clocks, self.counts, self.windows, self.metrics, self.rejects = (
            os.path.join(state_dir, name) for name in ("pulses", "clocks", "counts", "windows", "metrics", "rejects"))
        self.block_size = block_size

    def take(self, log: DataFrame, batch_id: int) -> None:
        """Count the pulses of a micro-batch; a retried batch replaces its own output."""
        spark = log.sparkSession
        decoded = distinct_records(vital_outcomes(log, PULSE_FIELDS))
        write_batch(decoded.where("outcome <> 'ok'").select(*COORDINATES, F.col("outcome").alias("reason")), self.rejects, batch_id)
        block = F.floor(F.col("offset") / self.block_size).alias("block")
        write_batch(decoded.where("outcome = 'ok'").select(*COORDINATES, block, "patient", "payload_time"), self.pulses, batch_id)
        pulses = spark.read.parquet(self.pulses).where(F.col(BATCH_ID) <= batch_id)
        new = pulses.where(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)
        highest = new.groupBy(BLOCK).agg(F.max("payload_time").alias("highest"))
        redone = new.select(BLOCK).distinct()
        if batch_id:
            before = read_upserted(spark, self.clocks, BLOCK, before=batch_id)
            clocks = before.unionByName(highest).groupBy(BLOCK).agg(F.max("highest").alias("highest"))
            shifted = clock_at_start(clocks).join(clock_at_start(before).withColumnRenamed("start", "earlier"), BLOCK).where(
                ~F.col("start").eqNullSafe(F.col("earlier"))).select(BLOCK)
            redone = redone.unionByName(shifted).distinct()
            highest = clocks.join(highest.select(BLOCK), BLOCK, "left_semi")
        else:
            clocks = highest
        write_batch(highest, self.clocks, batch_id)
        again = pulses.drop(BATCH_ID).join(redone, BLOCK, "left_semi").dropDuplicates(COORDINATES)
        write_batch(block_counts(again, clock_at_start(clocks)), self.counts, batch_id)
        counts = read_upserted(spark, self.counts, BLOCK, before=batch_id + 1)
        # A recount can leave a minute without pulses, so the minutes counted before are looked at too.
        touched = spark.read.parquet(self.counts).where(F.col(BATCH_ID) <= batch_id).join(redone, BLOCK, "left_semi").select(KEYS).distinct()
        rows = touched.join(counts, KEYS, "left").groupBy(KEYS).agg(
            F.coalesce(F.sum("pulse_count"), F.lit(0)).alias("pulse_count"), F.coalesce(F.sum("late_count"), F.lit(0)).alias("late_count"),
            F.max("last_pulse_at").alias("last_pulse_at"), F.collect_set(F.when(F.col("topic").isNotNull(), F.struct(PARTITION))).alias("partitions"))
        upsert_by_day(rows.withColumn("day", F.to_date("window_start")), self.windows, KEYS, batch_id)
        write_batch(rows.agg(F.count("*").alias("rows"), F.max("pulse_count").alias("max_pulse_count")), self.metrics, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """Every minute with pulses; ``closed`` once the clocks of all its partitions have passed it."""
        clocks = read_upserted(spark, self.clocks, BLOCK).groupBy(PARTITION).agg(F.max("highest").alias("clock"))
        windows = read_by_day(spark, self.windows).where("pulse_count + late_count > 0")
        passed = windows.select(*KEYS, F.explode("partitions").alias("p")).select(*KEYS, "p.*").join(clocks, PARTITION).groupBy(KEYS).agg(
            F.min("clock").alias("clock"))
        closed = F.unix_millis("window_start") + F.lit(WINDOW_MS + GRACE_MS) <= F.unix_millis("clock")
        return windows.join(passed, KEYS).select(*KEYS, "pulse_count", "late_count", "last_pulse_at", closed.alias("closed"))


def start_pulse_stream(spark: SparkSession, tables_dir: str, state_dir: str, max_files_per_trigger: int | None = None,
                       block_size: int = BLOCK_SIZE) -> PulseTables:
    """Take in all pulses available, then stop; calling it again resumes from the checkpoint."""
    tables = PulseTables(state_dir, block_size)
    log = read_log_stream(spark, tables_dir, "pulse_log", max_files_per_trigger)
    run_available(log.writeStream.foreachBatch(tables.take), os.path.join(state_dir, "checkpoints", "pulses"))
    return tables


def pulse_minutes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's pulses per minute from a continuous job, with those that came too late."""
    return start_pulse_stream(spark, tables_dir, work_dir(spark, "pulse-minutes-stream")).current(spark)
