"""Monitoring sessions of patients, told apart by pauses between pulses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.changelog import asof_lookup
from rillflow.operators.scan import running, time_block
from rillflow.plans.vitals import PULSE_FIELDS, fevers, with_event_time
from rillflow.sources.logs import read_table
from rillflow.sources.outputs import kept

PAUSE_SECONDS = 60


def sessions_of(pulses: DataFrame) -> DataFrame:
    """Sessions from ``patient`` and ``event_time``: a pulse later than the pause allows starts a new one."""
    # Pulses of one moment belong together whatever their order.
    moments = pulses.groupBy("patient", "event_time").agg(F.count(F.lit(1)).alias("pulses"))
    at, block = F.col("event_time"), time_block(F.col("event_time"))
    moments = running(moments, ["patient"], ["event_time"], at, "max", block, "before", include_current=False)
    start = F.when(F.col("before").isNull() | (at > F.col("before") + F.make_dt_interval(secs=F.lit(PAUSE_SECONDS))), at)
    moments = running(moments, ["patient"], ["event_time"], start, "max", block, "started_at")
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(60e6)
    return moments.groupBy("patient", "started_at").agg(F.max("event_time").alias("ended_at"), F.sum("pulses").alias("pulses")).withColumn(
        "mean_rate", F.when(minutes > 0, (F.col("pulses") - 1) / minutes))


def with_fevers(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``fevers``: how many ``readings`` (``patient``, ``event_time``, ``partition``, ``offset``) fall into each session."""
    updates = sessions.select("patient", F.col("started_at").alias("event_time"), F.lit(0).alias("of_session"), "started_at", "ended_at")
    found = asof_lookup(readings.select("patient", "event_time", "partition", "offset"), updates, "patient", "event_time",
                        ["partition", "offset"], ["of_session"], ["started_at", "ended_at"])
    counts = found.where(F.col("event_time") <= F.col("asof.ended_at")).groupBy("patient", F.col("asof.started_at").alias("started_at")).agg(
        F.count(F.lit(1)).alias("fevers"))
    return sessions.join(counts, ["patient", "started_at"], "left").withColumn("fevers", F.coalesce("fevers", F.lit(0)))


def patient_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's sessions with their length, mean heart rate and number of fever readings."""
    pulses = with_event_time(read_table(spark, tables_dir, "pulse_log"), PULSE_FIELDS).where("patient IS NOT NULL")
    sessions = kept(sessions_of(pulses.select("patient", "event_time")), "patient-sessions")
    return with_fevers(sessions, fevers(spark, tables_dir)).select("patient", "started_at", "ended_at", "pulses", "mean_rate", "fevers")
