"""Vitals alerts as one continuous query with watermarks.

Pulses are counted in 60 s event-time windows under a 5 s watermark and
emitted once, when the watermark closes the window (append mode); a copied record
counts once.  High
counts are joined, as a stream, to fever readings of the same patient under
a 10 s watermark.  The join keeps state only for the time band: a fever must
lie within 60 s of the window's last pulse, and the window's event time
(``window_time``) bounds which fevers can still match.

Streams have no per-partition stream time, so a record without a payload
time falls back to its record timestamp.  The fever filter is written so
that it cannot be pushed below the watermark (a filter that only lets fevers
through would hold the temperature watermark back and stall alerts).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.plans.vitals import FEVER_ABOVE, GRACE_MS, HIGH_PULSE_COUNT, JOIN_BAND_MS, PULSE_FIELDS, TEMP_FIELDS, \
    WINDOW_MS, vital_outcomes
from rillflow.session import work_dir
from rillflow.sources.logs import read_if_written
from rillflow.streaming.common import read_log_stream, run_available, write_observed


def _timed(stream: DataFrame, fields: dict) -> DataFrame:
    ok = vital_outcomes(stream, fields).where(F.col("outcome") == "ok")
    return ok.withColumn("event_time", F.coalesce(F.col("payload_time"), F.col("timestamp")))


def alert_stream(spark: SparkSession, tables_dir: str, join_grace: str = "10 seconds",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    pulses = _timed(read_log_stream(spark, tables_dir, "pulse_log", max_files_per_trigger), PULSE_FIELDS)
    counts = (pulses.withWatermark("event_time", f"{GRACE_MS // 1000} seconds")
              .groupBy("patient", F.window("event_time", f"{WINDOW_MS // 1000} seconds"))
              .agg(F.size(F.collect_set(F.struct("topic", "partition", "offset"))).alias("pulse_count"), F.max("event_time").alias("last_pulse_at")))
    high = (counts.where(F.col("pulse_count") >= HIGH_PULSE_COUNT)
            .select(F.col("patient").alias("w_patient"), F.col("window.start").alias("window_start"),
                    F.window_time("window").alias("window_time"), "pulse_count", "last_pulse_at"))
    temps = _timed(read_log_stream(spark, tables_dir, "body_temp_log", max_files_per_trigger), TEMP_FIELDS)
    fever = F.when(F.col("event_time").isNotNull(), F.col("temperature") > F.lit(FEVER_ABOVE)).otherwise(F.lit(False))
    fevers = (temps.withWatermark("event_time", join_grace).where(fever)
              .select("patient", F.col("partition").alias("temp_partition"), F.col("offset").alias("temp_offset"),
                      F.col("raw_time").alias("temp_timestamp"), "temperature", "unit",
                      F.col("event_time").alias("fever_time")))
    band = F.expr(f"INTERVAL {JOIN_BAND_MS // 1000} SECONDS")
    size = F.expr(f"INTERVAL {(WINDOW_MS + JOIN_BAND_MS) // 1000} SECONDS")
    cond = ((F.col("w_patient") == F.col("patient"))
            & (F.col("fever_time") >= F.col("window_time") - size)
            & (F.col("fever_time") <= F.col("window_time") + band)
            & (F.abs(F.unix_millis("fever_time") - F.unix_millis("last_pulse_at")) <= F.lit(JOIN_BAND_MS)))
    joined = high.join(fevers, cond)
    return joined.select("patient", "window_start", F.col("pulse_count").cast("int").alias("heart_rate"),
                         "temp_partition", "temp_offset", "temp_timestamp", "temperature", "unit")


def start_alert_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Run the alerts over everything available, then stop.

    Alerts go to ``state_dir/alerts``; ``state_dir/metrics`` has the number of
    alerts of each batch and their highest heart rate.
    """
    out, metrics = (os.path.join(state_dir, part) for part in ("alerts", "metrics"))
    figures = {"alerts": F.count(F.lit(1)), "max_heart_rate": F.max("heart_rate")}
    run_available(alert_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
                  .writeStream.outputMode("append").foreachBatch(lambda df, bid: write_observed(df, out, metrics, bid, figures)),
                  os.path.join(state_dir, "checkpoints", "alerts"))


def vitals_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vitals alerts from the continuous query, final windows only."""
    state = work_dir(spark, "vitals-alerts-stream")
    start_alert_stream(spark, tables_dir, state)
    found = read_if_written(spark, os.path.join(state, "alerts"))
    if found is None:
        return spark.createDataFrame([], "patient string, window_start timestamp, heart_rate int, "
                                         "temp_partition int, temp_offset bigint, temp_timestamp string, "
                                         "temperature double, unit string")
    return found.drop("batch_id").dropDuplicates(["patient", "window_start", "temp_partition", "temp_offset"])
