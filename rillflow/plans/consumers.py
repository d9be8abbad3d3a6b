"""Log consumer jobs: resume positions, single-partition reads, value export and log health."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.scan import offset_block, running
from rillflow.session import work_dir
from rillflow.sources import logs
from rillflow.sources.logs import COORDINATES, read_log, read_table, value_text
from rillflow.sources.outputs import output_folder, write_part


def next_offsets(spark: SparkSession, tables_dir: str, log_name: str = "score_log", output: str | None = None) -> DataFrame:
    """Position to resume from for each topic and partition of a log, stored as committed progress in ``commits``."""
    reached = logs.next_offsets(read_table(spark, tables_dir, log_name))
    return write_part(reached, output_folder(reached, "next-offsets", output), "commits")


def partition_scan(spark: SparkSession, tables_dir: str, partition: int = 2, log_name: str = "score_log") -> DataFrame:
    """All records of one partition of a log."""
    return logs.partition_scan(read_log(spark, tables_dir, log_name), partition)


def export_lines(records: DataFrame, folder: str) -> None:
    """Write record values as text lines (UTF-8, each ending in a line feed); keys are dropped.

    Null values are skipped.  The folder is written in one job with Spark's
    commit protocol, so a retried task never leaves a line twice.
    """
    (records.where(F.col("value").isNotNull()).select(value_text().alias("value"))
     .write.option("lineSep", "\n").text(folder))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def export_value_lines(spark: SparkSession, tables_dir: str, log_name: str = "order_log") -> DataFrame:
    """Values of a log written to text files and read back, one line per record."""
    folder = os.path.join(work_dir(spark, "export-value-lines"), "lines")
    export_lines(read_log(spark, tables_dir, log_name), folder)
    return read_lines(spark, folder)


LOGS = ["score_log", "player_log", "product_log", "pulse_log", "body_temp_log", "post_log", "turbine_log", "address_log", "order_log"]


def log_health(log: DataFrame) -> DataFrame:
    """Copies, gaps, re-sent, late and empty records of each (topic, partition).

    Key and value are compared by one SHA-256 of both, so payloads are not
    shuffled.  A record is late when an earlier offset has a later time.
    """
    by = ["topic", "partition"]
    # The length of the key keeps apart what belongs to key and value.
    sizes = F.concat_ws(",", F.coalesce(F.length("key").cast("string"), F.lit("-")), F.coalesce(F.length("value").cast("string"), F.lit("-")))
    empty = F.lit("").cast("binary")
    content = F.concat(F.concat(sizes, F.lit(":")).cast("binary"), F.coalesce("key", empty), F.coalesce("value", empty))
    records = log.groupBy(*COORDINATES).agg(
        F.count("*").alias("rows"), F.first(F.struct(
            "timestamp", F.col("key").isNull().alias("no_key"), F.col("value").isNull().alias("no_value"),
            F.unhex(F.sha2(content, 256)).alias("digest"))).alias("record")).select(*COORDINATES, "rows", "record.*")
    records = write_part(records, output_folder(log, "log-health", None), "records")
    times = running(records, by, ["offset"], F.col("timestamp"), "max", offset_block(F.col("offset")), "latest", include_current=False)
    lateness = F.when(F.col("timestamp") < F.col("latest"), F.unix_micros("latest") - F.unix_micros("timestamp"))
    first, last, n = F.min("offset"), F.max("offset"), F.count("*")
    report = times.groupBy(*by).agg(
        n.alias("records"), (F.sum("rows") - n).alias("copies"), first.alias("first_offset"), last.alias("last_offset"),
        (last - first + 1 - n).alias("missing_offsets"), F.count_if("no_key").alias("null_keys"),
        F.count_if("no_value").alias("null_values"), F.count(lateness).alias("late"),
        F.floor(F.coalesce(F.max(lateness), F.lit(0)) / 1000).alias("max_lateness_ms"))
    sent = records.groupBy(*by, "timestamp", "digest").agg((F.count("*") - 1).alias("again"))
    resent = sent.groupBy(*by).agg(F.sum("again").alias("resent"))
    return report.join(resent, by).select(*by, "records", "copies", "first_offset", "last_offset", "missing_offsets", "null_keys",
                                          "null_values", "resent", "late", "max_lateness_ms")


def log_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of every partition of all nine logs, for a look before a replay."""
    return log_health(reduce(DataFrame.unionByName, [read_table(spark, tables_dir, name) for name in LOGS]))
