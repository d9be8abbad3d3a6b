"""Keyed logs stored as tables of envelope rows.

Every log row carries ``topic, partition, offset, timestamp, key, value`` as a
log consumer sees it (the layout of Spark's own Kafka source).  Keys and
values are raw bytes; decoders turn them into typed columns.

A log read back from storage can hold the same record twice in full (the same
topic, partition and offset).  :func:`distinct_records` keeps one copy; it is a
hash aggregate with a map-side partial step, so even a record copied millions
of times leaves each map task as a single row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
COORDINATES = ["topic", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of one stored table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored log and keep each record once."""
    return distinct_records(read_table(spark, tables_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None before the first run; any other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset); full copies collapse."""
    return df.dropDuplicates(COORDINATES)


def key_text(df: DataFrame | None = None) -> Column:
    """The record key decoded as UTF-8 text (null stays null)."""
    return F.col("key").cast("string")


def value_text() -> Column:
    """The record value decoded as UTF-8 text (a tombstone stays null)."""
    return F.col("value").cast("string")


def record_order(*cols: str) -> Column:
    """A struct that orders records, e.g. by (timestamp, partition, offset)."""
    return F.struct(*[F.col(c) for c in cols])


def partition_scan(log: DataFrame, partition: int) -> DataFrame:
    """Records of one log partition: offset, timestamp, key, value.

    The filter sits directly on the scan, so Parquet row groups whose
    partition statistics exclude the value are skipped.
    """
    return (log.where(F.col("partition") == F.lit(partition))
            .select("offset", "timestamp", "key", "value"))


def next_offsets(log: DataFrame) -> DataFrame:
    """Resume position per (topic, partition): highest offset read plus one.

    Gaps and repeated rows do not change a maximum, so no de-duplication is
    needed; the aggregate is partial on the map side.
    """
    return (log.groupBy("topic", "partition")
            .agg((F.max("offset") + F.lit(1)).alias("next_offset")))


def scan_from_offsets(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after a start offset per (topic, partition).

    ``starts`` has ``topic, partition, start_offset``; a partition missing
    from it is read from its beginning.  The start table has one row per log
    partition, which adaptive execution broadcasts once it has measured it.
    """
    s = starts.select("topic", "partition", "start_offset")
    return (log.join(s, ["topic", "partition"], "left")
            .where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
            .drop("start_offset"))
