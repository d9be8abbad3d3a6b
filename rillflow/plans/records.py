"""Record-level jobs over plain text logs: filters, measures, copies, routing.

These are the small building blocks of log processing: keep values longer
than a limit (lengths in UTF-16 code units, as Java strings count them),
measure values, copy or replicate logs, greet each record, route keyed
records to partitions by the producer key hash, and run caller code per
record.  All of them are narrow (no shuffle) apart from
dropping copied records of the stored log.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.hashing import key_hash_partition
from rillflow.functions.text import code_points, utf16_length
from rillflow.sources.logs import distinct_records, key_text, read_log, read_table, value_text
from rillflow.sources.outputs import output_folder, write_part

MIN_LENGTH = 5
PINNED_KEY = "Pangyo"
ROUTED_PARTITIONS = 4
GREETING = "(DSL) Hello, "


def long_values(log: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Records whose value is longer than ``min_length`` UTF-16 code units (null values excluded)."""
    v = value_text()
    return log.where(F.col("value").isNotNull() & (utf16_length(v) > F.lit(min_length)))


def filter_long_values(spark: SparkSession, tables_dir: str, min_length: int = MIN_LENGTH, output: str | None = None) -> DataFrame:
    """Order records whose text value is longer than five UTF-16 code units.

    Kept records are written unchanged to ``log``; those without a value are set aside in ``rejects``.
    """
    kept = long_values(read_log(spark, tables_dir, "order_log"), min_length)
    folder = output_folder(kept, "long-values", output)
    write_part(null_value_rejects(spark, tables_dir), folder, "rejects")
    kept = write_part(kept, folder, "log")
    return kept.select("partition", "offset", key_text().alias("key"), value_text().alias("value"))


def null_value_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records set aside by the length filter because their value is null."""
    return set_aside(read_table(spark, tables_dir, "order_log"), F.col("value").isNull(), "null_value")


def set_aside(log: DataFrame, wrong: Column, reason: str) -> DataFrame:
    """Coordinates of the records that meet ``wrong``, each once, with the reason."""
    return distinct_records(log.where(wrong).select("topic", "partition", "offset", F.lit(reason).alias("reason")))


def value_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each text value in UTF-16 code units and in code points."""
    log = read_log(spark, tables_dir, "order_log").where(F.col("value").isNotNull())
    v = value_text()
    return log.select("partition", "offset", utf16_length(v).cast("int").alias("utf16_length"),
                      code_points(v).cast("int").alias("code_points"))


def copy_records(log: DataFrame, target_topic: str) -> DataFrame:
    """The records re-addressed to ``target_topic``; keys, values and times unchanged."""
    return log.withColumn("topic", F.lit(target_topic))


def copy_stream(spark: SparkSession, tables_dir: str, target_topic: str = "order-copy", output: str | None = None) -> DataFrame:
    """Order records copied once each to the target log, as read back from it."""
    copies = copy_records(read_log(spark, tables_dir, "order_log"), target_topic)
    return write_part(copies, output_folder(copies, target_topic, output), "log").select("key", "value", "timestamp")


def greeting(value: Column) -> Column:
    """``(DSL) Hello, `` and the value; a null value reads ``null``."""
    return F.concat(F.lit(GREETING), F.coalesce(value, F.lit("null")))


def log_line(record: dict) -> None:
    """Hand a record's line to the executor's own logger."""
    logging.getLogger("rillflow.greetings").info(record["line"])


def greet_records(spark: SparkSession, tables_dir: str, deliver: Callable[[dict], None] = log_line) -> DataFrame:
    """A greeting line for each record of a text log, handed to ``deliver`` one by one."""
    log = read_log(spark, tables_dir, "player_log")
    lines = log.select("partition", "offset", greeting(value_text()).alias("line"))
    lines = write_part(lines, output_folder(lines, "greetings", None), "lines")
    deliver_each(lines, deliver)
    return lines


def deliver_each(df: DataFrame, action: Callable[[dict], None]) -> None:
    """Hand every row to a per-record side effect, on the executors."""
    def run(rows):
        for r in rows:
            action(r.asDict())
    df.foreachPartition(run)


def route(key: Column, partitions: int = ROUTED_PARTITIONS, pinned: str = PINNED_KEY) -> Column:
    """Target partition of a key: the pinned key goes to 0, others by murmur2 hash."""
    return (F.when(key == F.lit(pinned.encode("utf-8")), F.lit(0))
            .otherwise(key_hash_partition(key, partitions)).cast("int"))


def route_by_key(spark: SparkSession, tables_dir: str, partitions: int = ROUTED_PARTITIONS, output: str | None = None) -> DataFrame:
    """Keyed order records written to one folder per target partition; null keys are set aside in ``rejects``."""
    log = read_log(spark, tables_dir, "order_log").where(F.col("key").isNotNull())
    routed = log.withColumn("target_partition", route(F.col("key"), partitions))
    folder = output_folder(log, "routed", output)
    write_part(set_aside(read_table(spark, tables_dir, "order_log"), F.col("key").isNull(), "null_key"), folder, "rejects")
    write_routed(routed, f"{folder}/log")
    written = spark.read.schema(routed.schema).parquet(f"{folder}/log")
    return written.select("partition", "offset", key_text().alias("key"), "target_partition")


def route_with_explicit(records: DataFrame, explicit: str = "explicit_partition",
                        partitions: int = ROUTED_PARTITIONS) -> DataFrame:
    """Target partition: an explicitly given partition wins, else key routing."""
    return records.withColumn("target_partition",
                              F.coalesce(F.col(explicit).cast("int"), route(F.col("key"), partitions)))


def write_routed(records: DataFrame, path: str) -> None:
    """Write records grouped into one folder per target partition."""
    records.write.partitionBy("target_partition").parquet(path)


def replicate(log: DataFrame, alias: str, topic_pattern: str) -> DataFrame:
    """Records of topics matching the whole pattern, renamed ``<alias>.<topic>``."""
    anchored = f"^(?:{topic_pattern})$"
    return (log.where(F.col("topic").rlike(anchored))
            .select(F.concat(F.lit(alias + "."), F.col("topic")).alias("topic"), "partition", "timestamp", "key",
                    "value"))


def replicate_topics(spark: SparkSession, tables_dir: str, alias: str = "A", topic_pattern: str = "order",
                     output: str | None = None) -> DataFrame:
    """One-way replication of allowlisted topics to a target log, renamed with the source alias."""
    source = read_log(spark, tables_dir, "order_log").unionByName(read_log(spark, tables_dir, "address_log"))
    copies = replicate(source, alias, topic_pattern)
    return write_part(copies, output_folder(copies, "replica", output), "log")


# ---------------------------------------------------------------- caller code per record

def process_records_with(df: DataFrame, process: Callable[[dict], list[tuple]], schema: T.StructType | str,
                         setup: Callable[[], object] | None = None,
                         teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Run ``process`` on every record; it returns zero or more output rows.

    ``setup`` runs once per task before the first record and its result is
    passed to ``process`` as ``record['_ctx']``; ``teardown`` runs after the
    last record, also when the task fails.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = out_schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = setup() if setup else None
        try:
            for pdf in batches:
                rows: list[tuple] = []
                cols = list(pdf.columns)
                for values in zip(*[pdf[c].tolist() for c in cols]):
                    rec = dict(zip(cols, values))
                    rec["_ctx"] = ctx
                    rows.extend(process(rec))
                yield pd.DataFrame(rows, columns=names)
        finally:
            if teardown:
                teardown(ctx)

    return df.mapInPandas(run, out_schema)


ORDER_LINE = re.compile(r"^(ORD-\S+) (\d+)x (.+)$")
ORDER_ITEM_SCHEMA = "partition int, offset bigint, order_id string, quantity int, item string"


def _order_item(rec: dict) -> list[tuple]:
    m = rec["_ctx"].match(rec["text"]) if rec["text"] is not None else None
    if not m:
        return []
    return [(rec["partition"], rec["offset"], m.group(1), int(m.group(2)), m.group(3))]


def process_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller code per order record: parse ``ORD-… Nx goods`` into an order item.

    Records that do not hold such an order emit nothing; the pattern is
    compiled once per task in the setup step.
    """
    log = read_log(spark, tables_dir, "order_log").select("partition", "offset", value_text().alias("text"))
    return process_records_with(log, _order_item, ORDER_ITEM_SCHEMA, setup=lambda: ORDER_LINE)
