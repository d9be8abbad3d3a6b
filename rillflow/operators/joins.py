"""Joins: lookups in snapshots and banded interval joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(events: DataFrame, table: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join events to a lookup snapshot.

    Spark chooses the broadcast itself, from the bytes it has measured.
    """
    return events.join(table, on, how)


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ms: Column, right_ms: Column,
                  band_ms: int) -> DataFrame:
    """Pairs of the same ``key`` whose times differ by at most ``band_ms`` (ends included).

    Both sides are cut into buckets of ``band_ms``; the left side is repeated
    into its own and both neighbouring buckets and the sides meet on
    (key, bucket), so a pair is found exactly once and a key with a long
    history never compares rows that are far apart in time.
    """
    lb, rb = "__rf_lbucket", "__rf_bucket"
    l = (left.withColumn("__rf_lms", left_ms)
         .withColumn(lb, F.floor(F.col("__rf_lms") / F.lit(band_ms)))
         .withColumn(rb, F.explode(F.array(F.col(lb) - 1, F.col(lb), F.col(lb) + 1))))
    r = (right.withColumn("__rf_rms", right_ms)
         .withColumn(rb, F.floor(F.col("__rf_rms") / F.lit(band_ms))))
    joined = l.join(r, [key, rb], "inner").where(F.abs(F.col("__rf_rms") - F.col("__rf_lms")) <= F.lit(band_ms))
    return joined.drop(lb, rb, "__rf_lms", "__rf_rms")
