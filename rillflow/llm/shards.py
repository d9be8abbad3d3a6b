"""Sharding: contiguous runs of text groups under the smallest possible largest shard.

Texts are ordered by hash and fall into a fixed number of groups, so equal
texts always share a group.  Only the group sizes reach the driver: a list of
fixed length, whatever the corpus holds.  A binary search finds the smallest
capacity under which a greedy pass fills no more than the wanted number of
shards, and the groups are cut there.

Defined results: null text has no bytes and shares a group with nothing else
but null texts; repeated rows each get a slot; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.storage import stored

GROUPS = 16_384
ROW_OVERHEAD = 8


def shards_needed(sizes: list[int], capacity: int) -> int:
    """Shards that a greedy pass fills without exceeding the capacity."""
    shards, room = 1, capacity
    for size in sizes:
        if size > room:
            shards, room = shards + 1, capacity
        room -= size
    return shards


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity for which no more than ``shards`` shards are needed."""
    low = max(max(sizes, default=0), -(-sum(sizes) // shards))
    high = sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if shards_needed(sizes, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group, in order."""
    capacity = smallest_capacity(sizes, shards)
    result, shard, room = [], 0, capacity
    for size in sizes:
        if size > room:
            shard, room = shard + 1, capacity
        room -= size
        result.append(shard)
    return result


def assign_shards(docs: DataFrame, shards: int, groups: int = GROUPS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``; slots count from 0 in each shard.

    Slots come from row numbers inside cells: parts of a group small enough
    for one task, so a text with very many copies is spread over many tasks.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("text"), F.lit(groups)).cast("int").alias("group")), "shard-rows")
    found = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("group").toPandas()
    share = max(1, 4 * int(found["rows"].sum()) // groups)
    plan = pd.DataFrame({"group": found["group"].astype("int32"), "shard": pd.Series(cut(found["size"].tolist(), shards), dtype="int32"),
                         "cells": (-(-found["rows"] // share)).astype("int64")})
    placed = rows.join(F.broadcast(spark.createDataFrame(plan, "group int, shard int, cells long")), "group")
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "size"), F.col("cells")).cast("int"))
    counts = placed.groupBy("shard", "group", "cell").count().orderBy("shard", "group", "cell").toPandas()
    counts["first"] = counts.groupby("shard")["count"].cumsum() - counts["count"]
    firsts = spark.createDataFrame(counts[["group", "cell", "first"]], "group int, cell int, first long")
    inside = Window.partitionBy("group", "cell").orderBy("doc_id", "text_crc32")
    return placed.join(F.broadcast(firsts), ["group", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.row_number().over(inside) - 1).alias("slot"))


def corpus_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Put every row of ``documents`` into shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
