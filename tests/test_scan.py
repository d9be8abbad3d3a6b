"""Blocked running aggregates agree with a plain window over the whole key."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from rillflow.operators.scan import running
from tests.compare import shuffles


def _data(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        v = None if rnd.random() < 0.3 else rnd.randint(-50, 50)
        rows.append((k, i, i // 17, v))
    return spark.createDataFrame(rows, "k string, seq int, blk int, v int")


def test_running_max_last_and_count_match_brute_force(spark):
    df = _data(spark)
    blk = F.floor(F.col("seq") / 23)
    got = running(df, ["k"], ["seq"], F.col("v"), "max", blk, "m")
    got = running(got, ["k"], ["seq"], F.col("v"), "max", blk, "mp", include_current=False)
    got = running(got, ["k"], ["seq"], F.col("v"), "last", blk, "l")
    got = running(got, ["k"], ["seq"], None, "count", blk, "c")
    w = Window.partitionBy("k").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    want = (df.withColumn("m", F.max("v").over(upto))
            .withColumn("mp", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("l", F.last("v", ignorenulls=True).over(upto))
            .withColumn("c", F.row_number().over(w)))
    cols = ["k", "seq", "m", "mp", "l", "c"]
    a = Counter(tuple(r) for r in got.select(*cols).collect())
    b = Counter(tuple(r) for r in want.select(*cols).collect())
    assert a == b


def test_rows_are_shuffled_once(spark):
    got = running(_data(spark), ["k"], ["seq"], F.col("v"), "max", F.floor(F.col("seq") / 23), "m")
    # The rows, the summaries of blocks by block and by key, and the carried values.
    assert shuffles(got) == 4
