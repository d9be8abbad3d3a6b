"""Connected components of a stored list of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; ``root`` is the smallest node that it reaches.

    ``links`` has two columns of long numbers, ``a`` and ``b``.  Each round
    hangs every node below the smallest node around it, first from the side
    of the larger neighbours and then from that of the smaller ones, until
    nothing moves: a logarithmic number of joins, each over no more rows than
    there are links.
    """
    edges, before = stored(links.where("a <> b").distinct(), "links"), None
    while True:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        near = hung.groupBy("a").agg(F.min("b").alias("m"))
        moved = hung.join(near, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(moved.unionByName(near.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
