"""Top-k boards of distinct scores per key.

A board keeps the k highest *distinct* scores of a key.  An equal score does
not displace the entry already there, so each score on the board carries its
earliest record; the lowest entry leaves when a higher score arrives.  The
cut-off only rises, so the final board is simply the k highest distinct
scores, each with its earliest row, which needs no sequential fold at all:

* :func:`top_k_distinct` first keeps the earliest row per (key, score) with a
  ``min_by`` aggregate (partial on the map side, so a hot key shrinks to its
  distinct scores before the shuffle), then ranks with ``row_number`` under a
  ``<= k`` filter, which Spark executes as a window group limit: each map task
  forwards at most k rows per key.
* :func:`board_changelog` emits the whole board after every record, as a
  stream processor with caching off does.  It splits each key's history into
  time blocks, summarizes every block to its own top k, carries the board of
  all earlier blocks into each block, and runs only inside a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.scan import time_block


def normalized_score(score: Column) -> Column:
    """Adding 0.0 turns -0.0 into 0.0, so the two count as one score."""
    return score + F.lit(0.0)


def top_k_distinct(df: DataFrame, keys: list[str], score: str, order: list[str], fields: list[str],
                   k: int = 3, rank_name: str = "rank") -> DataFrame:
    """The k highest distinct ``score`` values per ``keys``, each with its earliest row.

    Returns ``keys``, ``rank`` (1 is highest) and ``fields`` of that row.
    """
    norm = "__rf_norm"
    carried = [f for f in dict.fromkeys(fields + order) if f not in keys]
    firsts = (df.withColumn(norm, normalized_score(F.col(score)))
              .groupBy(*keys, norm)
              .agg(F.min_by(F.struct(*[F.col(f) for f in carried]),
                            F.struct(*[F.col(o) for o in order])).alias("__rf_first")))
    w = Window.partitionBy(*keys).orderBy(F.col(norm).desc())
    ranked = firsts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
    return ranked.select(*keys, rank_name, *[F.col(f"__rf_first.{f}").alias(f) for f in carried])


def board_list(board_rows: DataFrame, keys: list[str], rank: str, entry_fields: list[str],
               out: str = "board") -> DataFrame:
    """Collect a board (at most k rows per key) into one best-first list."""
    entry = F.struct(F.col(rank).alias("__rank"), *[F.col(f) for f in entry_fields])
    return (board_rows.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(entry)).alias("__entries"))
            .select(*keys, F.transform("__entries", lambda e: e.dropFields("__rank")).alias(out)))


def running_boards(df: DataFrame, by: list[str], order: list[str], score: str, entry: str, k: int) -> DataFrame:
    """Add ``board``: the entries of the k highest distinct scores so far, best first.

    The first place is a running maximum.  Whatever it turns down at a record
    (the score itself or the former holder of the place) competes for the next
    place, so k window functions over one sorted partition give the board.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    # Of equal scores the older one is the greater, so it keeps its place.
    d = df.withColumn("__rf_new", F.struct(normalized_score(F.col(score)).alias("score"), (-F.row_number().over(w)).alias("age"),
                                           F.col(entry).alias("entry")))
    places = [f"__rf_place_{i}" for i in range(k)]
    new, held = F.col("__rf_new"), F.col("__rf_held")
    for place in places:
        d = (d.withColumn("__rf_held", F.max("__rf_new").over(earlier))
             .withColumn(place, F.greatest(new, held))
             .withColumn("__rf_new", F.when(new["score"] != held["score"], F.least(new, held))))
    board = F.filter(F.array(*[F.col(p)["entry"] for p in places]), lambda e: e.isNotNull())
    return d.withColumn("board", board).drop("__rf_new", "__rf_held", *places)


def carried_boards(tops: DataFrame, key: str, block: str, score: str, rank: str, fields: list[str], k: int = 3) -> DataFrame:
    """The entries on a key's board when each of its blocks begins, from the top scores of all its blocks.

    One row per key, block and entry: ``key``, ``block``, ``entry`` with
    ``fields``, and ``score``.  A key's first block has none.
    """
    entry = F.struct(*[F.col(f) for f in fields]).alias("entry")
    after = (running_boards(tops.select(key, block, rank, score, entry), [key], [block, rank], score, "entry", k)
             .groupBy(key, block).agg(F.max_by("board", rank).alias("board")))
    following = F.lead(block).over(Window.partitionBy(key).orderBy(block))
    return (after.select(key, following.alias(block), "board").where(F.col(block).isNotNull())
            .select(key, block, F.explode("board").alias("entry")).withColumn(score, F.col("entry")[score]))


def boards_in_blocks(records: DataFrame, carried: DataFrame, key: str, block: str, score: str, order: list[str], fields: list[str],
                     emit: list[str], k: int = 3) -> DataFrame:
    """The board after every record, where blocks start from their ``carried`` entries."""
    entry = F.struct(*[F.col(f) for f in fields]).alias("entry")
    columns = list(dict.fromkeys([*order, *emit]))
    given = records.select(key, block, *[c for c in columns if c not in (key, block)], F.col(score).alias("__rf_score"), entry, F.lit(1).alias("__rf_kind"))
    starts = carried.select(key, block, F.col(score).alias("__rf_score"), "entry", F.lit(0).alias("__rf_kind"))
    boards = running_boards(given.unionByName(starts, allowMissingColumns=True), [key, block], ["__rf_kind", *order],
                            "__rf_score", "entry", k)
    return boards.where(F.col("__rf_kind") == 1).select(key, *[c for c in columns if c != key], "board")


def board_changelog(df: DataFrame, key: str, score: str, order: list[str], fields: list[str], emit: list[str],
                    k: int = 3, block_unit: str = "hour") -> DataFrame:
    """The whole board of ``key`` after every record, in ``order``.

    ``order`` starts with a timestamp that defines the time blocks.  Output:
    one row per record with ``key``, ``order``, ``emit`` and ``board``, an
    array of entries with ``fields``, best first.
    """
    blk, rank = "__rf_block", "__rf_rank"
    d = df.withColumn(blk, time_block(F.col(order[0]), block_unit))
    tops = top_k_distinct(d, [key, blk], score, order, list(dict.fromkeys([*fields, score])), k=k, rank_name=rank)
    return boards_in_blocks(d, carried_boards(tops, key, blk, score, rank, fields, k), key, blk, score, order, fields, emit, k)
