"""Changelog tables: latest value per key, snapshots and as-of lookups.

A changelog is a log whose record for a key replaces the previous one and
whose null value (a tombstone) deletes the key.  Its table is the latest
record per key.  Two readings are offered:

* :func:`latest_per_key` - the final snapshot, a ``max_by`` aggregate that is
  partial on the map side, so a key with many updates costs one row per map
  task;
* :func:`asof_lookup` - for each event, the changelog row current at the
  event's time.  Updates are merged with the events and the latest one is
  carried forward with the blocked running scan of
  :mod:`rillflow.operators.scan`, so a hot key is split by time blocks
  instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.scan import running, time_block


def latest_per_key(df: DataFrame, key: str | Column, order: list[str], fields: list[str],
                   key_name: str = "key") -> DataFrame:
    """One row per key with ``fields`` of its latest row by ``order``.

    Tombstones are kept in the result (callers drop them after deciding),
    so a delete is never skipped in favour of an older live value.
    """
    k = F.col(key) if isinstance(key, str) else key
    latest = F.max_by(F.struct(*[F.col(f) for f in fields]), F.struct(*[F.col(o) for o in order]))
    return (df.withColumn(key_name, k).groupBy(key_name).agg(latest.alias("__latest"))
            .select(key_name, "__latest.*"))


def asof_lookup(events: DataFrame, updates: DataFrame, key: str, time: str,
                event_order: list[str], update_order: list[str], fields: list[str],
                block_unit: str = "hour") -> DataFrame:
    """Attach to each event the latest update of its key at or before its time.

    ``events`` and ``updates`` both carry ``key`` and ``time``.  Updates with
    a time equal to the event's count as earlier.  Among updates with equal
    time, ``update_order`` (e.g. partition, offset) decides.  ``fields`` of
    the chosen update are added to the events as a struct column ``asof``
    (null when the key had no update yet).  A tombstone is a real update: the
    caller sees it (for example as a null value inside the struct) and drops
    the event.

    Both sides are merged and the latest update is carried forward by the
    blocked running scan.
    """
    tag = "__rf_is_event"
    ev_cols = events.columns
    e = events.select(
        *[F.col(c) for c in ev_cols],
        F.lit(1).alias(tag),
        *[F.col(o).alias(f"__rf_o{i}") for i, o in enumerate(event_order)],
        F.lit(None).cast(_struct_type(updates, fields)).alias("__rf_update"),
    )
    u = updates.select(
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols if c not in (key, time)],
        F.col(key), F.col(time),
        F.lit(0).alias(tag),
        *[F.col(o).alias(f"__rf_o{i}") for i, o in enumerate(update_order)],
        F.struct(*[F.col(f) for f in fields]).alias("__rf_update"),
    )
    # Order columns may differ in count between the two sides; pad the shorter.
    n = max(len(event_order), len(update_order))
    for i in range(n):
        c = f"__rf_o{i}"
        if c not in e.columns:
            e = e.withColumn(c, F.lit(None).cast(u.schema[c].dataType))
        if c not in u.columns:
            u = u.withColumn(c, F.lit(None).cast(e.schema[c].dataType))
    merged = e.unionByName(u.select(*e.columns))
    order = [time, tag] + [f"__rf_o{i}" for i in range(n)]
    scanned = running(merged, [key], order, F.col("__rf_update"), "last",
                      time_block(F.col(time), block_unit), "asof")
    return (scanned.where(F.col(tag) == 1)
            .drop(tag, "__rf_update", *[f"__rf_o{i}" for i in range(n)]))


def _struct_type(df: DataFrame, fields: list[str]):
    from pyspark.sql import types as T
    return T.StructType([T.StructField(f, df.schema[f].dataType) for f in fields])
