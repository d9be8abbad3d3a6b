"""Running aggregates over ordered keyed records, split into blocks.

Stream processors fold records one by one per key or per log partition.  In
Spark a running value is a window function, but a window over a whole key puts
that key in one task, and one key may hold a large share of the data.  Here
every running aggregate is computed in two levels:

1. rows are cut into blocks (for example an hour of event time, or a range of
   offsets) that are monotone in the order, and the running value is computed
   inside each (key, block) by a window;
2. each block is summarized to one row, the summaries of earlier blocks are
   combined by a window over the (small) block table, and the carried value is
   joined back and merged with the in-block value.

No task ever holds more than one block of one key, and the block table has one
row per key and block, so the plan holds for keys of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "__rf_block"
_AT = "__rf_at"
_VALUE = "__rf_value"
_IN = "__rf_in"
_CARRY = "__rf_carry"
_SUMMARY = "__rf_summary"


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def running(df: DataFrame, by: list[str], order: list[str], value: Column | dict | None, how: str,
            block: Column, out: str | None = None, include_current: bool = True) -> DataFrame:
    """Add the running aggregate of ``value`` per ``by`` in ``order``.

    ``how`` is ``max`` (largest value so far), ``last`` (latest non-null value
    so far) or ``count`` (1-based position of the row).  ``value`` is one
    column (written to ``out``) or a dict of output name to column, all
    aggregated the same way in one pass.  ``include_current`` false gives the
    value over strictly earlier rows.  ``block`` must never decrease along
    ``order`` within a key (for instance a truncation of the first order
    column).
    """
    values = value if isinstance(value, dict) else {out: value}
    return running_values(df, by, order, {n: (how, v, include_current) for n, v in values.items()}, block)


def running_values(df: DataFrame, by: list[str], order: list[str], values: dict[str, tuple[str, Column | None, bool]],
                   block: Column) -> DataFrame:
    """Add several running aggregates in one pass: output name to ``how``, value and ``include_current`` of :func:`running`."""
    names = list(values)
    # One struct is the key of the window and of the join, so rows are shuffled once; structs with equal nulls are equal.
    d = df.withColumn(_BLOCK, F.struct(*by, block.alias(_AT)))
    vcol = {n: f"{_VALUE}_{i}" for i, n in enumerate(names)}
    icol = {n: f"{_IN}_{i}" for i, n in enumerate(names)}
    scol = {n: f"{_SUMMARY}_{i}" for i, n in enumerate(names)}
    ccol = {n: f"{_CARRY}_{i}" for i, n in enumerate(names)}
    for n, (_, v, _) in values.items():
        if v is not None:
            d = d.withColumn(vcol[n], v)
    ordering = _cols(order)
    w = Window.partitionBy(_BLOCK).orderBy(*ordering)
    key = F.col(_BLOCK)
    earlier = Window.partitionBy(*[key[c] for c in by]).orderBy(key[_AT]).rowsBetween(Window.unboundedPreceding, -1)
    summaries, carries = [], []
    for n, (how, _, include_current) in values.items():
        v = vcol[n]
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
        if how == "max":
            d = d.withColumn(icol[n], F.max(v).over(frame))
            summaries.append(F.max(v).alias(scol[n]))
            carries.append(F.max(scol[n]).over(earlier).alias(ccol[n]))
        elif how == "last":
            d = d.withColumn(icol[n], F.last(v, ignorenulls=True).over(frame))
            summaries.append(F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.struct(*ordering))).alias(scol[n]))
            carries.append(F.last(scol[n], ignorenulls=True).over(earlier).alias(ccol[n]))
        elif how == "count":
            d = d.withColumn(icol[n], F.row_number().over(w) - (0 if include_current else 1))
            summaries.append(F.count(F.lit(1)).alias(scol[n]))
            carries.append(F.sum(scol[n]).over(earlier).alias(ccol[n]))
        else:
            raise ValueError(f"unknown running aggregate {how!r}")

    d = d.join(d.groupBy(_BLOCK).agg(*summaries).select(_BLOCK, *carries), _BLOCK, "left")
    for n, (how, _, _) in values.items():
        if how == "max":
            merged = F.greatest(F.col(icol[n]), F.col(ccol[n]))
        elif how == "last":
            merged = F.coalesce(F.col(icol[n]), F.col(ccol[n]))
        else:
            merged = F.col(icol[n]) + F.coalesce(F.col(ccol[n]), F.lit(0))
        d = d.withColumn(n, merged)
    return d.drop(_BLOCK, *icol.values(), *ccol.values(), *vcol.values())


def time_block(ts: Column, unit: str = "hour") -> Column:
    """Block of records by event time, e.g. one hour."""
    return F.date_trunc(unit, ts)


def offset_block(offset: Column, size: int = 1 << 20) -> Column:
    """Block of records by offset range within a log partition."""
    return F.floor(offset / F.lit(size))
