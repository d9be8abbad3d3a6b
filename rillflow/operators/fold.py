"""Ordered folds over keyed records with caller-supplied code.

The general user-code surface: records are hash-partitioned by key, sorted by
key and order inside each partition, and handed to Python in Arrow batches.
A fold keeps its state only while the key stays the same, so a task holds one
key's state at a time, never a whole group in memory, and the Python worker
is called once per batch rather than once per key.

A fold whose states can be merged needs no key in one task:
:func:`fold_in_parts` cuts the ordered records into parts of equal size,
wherever that cuts a key, and merges the states of a key's parts in order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def sorted_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Hash-partition by ``keys`` and sort each partition by keys then ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def fold_sorted(df: DataFrame, keys: list[str], order: list[str],
                init: Callable[[tuple], Any],
                step: Callable[[Any, dict], tuple[Any, list[tuple]]],
                schema: T.StructType, setup: Callable[[], Any] | None = None,
                teardown: Callable[[Any], None] | None = None,
                finish: Callable[[tuple, Any], list[tuple]] | None = None) -> DataFrame:
    """Fold each key's records in ``order``.

    ``init(key)`` gives the starting state of a key; ``step(state, record)``
    returns the new state and the output rows (tuples matching ``schema``) for
    one record, given as a dict of column values.  ``setup`` runs once per
    task before the first record (its result is passed as ``record['_ctx']``),
    and ``teardown`` once after the last.  ``finish(key, state)``, when
    given, adds output rows once a key's records are all folded.
    """
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = setup() if setup else None
        current = object()
        state = None
        try:
            for pdf in batches:
                out: list[tuple] = []
                cols = list(pdf.columns)
                for values in zip(*[pdf[c].tolist() for c in cols]):
                    rec = dict(zip(cols, values))
                    k = tuple(rec[c] for c in keys)
                    if k != current:
                        if finish and state is not None:
                            out.extend(finish(current, state))
                        current, state = k, init(k)
                    if ctx is not None:
                        rec["_ctx"] = ctx
                    state, rows = step(state, rec)
                    out.extend(rows)
                yield pd.DataFrame(out, columns=names)
            if finish and state is not None:
                yield pd.DataFrame(finish(current, state), columns=names)
        finally:
            if teardown:
                teardown(ctx)

    return sorted_by_key(df, keys, order).mapInPandas(run, schema)


def fold_in_parts(df: DataFrame, keys: list[str], order: list[str], init: Callable[[], Any], step: Callable[[Any, dict], Any],
                  merge: Callable[[Any, Any], Any], finish: Callable[[tuple, Any], list[tuple]], schema: T.StructType) -> DataFrame:
    """Fold each key's records in ``order``, with a key's records spread over as many tasks as they fill.

    ``step(state, record)`` adds a record to a state that started from
    ``init()``; ``merge(earlier, later)`` joins the states of two neighbouring
    stretches of records; ``finish(key, state)`` gives the output rows.
    States are made of what JSON can hold.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, state = TaskContext.get().partitionId(), None, None
        for pdf in batches:
            done = []
            for record in pdf.to_dict("records"):
                key = tuple(record[c] for c in keys)
                if key != held:
                    if held is not None:
                        done.append((*held, part, json.dumps(state)))
                    held, state = key, init()
                state = step(state, record)
            yield pd.DataFrame(done, columns=[*keys, "part", "state"])
        if held is not None:
            yield pd.DataFrame([(*held, part, json.dumps(state))], columns=[*keys, "part", "state"])

    def join(state: Any, record: dict) -> tuple[Any, list[tuple]]:
        later = json.loads(record["state"])
        return (later if state is None else merge(state, later)), []

    states = T.StructType([*(df.schema[c] for c in keys), T.StructField("part", T.IntegerType()), T.StructField("state", T.StringType())])
    parts = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).mapInPandas(fold, states)
    return fold_sorted(parts, keys, ["part"], lambda key: None, join, schema, finish=finish)
