"""Caller code with persistent per-key state over a keyed log stream.

:func:`process_with_state` wraps ``applyInPandasWithState``: the caller gives
an initializer and a step function over plain Python values; records of a
key within a micro-batch are applied in the given order, the state is kept
(as JSON) in Spark's checkpointed state store between batches and restarts,
and each step may emit zero or more rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillflow.plans.twins import decode_states
from rillflow.session import work_dir
from rillflow.sources.logs import COORDINATES, read_if_written
from rillflow.streaming.common import read_log_stream, run_available, write_batch


def process_with_state(stream: DataFrame, key: str, order: list[str], init: Callable[[Any], Any],
                       step: Callable[[Any, dict], tuple[Any, list[tuple]]], schema: str | T.StructType) -> DataFrame:
    """Fold each key's records into JSON-serializable state, emitting rows per record.

    The state also holds the highest offset seen in each log partition, so a
    copied record is applied once, in whichever batch its copy arrives.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = out_schema.names

    def run(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        st, seen = json.loads(state.get[0]) if state.exists else (init(k[0]), {})
        pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates(COORDINATES).sort_values(order)
        log = pdf["topic"] + "/" + pdf["partition"].astype(str)
        pdf = pdf[pdf["offset"] > log.map(lambda x: seen.get(x, -1))]
        seen |= {x: int(n) for x, n in pdf["offset"].groupby(log).max().items()}
        rows: list[tuple] = []
        for rec in pdf.to_dict("records"):
            st, emitted = step(st, rec)
            rows.extend(emitted)
        state.update((json.dumps((st, seen)),))
        yield pd.DataFrame(rows, columns=names)

    return stream.groupBy(key).applyInPandasWithState(run, out_schema, "state string", "append",
                                                      GroupStateTimeout.NoTimeout)


# A caller step: count each device's events and report every new wind record.
def _wind_record_init(_device):
    return {"events": 0, "max_wind": None}


def _wind_record_step(st, rec):
    st["events"] += 1
    w = rec["wind_speed_mph"]
    if w is not None and not pd.isna(w) and (st["max_wind"] is None or w > st["max_wind"]):
        st["max_wind"] = float(w)
        return st, [(rec["device_id"], rec["topic"], int(rec["partition"]), int(rec["offset"]), float(w),
                     st["events"])]
    return st, []


WIND_RECORD_SCHEMA = "device_id string, topic string, partition int, offset bigint, wind_speed_mph double, events bigint"


def turbine_wind_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, every event that sets a new highest wind speed, with the running event count."""
    state = work_dir(spark, "process-with-state")
    states = decode_states(read_log_stream(spark, tables_dir, "turbine_log")).withColumn(
        "record_ms", F.unix_millis("record_time"))
    out = process_with_state(states, "device_id", ["record_ms", "offset", "topic"], _wind_record_init,
                             _wind_record_step, WIND_RECORD_SCHEMA)
    target = os.path.join(state, "records")
    run_available(out.writeStream.outputMode("append").foreachBatch(lambda df, bid: write_batch(df, target, bid)),
                  os.path.join(state, "checkpoints", "records"))
    found = read_if_written(spark, target)
    return spark.createDataFrame([], WIND_RECORD_SCHEMA) if found is None else found.drop("batch_id")
