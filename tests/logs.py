"""Build small stored logs for tests, in the same layout as the real tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

BASE = dt.datetime(2025, 2, 3, 0, 0, tzinfo=dt.timezone.utc)

ENVELOPE = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                      ("timestamp", pa.timestamp("ms", tz="UTC")), ("key", pa.binary()), ("value", pa.binary())])


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def iso(seconds: float) -> str:
    t = at(seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def enc(x):
    if x is None:
        return None
    if isinstance(x, (dict, list)):
        x = json.dumps(x)
    return x.encode("utf-8") if isinstance(x, str) else x


def write_log(tables_dir: str, name: str, rows: list[tuple]) -> None:
    """rows: (topic, partition, offset, seconds from BASE, key, value); value dicts become JSON."""
    cols = list(zip(*rows)) if rows else [[] for _ in range(6)]
    table = pa.table({
        "topic": list(cols[0]), "partition": list(cols[1]), "offset": list(cols[2]),
        "timestamp": [at(s) for s in cols[3]], "key": [enc(k) for k in cols[4]],
        "value": [enc(v) for v in cols[5]],
    }, schema=ENVELOPE)
    os.makedirs(tables_dir, exist_ok=True)
    pq.write_table(table, os.path.join(tables_dir, f"{name}.parquet"))


def write_files(tables_dir: str, rows: list[tuple]) -> None:
    """source_files rows: (file_name, version, seconds, content)."""
    cols = list(zip(*rows))
    table = pa.table({"file_name": list(cols[0]), "version": pa.array(cols[1], pa.int32()),
                      "modified_at": pa.array([at(s) for s in cols[2]], pa.timestamp("ms", tz="UTC")),
                      "content": list(cols[3])})
    pq.write_table(table, os.path.join(tables_dir, "source_files.parquet"))
