"""Rules that single records must follow: strict JSON, line ends, UTC text, one window per patient."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rillflow.functions.json import IS_OBJECT, decode_json
from rillflow.functions.time import format_instant_millis
from rillflow.operators.changelog import asof_lookup
from rillflow.plans.vitals import pulse_windows
from rillflow.sources.lines import file_lines
from rillflow.sources.logs import read_if_written


def test_only_one_whole_json_object_is_accepted(spark):
    texts = ['{"score": 1}', ' {"score": "1"} ', '{"score": 1} junk', "{'score': 1}", '{"score": 1}, {"score": 2}', '{"score"', "[]", "5", "", None]
    d = decode_json(F.col("t"), {"score": "double"})
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(d[IS_OBJECT], d["score"]).collect()
    assert [r[0] for r in found] == [True, True] + [False] * 8
    assert [r[1] for r in found[:2]] == [1.0, 1.0]


def test_one_carriage_return_is_removed(spark):
    files = spark.createDataFrame([("f", "a\r\r\nb\r\nc\n")], "file_name string, content string")
    assert [r.line for r in file_lines(files).orderBy("position").collect()] == ["a\r", "b", "c"]


def test_instant_text_is_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([(1738572577000,), (1738572577045,), (-1,)], "ms long").select(format_instant_millis(F.col("ms"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == ["2025-02-03T08:49:37Z", "2025-02-03T08:49:37.045Z", "1969-12-31T23:59:59.999Z"]


def test_a_patient_in_two_partitions_has_one_window(spark):
    at = dt.datetime(2025, 2, 3, 8)
    end = at + dt.timedelta(minutes=1)
    rows = [("pulse-events", p, "MRN1", at, at, end, False, at + dt.timedelta(hours=p)) for p in (0, 1, 1)]
    pulses = spark.createDataFrame(rows, "topic string, partition int, patient string, event_time timestamp, window_start timestamp, "
                                         "window_end timestamp, late boolean, stream_time timestamp")
    assert [(r.pulse_count, r.closed) for r in pulse_windows(pulses).collect()] == [(3, False)]


def test_lookup_as_of_updates_deletes_and_ties(spark):
    events = spark.createDataFrame([("a", t, 0, t) for t in (1, 2, 4, 6)], "k string, at long, p int, o long").withColumn("at", F.timestamp_seconds("at"))
    updates = spark.createDataFrame([("a", 2, 0, 1, "x"), ("a", 2, 0, 2, "y"), ("a", 5, 0, 3, None)], "k string, at long, up int, uo long, v string")
    found = asof_lookup(events, updates.withColumn("at", F.timestamp_seconds("at")), "k", "at", ["p", "o"], ["up", "uo"], ["v"])
    assert [r.asof and r.asof.v for r in found.orderBy("o").collect()] == [None, "y", "y", None]


def test_only_a_missing_folder_means_a_first_run(spark, scratch):
    assert read_if_written(spark, os.path.join(scratch, "none")) is None
    with open(os.path.join(scratch, "part-0.parquet"), "w") as f:
        f.write("a deliberately damaged file, made up for this test")
    with pytest.raises(Exception):
        read_if_written(spark, scratch).count()
