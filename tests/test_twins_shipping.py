"""Device twins, shipping joins and record-level jobs on hand-built logs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rillflow.plans import records, shipping
from rillflow.sources.lines import file_lines, ingest_new_lines, emitted_lines
from tests.logs import iso, write_files, write_log

REP, DES = "reported-state-events", "desired-state-events"


def _state(wind, power="ON", kind="REPORTED", t=0):
    return {"timestamp": iso(t), "wind_speed_mph": wind, "power": power, "type": kind}


def test_order_takes_the_address_current_when_placed(spark, scratch):
    # For one customer, in order: o1, address X, o2, address Y, o3, address removed, o4.
    write_log(scratch, "order_log", [("order", 0, 1, 1, "c1", "o1"), ("order", 0, 2, 3, "c1", "o2"),
                                     ("order", 0, 3, 5, "c1", "o3"), ("order", 0, 4, 7, "c1", "o4"),
                                     ("order", 0, 5, 8, None, "o5"), ("order", 0, 6, 9, "c2", None)])
    write_log(scratch, "address_log", [("address", 0, 1, 2, "c1", "X"), ("address", 0, 2, 4, "c1", "Y"),
                                       ("address", 0, 3, 6, "c1", None), ("address", 0, 4, 1, "c3", "")])
    got = sorted((r.offset, r.shipment) for r in shipping.shipping_asof(spark, scratch).collect())
    assert got == [(2, "o2 send to X"), (3, "o3 send to Y")]
    assert shipping.shipping_global(spark, scratch).count() == 0


def test_length_filter_routing_and_replication(spark, scratch):
    write_log(scratch, "order_log", [("order", 0, 1, 1, "Pangyo", "abcde"), ("order", 0, 2, 2, "seoul", "abcdef"),
                                     ("order", 1, 3, 3, None, "\U0001F600" * 3), ("order", 1, 4, 4, "1", None)])
    write_log(scratch, "address_log", [("address", 0, 1, 1, "c", "x")])
    kept = {r.offset for r in records.filter_long_values(spark, scratch).collect()}
    assert kept == {2, 3}
    routed = {r.key: r.target_partition for r in records.route_by_key(spark, scratch).collect()}
    assert routed == {"Pangyo": 0, "seoul": 0, "1": 3}
    topics = {r.topic for r in records.replicate_topics(spark, scratch).collect()}
    assert topics == {"A.order"}
    lens = {r.offset: (r.utf16_length, r.code_points) for r in records.value_lengths(spark, scratch).collect()}
    assert lens[3] == (6, 3)


def test_file_lines_resume_from_stored_positions(spark, scratch):
    write_files(scratch, [("inbox/a.txt", 1, 1, "a\r\n\nb\n"), ("inbox/a.txt", 2, 2, "a\r\n\nb\nc\n"),
                          ("inbox/b.txt", 1, 1, "x\n")])
    files = spark.read.parquet(os.path.join(scratch, "source_files.parquet"))
    state = os.path.join(scratch, "state")
    first = ingest_new_lines(spark, files.where("version = 1"), state, 1)
    assert sorted((r.file_name, r.position, r.line) for r in first.collect()) == [
        ("inbox/a.txt", 1, "a"), ("inbox/a.txt", 2, ""), ("inbox/a.txt", 3, "b"), ("inbox/b.txt", 1, "x")]
    second = ingest_new_lines(spark, files.where("version = 2"), state, 2)
    assert [(r.position, r.line) for r in second.collect()] == [(4, "c")]
    ingest_new_lines(spark, files.where("version = 2"), state, 2)   # a retried run replaces its own output
    assert emitted_lines(spark, state).count() == 5
    assert file_lines(files.where("version = 2").select("file_name", "content")).count() == 4
