"""Clean copies of logs for a replay."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import DataFrame

from rillflow.plans import replay
from rillflow.plans.consumers import LOGS, log_health
from rillflow.sources import outputs
from rillflow.sources.logs import read_table
from tests.logs import at, enc, write_log

# Made-up records: copies, records sent again, gaps, nulls, empty bytes and undecodable text.
ROWS = [("a", 0, 5, 1, "k", "x"), ("a", 0, 5, 1, "k", "x"), ("a", 0, 9, 1, "k", "x"), ("a", 0, 2_000_000, 0, "k", "x"),
        ("a", 0, 2_000_001, 0, None, "x"), ("a", 0, 2_000_002, 0, None, "x"), ("a", 0, 2_000_005, 0, "", "x"), ("a", 1, 7, 1, "k", "x"),
        ("a", 1, 8, 1, "k", None), ("a", 1, 9, 1, "k", ""), ("b", 1, 3, 1, "k", "{half"), ("b", 1, 4, 2, "k", "{half")]


def expected_rows(rows: list[tuple]) -> set:
    seen, found, place = set(), set(), defaultdict(int)
    for topic, partition, offset, seconds, key, value in sorted(set(rows), key=lambda r: r[:3]):
        if (topic, partition, seconds, key, value) not in seen:
            seen.add((topic, partition, seconds, key, value))
            found.add((topic, partition, place[topic, partition], offset, at(seconds).timestamp(), enc(key), enc(value)))
            place[topic, partition] += 1
    return found


def collected(df: DataFrame) -> list:
    return [(r.topic, r.partition, r.offset, r.source_offset, r.timestamp.timestamp(), r.key and bytes(r.key) if r.key != b"" else b"",
             None if r.value is None else bytes(r.value)) for r in df.collect()]


def test_every_record_is_written_once_without_gaps(spark, scratch):
    write_log(scratch, "turbine_log", ROWS)
    for name in LOGS:
        if name != "turbine_log":
            write_log(scratch, name, [(name, 0, 4, 0, "k", "v")] if name == "order_log" else [])
    out = f"{scratch}/clean"
    commits = spark.createDataFrame([("g1", "a", 0, 9), ("g2", "a", 0, 2_000_002), ("g1", "a", 1, 0), ("g1", "b", 1, 100), ("g1", "gone", 0, 3)],
                                    "consumer string, topic string, partition int, next_offset long")
    rows = collected(replay.replay_logs(spark, scratch, out, commits))
    assert len(rows) == len(set(rows)) and set(rows) == expected_rows([*ROWS, ("order_log", 0, 4, 0, "k", "v")])
    positions = {(r.consumer, r.topic, r.partition): r.next_offset for r in spark.read.parquet(f"{out}/commits").collect()}
    assert positions == {("g1", "a", 0): 1, ("g2", "a", 0): 3, ("g1", "a", 1): 0, ("g1", "b", 1): 2, ("g1", "gone", 0): 0}
    assert sorted(collected(replay.replay_logs(spark, scratch, out, commits)), key=str) == sorted(rows, key=str)


def test_a_consumer_that_has_read_everything_goes_on_at_the_end(spark, scratch):
    """Also where the last records of a partition were sent before, so that the clean copy has fewer."""
    for name in LOGS:
        write_log(scratch, name, [*ROWS, ("a", 0, 2_000_009, 0, None, "x")] if name == "turbine_log" else [])
    clean = replay.replay_logs(spark, scratch, f"{scratch}/clean")
    positions = {(r.topic, r.partition): r.next_offset for r in spark.read.parquet(f"{scratch}/clean/commits").collect()}
    assert positions == Counter((r.topic, r.partition) for r in clean.collect()) == {("a", 0): 4, ("a", 1): 3, ("b", 1): 2}


def test_each_log_is_read_and_stored_once(spark, scratch, monkeypatch):
    for name in LOGS:
        write_log(scratch, name, [(name, 0, 4, 0, "k", "v"), (name, 0, 4, 0, "k", "v"), (name, 0, 6, 0, "k", "v")])
    written = []
    for module in (replay, outputs):
        monkeypatch.setattr(module, "write_part", lambda df, folder, part, write=outputs.write_part: written.append((df, part)) or write(df, folder, part))
    clean = replay.replay_logs(spark, scratch)
    assert {(r.topic, r.offset, r.source_offset) for r in clean.collect()} == {(name, 0, 4) for name in LOGS}
    # One part for each log, the ends of the partitions and the committed positions.
    assert sorted(part for _, part in written) == sorted([*(f"{name}.parquet" for name in LOGS), "rows", "commits"])
    for df, part in written:
        if part.endswith(".parquet"):
            df.collect()
            final = df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
            assert (final.count("FileScan parquet"), final.count("ReusedExchange")) == (1, 1)


def test_a_clean_copy_is_healthy_and_complete(spark, tables, scratch):
    clean = replay.replay_logs(spark, tables, f"{scratch}/clean")
    before = log_health(reduce(DataFrame.unionByName, [read_table(spark, tables, n) for n in LOGS])).collect()
    after = log_health(reduce(DataFrame.unionByName, [read_table(spark, f"{scratch}/clean", n) for n in LOGS])).collect()
    assert clean.count() == sum(r.records - r.resent for r in before) == sum(r.records for r in after)
    assert all((r.copies, r.missing_offsets, r.resent, r.first_offset) == (0, 0, 0, 0) for r in after)
