"""What jobs write, and the jobs that build on it, on small logs made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from rillflow.operators.topk import board_changelog
from rillflow.plans import consumers, leaderboard, records, shipping, vitals
from rillflow.sources import outputs
from tests.logs import at, iso, write_log

REP, DES = "reported-state-events", "desired-state-events"


def _scores(tables, seed=5, n=300):
    pick = random.Random(seed)
    rows = [("score", i % 3, i, i * 700 + pick.choice([0, 0, 5]), None,
             {"score": pick.choice([0.0, -0.0, *range(1, 40)]), "product_id": pick.choice([1, 1, 1, 2]), "player_id": 7}) for i in range(n)]
    rows += [("score", 0, n, n * 700, None, "{cut"), rows[3], rows[3]]
    write_log(tables, "score_log", rows)
    write_log(tables, "player_log", [("player", 0, 0, -9, "7", {"id": 7, "name": "Ada"})])
    write_log(tables, "product_log", [("product", 0, p, -9, str(p), {"id": p, "name": f"game {p}"}) for p in (1, 2)])
    return sorted(rows[:n], key=lambda r: (r[3], r[1], r[2]))


def test_boards_after_every_score_match_a_plain_fold(spark):
    pick = random.Random(3)
    rows = [(pick.choice("aab"), at(pick.randrange(30) * 900), i, pick.choice([-0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t timestamp, o long, score double")
    found = {r.o: [(e.o, e.score) for e in r.board] for r in board_changelog(df, "k", "score", ["t", "o"], ["o", "score"], []).collect()}
    boards, expected = {}, {}
    for k, _, o, score in sorted(rows, key=lambda r: (r[1], r[2])):
        board = boards.setdefault(k, [])
        if all(score != s for _, s in board):
            board.append((o, score))
            board.sort(key=lambda e: -e[1])
            del board[3:]
        expected[o] = list(board)
    assert found == expected


def test_high_scores_log_holds_every_board_once(spark, scratch):
    given = _scores(scratch)
    output = os.path.join(scratch, "out")
    log = leaderboard.high_scores_log(spark, scratch, output).collect()
    assert len(log) == len(given)
    for part in {r.partition for r in log}:
        mine = sorted((r for r in log if r.partition == part), key=lambda r: r.offset)
        assert [r.offset for r in mine] == list(range(len(mine)))
        assert [r.timestamp for r in mine] == sorted(r.timestamp for r in mine)
    last = {r.key: json.loads(r.value)["high_scores"] for r in sorted(log, key=lambda r: r.offset)}
    boards = leaderboard.leaderboard_boards(spark, scratch).collect()
    assert {(k, i + 1, e["score"]) for k, b in last.items() for i, e in enumerate(b)} == {(str(r.product_id), r.rank, r.score) for r in boards}
    assert [tuple(r) for r in spark.read.parquet(f"{output}/rejects").collect()] == [("score", 0, len(given), "malformed")]


def test_daily_loads_end_with_the_final_boards(spark, scratch):
    given = _scores(scratch)
    rows = leaderboard.leaderboard_daily_loads(spark, scratch).collect()
    days = sorted({r.day for r in rows})
    assert len(days) == 3
    for day in days:
        for product in (1, 2):
            best = {json.dumps(r[5]["score"] + 0.0) for r in given if r[5]["product_id"] == product and at(r[3]).date() <= day}
            mine = [r for r in rows if r.day == day and r.product_id == product]
            assert [r.score for r in sorted(mine, key=lambda r: r.rank)] == sorted(map(float, best), reverse=True)[:3]
    assert all(r.changed for r in rows if r.day == days[0])
    final = {(r.product_id, r.rank, r.score) for r in leaderboard.leaderboard_boards(spark, scratch).collect()}
    assert {(r.product_id, r.rank, r.score) for r in rows if r.day == days[-1]} == final


def test_an_order_waits_for_the_next_address(spark, scratch):
    write_log(scratch, "order_log", [("order", 0, i, t, "c1", f"o{i}") for i, t in enumerate((1, 2, 5, 6, 9))])
    write_log(scratch, "address_log", [("address", 0, 0, 2, "c1", "X"), ("address", 0, 1, 5, "c1", None), ("address", 0, 2, 8, "c1", ""),
                                       ("address", 0, 3, 8, "c1", "Y"), ("address", 0, 4, 9, "c1", None), ("address", 0, 5, 9, "c2", "Z")])
    output = os.path.join(scratch, "out")
    got = {r.offset: (r.reason, r.shipment) for r in shipping.pending_shipments(spark, scratch, output).collect()}
    assert got == {0: ("unknown", "o0 send to X"), 2: ("removed", "o2 send to "), 3: ("removed", "o3 send to "), 4: ("removed", None)}
    assert {r.offset for r in shipping.shipping_asof(spark, scratch).collect()} == {1}
    log = spark.read.parquet(f"{output}/log").select(F.col("key").cast("string"), F.col("value").cast("string")).collect()
    assert sorted(tuple(r) for r in log) == [("c1", "o0 send to X"), ("c1", "o2 send to "), ("c1", "o3 send to ")]


def _state(power, kind, wind=10.0):
    return {"timestamp": iso(0), "wind_speed_mph": wind, "power": power, "type": kind}


def _drifts(rows: list[tuple]) -> set:
    """Drift periods by a plain walk over each device's events."""
    found, devices = set(), {}
    for row in dict.fromkeys((*r[:5], json.dumps(r[5])) for r in rows):
        devices.setdefault(row[4], []).append(row)
    for device, own in devices.items():
        power, began, n = {}, None, 0
        for topic, partition, offset, t, _, text in sorted(own, key=lambda r: (r[3], r[2], r[0])):
            state = json.loads(text)
            hot = topic == REP and isinstance(state, dict) and (state["wind_speed_mph"] or 0) > 50
            for signal in (False, True) if hot else (False,):
                kind, now = ("DESIRED", "OFF") if signal else (state["type"], state["power"]) if isinstance(state, dict) else (None, None)
                if device is None or kind not in ("DESIRED", "REPORTED"):
                    continue
                n, power[kind] = n + 1, now if now in ("ON", "OFF") else None
                both = power.get("DESIRED"), power.get("REPORTED")
                if None not in both and both[0] != both[1]:
                    began = began or (device, topic, partition, offset, signal, at(t), *both, n)
                elif began:
                    found.add((*began[:-1], at(t), n - began[-1]))
                    began = None
        if began:
            found.add((*began[:-1], None, n + 1 - began[-1]))
    return found


def test_log_health_counts_each_fault(spark, scratch):
    rows = [("t", 0, 3, 10, "a", "x"), ("t", 0, 3, 10, "a", "x"), ("t", 0, 5, 8.5, None, ""), ("t", 0, 6, 10, "a", "x"),
            ("t", 0, 9, 10, None, None), ("t", 0, 10, 10, None, None), ("t", 1, 0, 0, "a", "x")]
    write_log(scratch, "score_log", rows)
    log = spark.read.parquet(os.path.join(scratch, "score_log.parquet"))
    assert sorted(tuple(r) for r in consumers.log_health(log).collect()) == [
        ("t", 0, 5, 1, 3, 10, 3, 3, 2, 2, 1, 1500), ("t", 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0)]


def test_pulses_without_a_patient_move_time_but_fill_no_window(spark, scratch):
    write_log(scratch, "pulse_log", [("pulse", 0, 0, 1, "M", {"timestamp": iso(1)}), ("pulse", 0, 1, 2, None, {"timestamp": iso(500)}),
                                     ("pulse", 0, 2, 3, "M", {"timestamp": iso(2)}), ("pulse", 0, 3, 4, "M", "no json")])
    output = os.path.join(scratch, "out")
    assert [(r.patient, r.pulse_count) for r in vitals.vitals_window_store(spark, scratch, output).collect()] == [("M", 1)]
    assert spark.read.parquet(f"{output}/windows").count() == 1
    vitals.peek_metrics(spark, scratch, os.path.join(scratch, "peek"))
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "peek", "metrics")).collect()] == [(0, None)]
    lines = vitals.labelled_print(spark, scratch, output=os.path.join(scratch, "print"))
    assert sorted(r.value for r in spark.read.text(os.path.join(scratch, "print", "lines")).collect()) == sorted(r.line for r in lines.collect())


def test_records_are_routed_copied_and_set_aside(spark, scratch):
    write_log(scratch, "order_log", [("order", 0, 1, 1, "Pangyo", "abcdef"), ("order", 0, 2, 2, None, "abcdef"), ("order", 0, 3, 3, "1", None)])
    output = {name: os.path.join(scratch, name) for name in ("routed", "long", "copy")}
    records.route_by_key(spark, scratch, output=output["routed"])
    assert {d for d in os.listdir(os.path.join(output["routed"], "log")) if "=" in d} == {"target_partition=0", "target_partition=3"}
    assert [r.offset for r in spark.read.parquet(os.path.join(output["routed"], "rejects")).collect()] == [2]
    records.filter_long_values(spark, scratch, output=output["long"])
    assert [r.offset for r in spark.read.parquet(os.path.join(output["long"], "rejects")).collect()] == [3]
    assert records.copy_stream(spark, scratch, output=output["copy"]).count() == 3
    assert {r.topic for r in spark.read.parquet(os.path.join(output["copy"], "log")).collect()} == {"order-copy"}


def test_shuffles_of_a_job_grow_with_its_input(spark, scratch):
    """Tables of made-up numbers; splits are made small, so that little data counts as much."""
    parts, small = {}, {"spark.sql.files.maxPartitionBytes": "64k", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        for n in (100_000, 400_000):
            path = os.path.join(scratch, f"day 1/{n}")
            spark.range(n).select(F.rand(n).alias("x")).write.parquet(path)
            parts[n] = outputs.shuffle_parts(spark.read.parquet(path).groupBy("x").count())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert parts[400_000] >= 3 * parts[100_000] > 8
    written = outputs.write_part(spark.read.parquet(path).groupBy("x").count(), scratch, "counts")
    assert written.count() == 400_000
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
