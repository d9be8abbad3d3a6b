"""Caller code run from SQL, and player counts from stored sketches."""

from __future__ import annotations

import datetime as dt
import random

from rillflow.operators.processors import RecordProcessor, register_processor
from rillflow.plans import active_players, order_numbers
from tests.logs import write_log


def test_long_orders_are_numbered_for_each_customer(spark, scratch):
    """Made-up orders with equal times, copies, and records without key or value."""
    pick = random.Random(2)
    values = ["abcde", "abcdef", "ab\U0001F600cd", "ab\U0001F600c", "", None, "seventh"]
    rows = [("order", i % 3, i, pick.randrange(40), pick.choice(["c1", "c2", "c3", None]), pick.choice(values)) for i in range(300)]
    write_log(scratch, "order_log", rows + rows[:50])
    seen: dict = {}
    expected = set()
    for _, partition, offset, _, key, value in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        if key is not None and value in ("abcdef", "ab\U0001F600cd", "seventh"):
            seen[key] = seen.get(key, 0) + 1
            expected.add((partition, offset, key, seen[key], value))
    found = [tuple(r) for r in order_numbers.numbered_long_orders(spark, scratch).collect()]
    assert len(found) == len(expected) and set(found) == expected


class Twice(RecordProcessor):
    """Emits every even number twice, and notes that it was set up."""

    def open(self):
        self.seen = []

    def process(self, record):
        self.seen.append(record.n)
        return [(record.k, record.n, len(self.seen))] * (2 if record.n % 2 == 0 else 0)


def test_code_may_emit_none_or_many_rows(spark):
    register_processor(spark, "twice", Twice, "k int, n int, seen int")
    numbers = spark.createDataFrame([(k, n) for n in range(6) for k in (1, 2)], "k int, n int")
    found = spark.sql("SELECT * FROM twice(TABLE({numbers}) PARTITION BY k ORDER BY n DESC)", numbers=numbers).collect()
    assert sorted(map(tuple, found)) == sorted((k, n, 6 - n) for k in (1, 2) for n in (0, 2, 4) for _ in range(2))


def exact_counts(rows: list[tuple]) -> dict:
    days = {(r[0].date(), g) for r in rows for g in ({"all"} | ({str(r[1])} if r[1] is not None else set()))}

    def players(game: str, first: dt.date, last: dt.date) -> int:
        return len({r[2] for r in rows if first <= r[0].date() <= last and game in ("all", str(r[1])) and r[2] is not None})
    return {(d, g): (players(g, d, d), players(g, d - dt.timedelta(6), d)) for d, g in days}


def test_player_counts_follow_the_last_load_of_each_day(spark, scratch):
    """Made-up scores over three weeks; one day is first loaded incompletely, another one twice."""
    pick = random.Random(4)
    start = dt.datetime(2025, 2, 1)
    rows = [(start + dt.timedelta(minutes=pick.randrange(21 * 1440)), pick.choice([1, 2, 3, None]), pick.choice([None, *range(200)])) for _ in range(3000)]
    rows += [(dt.datetime(2025, 3, 20, 5), 9, None)]

    def load(some, number):
        active_players.load_days(spark.createDataFrame(some, "timestamp timestamp, product_id long, player_id long"), scratch, number)

    again = [r for r in rows if r[0].day in (5, 6) and r[0].month == 2]
    load([r for r in rows if r not in again] + again[::3], 0)
    load(again, 1)
    load(again, 2)
    found = {(r.day, r.game): (r.players_day, r.players_week) for r in active_players.player_counts(spark, scratch).collect()}
    expected = exact_counts(rows)
    assert found.keys() == expected.keys()
    assert all(abs(a - b) <= max(1, 0.05 * b) for k in found for a, b in zip(found[k], expected[k]))
