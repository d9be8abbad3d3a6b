"""Careers of players and sessions of patients, against plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rillflow.plans import patient_sessions, player_progress
from tests.compare import shuffles

START = dt.datetime(2025, 2, 1, 22)


def test_careers(spark):
    """Few different scores, equal times and null ids, over several hours."""
    pick = random.Random(9)
    rows = [(pick.choice([1, 1, 1, 2, None]), pick.choice([5, 5, 6, None]), f"name{i}", float(pick.choice([-0.0, 0.0, *range(12)])),
             START + dt.timedelta(minutes=pick.randrange(400)), i % 3, i) for i in range(600)]
    expected: dict = {}
    for player, game, name, score, at, *_ in sorted(rows, key=lambda r: r[4:]):
        c = expected.setdefault((player, game), {"n": 0, "first": at, "best": None, "best_at": None, "better": 0, "run": 0, "longest": 0, "last": None})
        c["better"] += c["best"] is not None and score > c["best"]
        if c["best"] is None or score > c["best"]:
            c["best"], c["best_at"] = score, at
        c["run"] = c["run"] + 1 if c["last"] is not None and score > c["last"] else 1
        c.update(n=c["n"] + 1, name=name, last=score, last_at=at, longest=max(c["longest"], c["run"]))
    scores = spark.createDataFrame(rows, "player_id long, product_id long, player_name string, score double, timestamp timestamp, partition int, offset long")
    found = player_progress.progress_of(scores).collect()
    assert len(found) == len(expected)
    for r in found:
        c = expected[r.player_id, r.product_id]
        assert tuple(r)[2:] == (c["name"], c["n"], c["first"], c["last_at"], c["best"], c["best_at"], c["better"], c["longest"])


def test_sessions(spark):
    """Pauses around 60 s, repeated moments, sessions over midnight, fevers at both ends."""
    pick = random.Random(1)
    pulses, fevers = [], []
    for patient in ("p1", "p2", "p3"):
        at = START
        for _ in range(500):
            at += dt.timedelta(seconds=pick.choice([0, 1, 20, 59.999, 60, 60, 60.001, 90]))
            pulses.append((patient, at))
            if pick.random() < 0.2:
                fevers.append((patient, at + dt.timedelta(seconds=pick.choice([0, 0, -0.5, 0.5, 30])), 0, len(fevers)))
    pulses.append(("alone", START))
    expected: list[list] = []
    for patient, at in sorted(pulses):
        if not expected or expected[-1][0] != patient or at - expected[-1][2] > dt.timedelta(seconds=60):
            expected.append([patient, at, at, 0])
        expected[-1][2:] = at, expected[-1][3] + 1
    pick.shuffle(pulses)
    sessions = patient_sessions.sessions_of(spark.createDataFrame(pulses, "patient string, event_time timestamp"))
    found = patient_sessions.with_fevers(sessions, spark.createDataFrame(fevers, "patient string, event_time timestamp, partition int, offset long")).collect()
    assert len(found) == len(expected)
    rows = {(r.patient, r.started_at): r for r in found}
    for patient, start, end, count in expected:
        r = rows[patient, start]
        minutes = (end - start).total_seconds() / 60
        assert (r.ended_at, r.pulses, r.fevers) == (end, count, sum(p == patient and start <= at <= end for p, at, *_ in fevers))
        assert r.mean_rate == (pytest.approx((count - 1) / minutes) if minutes else None)


def test_careers_need_few_shuffles(spark):
    schema = "player_id long, product_id long, player_name string, score double, timestamp timestamp, partition int, offset long"
    assert shuffles(player_progress.progress_of(spark.createDataFrame([], schema))) <= 13
