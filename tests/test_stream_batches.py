"""Continuous jobs over several files, one per micro-batch, with a stop between them."""

from __future__ import annotations

import os

from rillflow.streaming.leaderboard import board_table, start_leaderboard_stream
from tests.logs import write_log


def _score(offset, at, score):
    return "score-events", 0, offset, at, None, {"score": score, "product_id": 1, "player_id": 7}


def test_boards_merge_over_batches_and_a_stop(spark, scratch):
    logs, state = os.path.join(scratch, "logs"), os.path.join(scratch, "state")
    write_log(logs, "player_log", [("players", 0, 1, 0, "7", {"id": 7, "name": "Ada"})])
    write_log(logs, "product_log", [("products", 0, 1, 0, "1", {"name": "Chess"})])   # a game without an id in its value
    write_log(logs, "score_log-1", [_score(1, 10, 50), _score(2, 11, 20), _score(2, 11, 20)])
    write_log(logs, "score_log-2", [_score(3, 5, 20), _score(4, 12, 40)])
    start_leaderboard_stream(spark, logs, state, max_files_per_trigger=1)
    write_log(logs, "score_log-3", [_score(1, 10, 50), _score(5, 13, 60), _score(6, 14, 10)])
    start_leaderboard_stream(spark, logs, state, max_files_per_trigger=1)
    rows = board_table(spark, state).select("rank", "score", "offset", "player_name", "product_id").collect()
    assert sorted(map(tuple, rows)) == [(1, 60.0, 5, "Ada", None), (2, 50.0, 1, "Ada", None), (3, 40.0, 4, "Ada", None)]


def _state(offset, at, wind, kind="REPORTED"):
    topic = "reported-state-events" if kind == "REPORTED" else "desired-state-events"
    return topic, 0, offset, at, "WT-1", {"timestamp": str(at), "wind_speed_mph": wind, "power": "ON", "type": kind}
