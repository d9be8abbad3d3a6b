"""The board after every score, whatever order the scores arrive in."""

from __future__ import annotations

import os
import random

import pytest

from rillflow.plans.leaderboard import leaderboard_changelog
from rillflow.streaming.board_changelog import board_changelog_stream, start_board_changelog_stream
from tests.compare import rows_of_spark
from tests.logs import write_log


@pytest.mark.parametrize("seed", [1, 2])
def test_late_scores_correct_boards_already_given(spark, scratch, seed):
    """Made-up scores of four days, dealt to files at random and read one file a batch, with a stop between."""
    pick = random.Random(seed)
    rows = [("score", i % 3, i, pick.randrange(4 * 86_400), None, {"score": float(pick.randrange(25)), "product_id": pick.choice([1, 1, 2]), "player_id": 7})
            for i in range(240)]
    rows += [("score", 0, 999, 5, None, "{cut"), ("score", 0, 1000, 5, None, None)]
    stored, arriving = os.path.join(scratch, "stored"), os.path.join(scratch, "arriving")
    for folder in (stored, arriving):
        write_log(folder, "player_log", [("player", 0, 0, -9, "7", {"id": 7, "name": "Ada"})])
        write_log(folder, "product_log", [("product", 0, p, -9, str(p), {"id": p, "name": f"game {p}"}) for p in (1, 2)])
    write_log(stored, "score_log", rows)
    pick.shuffle(rows)
    state = os.path.join(scratch, "state")
    for k in range(4):
        write_log(arriving, f"score_log-{k}", rows[k * 61:(k + 1) * 61] + rows[:5])   # some records come again
        if k in (1, 3):
            tables = start_board_changelog_stream(spark, arriving, state, max_files_per_trigger=1)
    found = {(r.partition, r.offset): [e.score for e in r.board] for r in tables.current(spark).collect()}
    expected: dict = {}
    for r in sorted(leaderboard_changelog(spark, stored).collect(), key=lambda r: r["rank"]):
        expected.setdefault((r.partition, r.offset), []).append(r.score)
    assert found == expected
    log = spark.read.parquet(f"{state}/log")
    assert log.groupBy("batch_id", "row.partition", "row.offset").count().where("count > 1").count() == 0
    assert {r.reason for r in spark.read.parquet(f"{state}/rejects").collect()} == {"malformed"}


def test_stream_equals_the_batch_job(spark, data_root):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        tables = os.path.join(data_root, "sf0.001")
    assert rows_of_spark(board_changelog_stream(spark, tables)) == rows_of_spark(leaderboard_changelog(spark, tables))
