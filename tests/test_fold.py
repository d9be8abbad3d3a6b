"""Ordered folds over keys that fill several tasks."""

from __future__ import annotations

import random

from rillflow.plans import leaderboard
from tests.logs import write_log


def test_a_player_spread_over_many_tasks_folds_like_one(spark, scratch):
    """Made-up scores, most of them of one player."""
    pick = random.Random(6)
    rows = [("score", i % 3, i, pick.randrange(9000), None, {"score": float(pick.randrange(200)), "product_id": 1, "player_id": pick.choice([7, 7, 7, 8, 9])})
            for i in range(600)]
    write_log(scratch, "score_log", [*rows, rows[0]])
    expected: dict = {}
    for row in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        score = row[5]["score"]
        n, total, best, longest, run, last = expected.get(row[5]["player_id"], (0, 0.0, 0.0, 0, 0, float("inf")))
        run = run + 1 if score > last else 1
        expected[row[5]["player_id"]] = n + 1, total + score, max(best, score), max(longest, run), run, score
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        folded = leaderboard.fold_scores_by_player(spark, scratch)
        assert {r.player_id: tuple(r)[1:] for r in folded.collect()} == {k: v[:4] for k, v in expected.items()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
