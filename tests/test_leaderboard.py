"""Leaderboards: distinct top-3, ties, evictions, as-of players, changelog and stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rillflow.plans import leaderboard as L
from rillflow.streaming.leaderboard import board_table, start_leaderboard_stream
from tests.logs import write_log

P = "players"
G = "products"
S = "score-events"


def _players(d, extra=()):
    rows = [(P, 0, i, -1000 + i, str(i), {"id": i, "name": f"p{i}"}) for i in (1, 2, 3, 4, 5)]
    write_log(d, "player_log", rows + list(extra))


def _games(d):
    write_log(d, "product_log", [(G, 0, 1, -1000, "1", {"id": 1, "name": "Smash"}),
                                 (G, 0, 2, -1000, "6", {"id": 6, "name": "Kart"}),
                                 (G, 0, 3, -999, "7", {"id": 7, "name": "Gone"}),
                                 (G, 0, 4, -998, "7", None)])


def _scores(d, pairs, product=1, start=0):
    rows = [(S, 0, start + i, start + i, None, {"score": s, "product_id": product, "player_id": p})
            for i, (p, s) in enumerate(pairs)]
    return rows


def _board(spark, d, product=1):
    rows = L.leaderboard_boards(spark, d).where(F.col("product_id") == product).orderBy("rank").collect()
    return [(r.player_id, r.score) for r in rows]


@pytest.mark.parametrize("pairs, expected", [
    ([(1, 50), (2, 50), (3, 40)], [(1, 50), (3, 40)]),
    ([(1, 10), (1, 20), (1, 30), (2, 5)], [(1, 30), (1, 20), (1, 10)]),
    ([(1, 10), (2, 20), (3, 30), (4, 40), (2, 10)], [(4, 40), (3, 30), (2, 20)]),
    ([(99, 70)], []),
    ([(1, -0.0), (2, 0.0)], [(1, 0.0)]),
])
def test_board_keeps_three_highest_distinct_scores(spark, scratch, pairs, expected):
    _players(scratch)
    _games(scratch)
    write_log(scratch, "score_log", _scores(scratch, pairs))
    assert _board(spark, scratch) == expected


def test_dirty_scores_are_set_aside_and_unknown_games_dropped(spark, scratch):
    _players(scratch)
    _games(scratch)
    rows = _scores(scratch, [(1, 100)]) + [
        (S, 0, 10, 10, None, '{"score": 10'),                                   # truncated
        (S, 0, 11, 11, None, {"score": None, "product_id": 1, "player_id": 2}),  # null score
        (S, 0, 12, 12, None, {"score": 300, "product_id": 1}),                   # no player
        (S, 0, 13, 13, None, None),                                              # tombstone: skipped
        (S, 0, 14, 14, None, {"score": 900, "product_id": 7, "player_id": 2}),   # deleted game
        (S, 0, 14, 14, None, {"score": 900, "product_id": 7, "player_id": 2}),   # full copy
    ]
    write_log(scratch, "score_log", rows)
    rejects = {(r.offset, r.reason) for r in L.score_rejects(spark, scratch).collect()}
    assert rejects == {(10, "malformed"), (11, "null_score"), (12, "null_player_id")}
    assert L.decode_scores(spark, scratch).count() == 2
    assert _board(spark, scratch) == [(1, 100.0)]
    assert L.board_key_count(spark, scratch).first().keys == 1


def test_score_joins_the_player_current_at_its_time(spark, scratch):
    # Player 1 is renamed at t=5 and deleted at t=9; a tie in time counts as earlier.
    _players(scratch, [(P, 1, 50, 5, "1", {"id": 1, "name": "renamed"}), (P, 1, 51, 9, "1", None)])
    _games(scratch)
    write_log(scratch, "score_log", [(S, 0, i, t, None, {"score": 10 + i, "product_id": 1, "player_id": 1})
                                     for i, t in enumerate([4, 5, 8, 9, 10])])
    got = sorted((r.offset, r.player_name) for r in L.scores_with_players_asof(spark, scratch).collect())
    assert got == [(0, "p1"), (1, "renamed"), (2, "renamed")]


def test_changelog_emits_whole_board_after_every_score_and_ends_at_the_final_board(spark, scratch):
    _players(scratch)
    _games(scratch)
    pairs = [(1, 10), (2, 20), (3, 30), (4, 40), (2, 10), (5, 40), (5, 35)]
    write_log(scratch, "score_log", _scores(scratch, pairs) + _scores(scratch, [(3, 7)], product=6, start=100))
    ch = L.leaderboard_changelog(spark, scratch).collect()
    assert sorted({(r.partition, r.offset) for r in ch}) == [(0, i) for i in range(7)] + [(0, 100)]
    by_offset = {}
    for r in ch:
        by_offset.setdefault(r.offset, []).append((r.rank, r.player_id, r.score))
    assert sorted(by_offset[3]) == [(1, 4, 40.0), (2, 3, 30.0), (3, 2, 20.0)]
    assert sorted(by_offset[4]) == sorted(by_offset[3])
    last = [(p, s) for _, p, s in sorted(by_offset[6])]
    assert last == _board(spark, scratch)


def test_board_queries_read_the_board_table(spark, scratch):
    _players(scratch)
    _games(scratch)
    write_log(scratch, "score_log", _scores(scratch, [(1, 5), (2, 6)]) + _scores(scratch, [(3, 7)], product=6, start=9))
    assert L.board_for_product(spark, scratch, key="1").count() == 2
    assert L.board_for_product(spark, scratch, key=" 1").count() == 0
    assert L.board_key_range(spark, scratch, low="1", high="6").count() == 3
    assert L.board_key_range(spark, scratch, low="10", high="5").count() == 0
    board = L.board_all(spark, scratch).where(F.col("product_key") == "1").first().board
    assert [e.score for e in board] == [6.0, 5.0]
    shards = L.board_key_count_by_shard(spark, scratch).collect()
    assert sum(r["keys"] for r in shards) == 2


def test_changelog_last_emission_equals_boards_on_stored_tables(spark, tables):
    times = L.decode_scores(spark, tables).select("partition", "offset", "timestamp")
    ch = L.leaderboard_changelog(spark, tables).join(times, ["partition", "offset"])
    last = ch.groupBy("product_id").agg(F.max(F.struct("timestamp", "partition", "offset")).alias("m"))
    final = (ch.join(last, "product_id").where(F.struct("timestamp", "partition", "offset") == F.col("m"))
             .select("product_id", "rank", "player_id", "player_name", "game_name", "score"))
    boards = L.leaderboard_boards(spark, tables)
    assert final.exceptAll(boards).count() == 0 and boards.exceptAll(final).count() == 0


def test_stream_with_restarts_equals_batch_boards(spark, scratch, tables):
    state = os.path.join(scratch, "state")
    start_leaderboard_stream(spark, tables, state)
    start_leaderboard_stream(spark, tables, state)   # a restart with nothing new changes nothing
    streamed = board_table(spark, state).select("product_id", "rank", "player_id", "player_name", "game_name",
                                                "score")
    boards = L.leaderboard_boards(spark, tables)
    assert streamed.exceptAll(boards).count() == 0 and boards.exceptAll(streamed).count() == 0


def test_columns_of_games_reach_their_scores(spark, scratch):
    write_log(scratch, "player_log", [("players", 0, 1, 0, "7", {"id": 7, "name": "Ada"})])
    write_log(scratch, "product_log", [("products", 0, i, 0, str(i), {"id": i, "name": f"game {i}"}) for i in (1, 2)])
    write_log(scratch, "score_log", [("scores", 0, i, 10, None, {"score": 5, "product_id": i, "player_id": 7}) for i in (1, 2)])
    found = L.enriched_scores(spark, scratch, of_games={"size": F.length("game_name"), "twice": F.col("product_id") * 2}).collect()
    assert {(r.offset, r.size, r.twice) for r in found} == {(1, 6, 2), (2, 6, 4)}
