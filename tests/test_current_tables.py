"""Current players, games and single log partitions, row by row, on small logs made up for these tests."""

from __future__ import annotations

from rillflow.plans import leaderboard
from rillflow.sources.logs import partition_scan
from tests.logs import at, write_log


def test_current_players_and_games(spark, scratch):
    write_log(scratch, "player_log", [
        ("players", 0, 1, 10, "7", {"id": 7, "name": "Ada"}), ("players", 0, 2, 20, "7", {"id": 7, "name": "Ada L."}),
        ("players", 0, 3, 5, "7", {"id": 7, "name": "older"}), ("players", 0, 4, 30, "8", {"id": 80, "name": None}),
        ("players", 1, 1, 10, "9", {"id": 9, "name": "Bo"}), ("players", 1, 2, 11, "9", None)])
    write_log(scratch, "product_log", [("products", 0, 1, 1, "1", {"id": 1, "name": "Chess"}), ("products", 0, 2, 1, "1", {"id": 1, "name": "Go"}),
                                       ("products", 0, 3, 2, "2", "{cut")])
    players = {r.player_key: (r.player_id, r.player_name, r.updated_at.timestamp()) for r in leaderboard.player_table(spark, scratch).collect()}
    assert players == {"7": (7, "Ada L.", at(20).timestamp()), "8": (80, None, at(30).timestamp())}
    assert [tuple(r) for r in leaderboard.product_snapshot(spark, scratch).collect()] == [("1", 1, "Go")]


def test_one_partition_of_a_log(spark, scratch):
    write_log(scratch, "order_log", [("order", p, o, o, "c", f"{p}-{o}") for p in range(3) for o in range(4)])
    log = spark.read.parquet(f"{scratch}/order_log.parquet")
    assert sorted((r.offset, bytes(r.value)) for r in partition_scan(log, 1).collect()) == [(o, f"1-{o}".encode()) for o in range(4)]
