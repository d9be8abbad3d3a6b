"""Erasing players: boards as if their scores had never been sent, and nothing of them in any file."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq

from rillflow.plans import leaderboard
from rillflow.plans.erasure import ScoreStore, deleted_players
from rillflow.sources.logs import read_table
from tests.compare import rows_of_spark
from tests.logs import write_log


def names_in_files(folder: str) -> set:
    """Player names in every file of the folder, hidden ones included."""
    found = set()
    for path, _, files in os.walk(folder):
        for file in files:
            if file.endswith(".parquet"):
                table = pq.ParquetFile(os.path.join(path, file)).read()
                found |= set(table["player_name"].to_pylist()) if "player_name" in table.column_names else set()
    return found


def test_boards_equal_those_of_a_log_without_the_players(spark, scratch):
    """Made-up scores with many ties; players 3 and 4 delete their accounts, 4 comes back, 5 is the only one in game 7."""
    pick = random.Random(3)
    scores = [("score", i % 2, i, 100 + i, None, {"score": pick.randrange(12), "player_id": pick.choice([1, 2, 3, 4]), "product_id": pick.choice([5, 6])}) for i in range(150)]
    scores += [("score", 0, 900, 120, None, {"score": 50, "player_id": 5, "product_id": 7}), ("score", 0, 901, 120, None, "{half")]
    players = [("p", 0, i, 0, str(i), {"id": i, "name": f"name-{i}"}) for i in range(1, 6)]
    players += [("p", 0, 10, 190, "3", None), ("p", 0, 11, 180, "4", None), ("p", 0, 12, 200, "4", {"id": 4, "name": "name-4"}), ("p", 0, 13, 500, "5", None)]
    for folder, rows in ((scratch, scores), (f"{scratch}/never", [s for s in scores if isinstance(s[5], str) or s[5]["player_id"] not in (3, 5)])):
        write_log(folder, "score_log", rows)
        write_log(folder, "player_log", players)
        write_log(folder, "product_log", [("g", 0, i, 0, str(i), {"id": i, "name": f"game-{i}"}) for i in (5, 6, 7)])
    store = ScoreStore(spark, scratch)
    assert rows_of_spark(store.boards().drop("erased")) == rows_of_spark(leaderboard.leaderboard_boards(spark, scratch))
    assert {"name-3", "name-5"} <= names_in_files(store.folder)
    enriched = store.read("scores").collect()
    gone = deleted_players(read_table(spark, scratch, "player_log"))
    for _ in range(2):
        store.erase(gone)
        boards = store.boards()
        assert rows_of_spark(boards.drop("erased")) == rows_of_spark(leaderboard.leaderboard_boards(spark, f"{scratch}/never"))
        lost = {r.product_id: r.erased for r in boards.select("product_id", "erased").distinct().collect()}
        assert lost == {g: sum(r.product_id == g and r.sent_by == "3" for r in enriched) for g in (5, 6)}
        assert names_in_files(store.folder) == {"name-1", "name-2", "name-4"}
        assert store.read("scores").count() == sum(r.sent_by not in ("3", "5") for r in enriched)
