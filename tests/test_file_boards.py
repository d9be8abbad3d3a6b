"""Boards from growing files: any batches and stops give what one pass over the last versions gives."""

from __future__ import annotations

import json
import os
import random
import shutil
from collections import Counter, defaultdict

from rillflow.streaming.file_boards import file_boards, file_boards_stream, start_file_boards
from tests.compare import rows_of_spark
from tests.logs import write_files, write_log


def made_up_versions(pick: random.Random) -> list[tuple]:
    """Three files in five versions each, with blank lines, junk, equal lines and one file that never holds scores."""
    rows = []
    for name in ("in/scores/a.txt", "in/scores/b.txt", "in/other/c.txt"):
        text = ""
        for version in range(1, 6):
            for _ in range(pick.randrange(0, 7)):
                score = {"score": pick.choice([1, 2.5, 3, 7, 9, -0.0, None]), "player_id": pick.choice([1, 2, 3, 9]), "product_id": pick.choice([5, 6, 77])}
                text += pick.choice(["\n", "{half\n", json.dumps(score) + "\r\n", *[json.dumps(score) + "\n"] * 8])
            rows.append((name, version, version * 100, text))
    return rows


def expected_boards(rows: list[tuple]) -> Counter:
    # Player 3 joins at second 250 and player 9 is unknown.
    players, games, best = {1: ("Ann", 0), 2: ("Bo", 0), 3: ("Cy", 250)}, {5: "Go", 6: "Chess"}, defaultdict(dict)
    lines = {}
    for name, _, seconds, text in sorted(rows):
        for position, line in enumerate(text.split("\n")[:-1], 1):
            lines.setdefault((name, position), (seconds, line.strip()))
    for (name, position), (seconds, line) in sorted(lines.items(), key=lambda x: (x[1][0], x[0])):
        if "/scores/" in name and line.startswith("{") and line.endswith("}"):
            s = json.loads(line)
            player, game = players.get(s["player_id"]), games.get(s["product_id"])
            if s["score"] is not None and player and game and player[1] <= seconds:
                best[s["product_id"]].setdefault(s["score"] + 0.0, (s["player_id"], player[0], game, s["score"] + 0.0, name, position))
    return Counter((product, rank, *entry) for product, found in best.items()
                   for rank, (_, entry) in enumerate(sorted(found.items(), reverse=True)[:3], 1))


def test_each_line_counts_once_in_any_batches(spark, scratch):
    rows = made_up_versions(random.Random(8))
    write_log(scratch, "player_log", [("p", 0, i, t, str(i), {"id": i, "name": n}) for i, n, t in ((1, "Ann", 0), (2, "Bo", 0), (3, "Cy", 250))])
    write_log(scratch, "product_log", [("g", 0, i, 0, str(i), {"id": i, "name": n}) for i, n in ((5, "Go"), (6, "Chess"))])
    write_files(scratch, rows)
    expected = expected_boards(rows)
    assert expected and rows_of_spark(file_boards_stream(spark, scratch)) == expected
    # The same versions in three loads; the second holds two versions and repeats one.
    inbox, state = f"{scratch}/inbox", f"{scratch}/state"
    os.makedirs(inbox)
    for number, versions in enumerate(((1, 2), (2, 3, 4), (5,))):
        write_files(scratch, [r for r in rows if r[1] in versions])
        shutil.copy(f"{scratch}/source_files.parquet", f"{inbox}/source_files-{number}.parquet")
        start_file_boards(spark, scratch, inbox, state)
    start_file_boards(spark, scratch, inbox, state)
    assert rows_of_spark(file_boards(spark, state)) == expected
    junk = sum(line == "{half" for name, version, _, text in rows if version == 5 and "/scores/" in name for line in text.split("\n"))
    assert spark.read.parquet(f"{state}/rejects").where("reason = 'malformed'").count() == junk
