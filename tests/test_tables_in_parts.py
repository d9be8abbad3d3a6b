"""Continuous jobs over tables that are folders of part files, as Spark writes them."""

from __future__ import annotations

import os

import pytest

from rillflow.streaming import board_changelog, file_boards, leaderboard, pulse_minutes, sentiment, shipping
from tests.logs import iso, write_files, write_log


def write_parts(folder: str) -> None:
    """Small made-up logs, each a folder with two part files."""
    def post(i):
        return {"CreatedAt": i, "Id": i, "Text": "bitcoin", "Lang": "en", "Retweet": False, "User": {"Id": "7"}}

    logs = {
        "player_log": [("players", 0, i, 0, str(i), {"id": i, "name": f"player {i}"}) for i in range(2)],
        "product_log": [("products", 0, i, 0, str(i), {"id": i, "name": f"game {i}"}) for i in range(2)],
        "score_log": [("scores", 0, i, 10 + i, None, {"score": i, "player_id": i, "product_id": 1}) for i in range(2)],
        "turbine_log": [("reported", 0, i, i, f"WT-{i}", {"timestamp": str(i), "wind_speed_mph": 5.0, "power": "ON", "type": "REPORTED"}) for i in range(2)],
        "post_log": [("tweets", 0, i, i, None, post(i)) for i in range(2)],
        "address_log": [("addresses", 0, i, 0, f"c{i}", f"street {i}") for i in range(2)],
        "order_log": [("orders", 0, i, 9, f"c{i}", f"order {i}") for i in range(2)],
        "pulse_log": [("pulses", 0, i, i, f"P{i}", {"timestamp": iso(i)}) for i in range(2)]}
    for name, rows in logs.items():
        for i, row in enumerate(rows):
            write_log(os.path.join(folder, f"{name}.parquet"), f"part-{i}", [row])
    for i in range(2):
        write_files(folder, [(f"in/scores/{i}.txt", 1, 10, f'{{"score": {i}, "player_id": {i}, "product_id": 1}}\n')])
        os.renames(os.path.join(folder, "source_files.parquet"), os.path.join(folder, f"parts/part-{i}.parquet"))
    os.rename(os.path.join(folder, "parts"), os.path.join(folder, "source_files.parquet"))


@pytest.mark.parametrize("job, rows", [
    (board_changelog.board_changelog_stream, 3),
    (sentiment.entity_sentiment_stream, 2),
    (file_boards.file_boards_stream, 2),
    (leaderboard.leaderboard_stream, 2),
    (shipping.order_fulfilment_stream, 2),
    (pulse_minutes.pulse_minutes_stream, 2),
    (shipping.shipping_asof_stream, 2)])
def test_part_files_are_read(spark, scratch, job, rows):
    write_parts(scratch)
    assert job(spark, scratch).count() == rows
