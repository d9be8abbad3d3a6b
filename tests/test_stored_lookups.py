"""Stored tables that later loads bring up to date, and lookups that read them."""

from __future__ import annotations

import os

from rillflow.plans import leaderboard, vitals
from tests.compare import rows_of_spark
from tests.logs import iso, write_log


def test_later_loads_upsert_the_window_table(spark, scratch):
    """Made-up pulses: the first load finds none, later ones add a day, a new pulse in an open window, and nothing."""
    day = 86_400
    pulses = [("pulse-events", 0, i, t, "M", {"timestamp": iso(t)}) for i, t in enumerate([10, 20, 70, day + 5, day + 65, day + 70, day + 70])]
    output = f"{scratch}/out"
    for load, known in enumerate((0, 3, 6, 6, 7)):
        write_log(scratch, "pulse_log", pulses[:known])
        fresh = rows_of_spark(vitals.vitals_window_store(spark, scratch))
        for _ in range(2):
            assert rows_of_spark(vitals.vitals_window_store(spark, scratch, output, load)) == fresh
    table = f"{output}/windows"
    written = [{d for d in os.listdir(f"{table}/version={load}") if d.startswith("day=")} for load in range(5)]
    assert written == [set(), {"day=2025-02-03"}, {"day=2025-02-04"}, set(), {"day=2025-02-04"}]
    # The log is gone: these read the table alone.
    assert vitals.windows_all(spark, "nowhere", table).count() == 4
    counts = vitals.windows_in_range(spark, "nowhere", 0, 2_000_000_000_000, table).collect()
    assert sorted(r["count"] for r in counts) == [1, 1, 2, 3]
    assert vitals.windows_for_patient(spark, "nowhere", "M", 0, 2_000_000_000_000, table).count() == 4


def test_board_lookups_read_the_stored_boards(spark, tables, scratch):
    leaderboard.leaderboard_boards(spark, tables, scratch)
    for look_up in (leaderboard.board_all, leaderboard.board_for_product, leaderboard.board_key_range, leaderboard.board_key_count,
                    leaderboard.board_key_count_approx, leaderboard.board_key_count_by_shard):
        assert rows_of_spark(look_up(spark, "nowhere", table=f"{scratch}/boards")) == rows_of_spark(look_up(spark, tables))
