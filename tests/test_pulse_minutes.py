"""Minute counts of a continuous job against those of the batch job, for any order of arrival."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from rillflow.plans import vitals
from rillflow.streaming.pulse_minutes import start_pulse_stream
from tests.logs import iso, write_log


@pytest.mark.parametrize("seed", [1, 2])
def test_every_partition_has_its_own_clock(spark, scratch, seed):
    """Made-up pulses of two partitions, one far ahead, dealt to files at random and read with a stop between."""
    pick = random.Random(seed)

    def value(i):
        return pick.choice([{"timestamp": iso(i * 7 + (i % 2) * 4000 - pick.choice([0, 0, 0, 150]))}] * 5 + [{}, "{cut"])

    rows = [("pulse-events", i % 2, i, i * 7, f"P{i % 5}" if i % 13 else None, value(i)) for i in range(200)]
    stored, arriving, state = (os.path.join(scratch, x) for x in ("stored", "arriving", "state"))
    write_log(stored, "pulse_log", rows)
    write_log(stored, "body_temp_log", [])
    pick.shuffle(rows)
    for k in range(3):
        write_log(arriving, f"pulse_log-{k}", rows[k * 67:(k + 1) * 67] + rows[:4])
        if k:
            tables = start_pulse_stream(spark, arriving, state, max_files_per_trigger=1, block_size=32)
    found = tables.current(spark).collect()
    assert {(r.patient, r.window_start): (r.pulse_count, r.last_pulse_at) for r in found if r.pulse_count} == {
        (r.patient, r.window_start): (r.pulse_count, r.last_pulse_at) for r in vitals.vitals_window_store(spark, stored).collect()}
    late = Counter((r.patient, r.window_start) for r in vitals.late_pulses(spark, stored).collect() if r.patient)
    assert late and Counter({(r.patient, r.window_start): r.late_count for r in found if r.late_count}) == late
    high = {(r.patient, r.window_start): r.closed for r in vitals.pulse_windows(vitals.timed_pulses(spark, stored)).collect()}
    assert {k: v for k, v in high.items() if k not in late} == {(r.patient, r.window_start): r.closed for r in found if not r.late_count}
    assert spark.read.parquet(f"{state}/metrics").where("rows > 0 AND max_pulse_count > 0").count() == 3
    assert {r.reason for r in spark.read.parquet(f"{state}/rejects").collect()} == {"malformed"}
