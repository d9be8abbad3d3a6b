"""Vitals: event-time fallback, grace, thresholds, window edges and the alert join."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillflow.plans import vitals as V
from tests.logs import iso, write_log

PULSE = "pulse-events"
TEMP = "body-temp-events"


def _pulses(times, patient="MRN1", partition=0, start=0):
    return [(PULSE, partition, start + i, t, patient, {"timestamp": iso(t)}) for i, t in enumerate(times)]


def test_missing_time_takes_the_partition_stream_time(spark, scratch):
    rows = [(PULSE, 0, 0, 40, "MRN1", {"timestamp": iso(40)}), (PULSE, 0, 1, 10, "MRN1", {"timestamp": iso(10)}),
            (PULSE, 0, 2, 11, "MRN1", {}), (PULSE, 1, 0, 5, "MRN2", {"timestamp": None}),
            (PULSE, 0, 3, 12, "MRN1", {"timestamp": "2025-02-03 00:00:12"}), (PULSE, 0, 4, 13, "MRN1", '{"timestamp')]
    write_log(scratch, "pulse_log", rows)
    write_log(scratch, "body_temp_log", [])
    got = {(r.partition, r.offset): (r.event_time, r.from_payload) for r in V.vital_event_times(spark, scratch).collect()}
    assert set(got) == {(0, 0), (0, 1), (0, 2)}
    assert got[(0, 2)][0] == got[(0, 0)][0] and got[(0, 2)][1] is False
    rejects = {(r.offset, r.reason) for r in V.vital_rejects(spark, scratch).collect()}
    assert rejects == {(3, "bad_time"), (4, "malformed")}


def test_grace_drops_late_pulses_and_closes_windows(spark, scratch):
    # Batches [10, 64], [20], [65], [30], [200]: 30 arrives after [0, 60) closed at 65.
    write_log(scratch, "pulse_log", _pulses([10, 64, 20, 65, 30, 200]))
    write_log(scratch, "body_temp_log", [])
    store = {r.window_start.minute: r.pulse_count for r in V.vitals_window_store(spark, scratch).collect()}
    assert store == {0: 2, 1: 2, 3: 1}
    late = V.late_pulses(spark, scratch).collect()
    assert [(r.offset, r.window_start.minute) for r in late] == [(4, 0)]
    closed = {r.window_start.minute for r in V.window_store(spark, scratch).where("closed").collect()}
    assert closed == {0, 1}


def test_count_threshold_and_window_edge(spark, scratch):
    times = [60 + i * 0.5 for i in range(99)] + [120 + i * 0.5 for i in range(100)] + [240]
    write_log(scratch, "pulse_log", _pulses(times) + _pulses([359.999, 360.0], patient="MRN2", partition=1))
    write_log(scratch, "body_temp_log", [])
    high = [(r.window_start.minute, r.pulse_count) for r in V.final_pulse_windows(spark, scratch).collect()]
    assert high == [(2, 100)]
    counts = {(r.patient, r.window_start.minute): r.pulse_count
              for r in V.vitals_window_store(spark, scratch).collect()}
    assert counts[("MRN1", 1)] == 99 and counts[("MRN1", 2)] == 100
    assert counts[("MRN2", 5)] == 1 and counts[("MRN2", 6)] == 1


def test_alert_is_anchored_on_the_last_pulse_and_fever_is_strict(spark, scratch):
    base = 600
    times = [base + i * 0.4 for i in range(100)]          # last pulse at base + 39.6
    last = times[-1]
    write_log(scratch, "pulse_log", _pulses(times + [base + 500]))
    temps = [(TEMP, 0, 0, last - 60, "MRN1", {"timestamp": iso(last - 60), "temperature": 101.0, "unit": "F"}),
             (TEMP, 0, 1, last - 61, "MRN1", {"timestamp": iso(last - 61), "temperature": 101.0, "unit": "F"}),
             (TEMP, 0, 2, last + 60, "MRN1", {"timestamp": iso(last + 60), "temperature": 100.4, "unit": "F"}),
             (TEMP, 0, 3, last + 30, "MRN1", {"timestamp": iso(last + 30), "temperature": 100.5}),
             (TEMP, 0, 4, last + 31, "MRN1", {"timestamp": iso(last + 31), "temperature": None, "unit": "F"}),
             (TEMP, 0, 5, last + 10, "MRN2", {"timestamp": iso(last + 10), "temperature": 104.0, "unit": "F"})]
    write_log(scratch, "body_temp_log", temps)
    alerts = V.vitals_alerts(spark, scratch).collect()
    assert sorted((r.temp_offset, r.heart_rate, r.unit) for r in alerts) == [(0, 100, "F"), (3, 100, None)]
    fevers = {r.offset for r in V.fever_readings(spark, scratch).collect()}
    assert fevers == {0, 1, 3, 5}
    latest = V.latest_alert_per_patient(spark, scratch).collect()
    assert [(r.patient, r.temp_offset) for r in latest] == [("MRN1", 3)]
    js = {r.temp_offset: r.json for r in V.encode_alert_json(spark, scratch).collect()}
    assert '"unit"' not in js[3] and '"heart_rate":100' in js[3]


def test_window_queries_label_and_filter_the_store(spark, scratch):
    write_log(scratch, "pulse_log", _pulses([10, 70, 71]))
    write_log(scratch, "body_temp_log", [])
    labels = sorted(r.label for r in V.window_labels(spark, scratch).collect())
    assert labels == ["[MRN1@1738540800000/1738540860000]", "[MRN1@1738540860000/1738540920000]"]
    rng = V.windows_in_range(spark, scratch, start_from=1738540860000, start_to=1738540860000).collect()
    assert [(r.key, r.start, r.end, r["count"]) for r in rng] == [
        ("MRN1", "2025-02-03T00:01:00Z", "2025-02-03T00:02:00Z", 2)]
    assert V.windows_for_patient(spark, scratch, patient="MRN9").count() == 0
    upd = sorted((r.offset, r.running_count) for r in V.pulse_count_updates(spark, scratch).collect())
    assert upd == [(0, 1), (1, 1), (2, 2)]
    line = V.labelled_print(spark, scratch).where(F.col("offset") == 2).first().line
    assert line == "[pulse-counts]: [MRN1@1738540860000/1738540920000], 2"
