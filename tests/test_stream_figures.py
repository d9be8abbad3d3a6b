"""Figures counted while a stream writes its batches."""

from __future__ import annotations

from rillflow.streaming.vitals import start_alert_stream
from tests.logs import iso, write_log


def test_figures_of_all_batches_add_up_to_the_output(spark, scratch):
    """Made-up pulses of two patients, each with one high minute and two fevers, and a later file that moves time on."""
    logs, state = f"{scratch}/logs", f"{scratch}/state"

    def pulses(patient: str, start: int, n: int, first: int) -> list[tuple]:
        return [("pulse-events", 0, first + i, start + i * 0.4, patient, {"timestamp": iso(start + i * 0.4)}) for i in range(n)]

    def fever(patient: str, offset: int, second: float) -> tuple:
        return "body-temp-events", 0, offset, second, patient, {"timestamp": iso(second), "temperature": 102.0, "unit": "F"}

    write_log(logs, "pulse_log-1", pulses("M1", 600, 110, 0) + pulses("M2", 600, 130, 200))
    write_log(logs, "body_temp_log-1", [fever("M1", 0, 640), fever("M1", 1, 650), fever("M2", 2, 640), fever("M2", 3, 645)])
    start_alert_stream(spark, logs, state)
    write_log(logs, "pulse_log-2", pulses("M3", 4000, 1, 500))
    write_log(logs, "body_temp_log-2", [fever("M3", 9, 4000)])
    start_alert_stream(spark, logs, state)
    alerts = spark.read.parquet(f"{state}/alerts").collect()
    figures = spark.read.parquet(f"{state}/metrics").collect()
    assert len(alerts) == 4 == sum(f.alerts for f in figures)
    assert max(f.max_heart_rate for f in figures if f.max_heart_rate is not None) == 130
    assert len(figures) > 1 and any(f.alerts == 0 for f in figures)
