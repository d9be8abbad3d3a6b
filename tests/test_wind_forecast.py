"""Wind forecasts on made-up turbines with a known rhythm."""

from __future__ import annotations

import datetime as dt
import math
import random

from rillflow.plans.wind_forecast import high_wind_forecast
from tests.logs import BASE, write_log

START = BASE + dt.timedelta(days=8)


def reports(devices: dict[str, float], hours: range, period: float, seed: int = 1) -> list[tuple]:
    """Three reports an hour around a wave of 30 mph; ``devices`` maps names to phases."""
    pick, rows = random.Random(seed), []
    for h in hours:
        for name, phase in devices.items():
            for minute in (10, 30, 50):
                wind = 35 + 30 * math.sin(2 * math.pi * (h + minute / 60) / period + phase) + pick.gauss(0, 4)
                rows.append(("reported-state-events", 0, len(rows) + seed * 1_000_000, h * 3600 + minute * 60, name, {"wind_speed_mph": wind, "type": "REPORTED"}))
    return rows


def forecasts(spark, folder: str, rows: list[tuple]) -> dict:
    write_log(folder, "turbine_log", rows)
    found = high_wind_forecast(spark, folder, start=START.isoformat()).collect()
    result = {(r.device_id, int(r.hour_start.timestamp() - BASE.timestamp()) // 3600): (r.high_wind_chance, r.high_wind) for r in found}
    assert len(result) == len(found)
    return result


def test_forecasts_follow_the_rhythm_and_ignore_later_reports(spark, scratch):
    old = reports({"w1": 0.0, "w2": 2.0}, range(0, 192), 9.4)
    later = reports({"w1": 0.0, "w2": 2.0}, range(192, 216), 9.4, seed=2) + reports({"new": 1.0}, range(200, 210), 9.4, seed=3)
    odd = [("reported-state-events", 1, 1, 5, None, {"wind_speed_mph": 900}), ("reported-state-events", 1, 2, 5, "w1", None),
           ("reported-state-events", 1, 3, 5, "w1", {"wind_speed_mph": None}), ("desired-state-events", 1, 3, 5, "w1", {"wind_speed_mph": 900})]
    found = forecasts(spark, f"{scratch}/a", old + later + odd + old[:50])
    assert found.keys() == {(d, h) for d in ("w1", "w2") for h in range(192, 216)} | {("new", h) for h in range(201, 216)}
    known = [v for (d, _), v in found.items() if d != "new"]
    assert sum((chance - high) ** 2 for chance, high in known) / len(known) < 0.08
    assert found["new", 215][1] is None and len({chance for (d, _), (chance, _) in found.items() if d == "new"}) == 1
    # A storm after the start changes what happened, and no forecast.
    storm = [(*r[:5], {"wind_speed_mph": 99.0}) for r in later]
    stormy = forecasts(spark, f"{scratch}/b", old + storm)
    assert {k: round(v[0], 9) for k, v in stormy.items()} == {k: round(v[0], 9) for k, v in found.items()}


def test_without_history_every_chance_is_even(spark, scratch):
    assert forecasts(spark, f"{scratch}/a", []) == {}
    found = forecasts(spark, f"{scratch}/b", reports({"w": 0.0}, range(192, 195), 9.4))
    assert {k: v[0] for k, v in found.items()} == {("w", 193): 0.5, ("w", 194): 0.5}
