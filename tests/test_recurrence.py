"""Smoothing, ramp limits and soiling against plain loops, whatever the length of the stretches that a series is cut into."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gridcast.operators import recurrence as RC

START = dt.datetime(2024, 5, 28)


def by_site(found, order: str, column: str) -> dict[str, list]:
    out: dict[str, list] = {}
    for row in found.orderBy("plant_id", order).collect():
        out.setdefault(row["plant_id"], []).append(row[column])
    return out


def close(found: dict[str, list], expected: dict[str, list]) -> None:
    assert found.keys() == expected.keys()
    for site, values in expected.items():
        assert [v is None for v in found[site]] == [v is None for v in values]
        assert [v for v in found[site] if v is not None] == pytest.approx([v for v in values if v is not None], abs=1e-9)


@pytest.fixture(scope="module")
def samples(spark):
    """Sites with gaps, a late first value, a single row, and no value at all."""
    rng = random.Random(3)
    rows = []
    for site, n in (("a", 400), ("b", 150), ("single", 1), ("empty", 90)):
        for k in range(n):
            value = None if site == "empty" or (site == "b" and k < 60) or rng.random() < 0.1 else rng.uniform(0, 50)
            minutes = None if rng.random() < 0.2 else rng.choice([10, 60, 61, 300])
            capacity = None if rng.random() < 0.05 else 100.0
            rows.append((site, START + dt.timedelta(hours=k), value, rng.choice([0.06, 0.12]), minutes, capacity))
    schema = "plant_id string, timestamp timestamp_ntz, x double, alpha double, minutes int, capacity double"
    return rows, spark.createDataFrame(rows, schema).repartition(5).cache()


@pytest.mark.parametrize("days", [1, 3, 10_000])
def test_smoothing_and_ramps_equal_loops(samples, days):
    rows, df = samples
    smooth: dict[str, list] = {}
    limited: dict[str, list] = {}
    y = before = None
    for site, _, x, alpha, minutes, capacity in rows:
        if site not in smooth:
            y = before = None
        if x is not None:
            y = x if y is None else alpha * x + (1 - alpha) * y
        smooth.setdefault(site, []).append(y)
        if x is None:
            value = None
        elif before is None or minutes is None or minutes > 60 or capacity is None:
            value = x
        else:
            value = min(x, before + 0.06 * capacity)
        before = value or 0.0
        limited.setdefault(site, []).append(value)
    close(by_site(RC.ewma(df, "x", "y", "alpha", stretch_days=days), "timestamp", "y"), smooth)
    found = RC.ramp_limit(df, "x", "minutes", "capacity", stretch_days=days)
    close(by_site(found, "timestamp", "dc_limited_mw"), limited)


@pytest.mark.parametrize("days", [1, 7, 10_000])
def test_soiling_equals_a_loop(spark, days):
    rng = random.Random(5)
    rows = [(site, START.date() + dt.timedelta(days=k), rng.choice([None, 0.0, 0.0, 0.0, 0.0, 0.7, 2.0, 4.9, 5.0]))
            for site in ("a", "b") for k in range(200)]
    rows += [("dry", START.date() + dt.timedelta(days=k), 0.0) for k in range(44)]
    expected: dict[str, list] = {}
    for site, date, rain in rows:
        days_so_far = expected.setdefault(site, [])
        s, rain = days_so_far[-1] if days_so_far else 0.02, rain or 0.0
        if rain >= 5:
            s = 0.003
        elif rain >= 2:
            s = max(0.005, s - 0.03)
        elif rain >= 0.5:
            s += 0.0005
        else:
            s += 0.0025 if 6 <= date.month <= 9 else 0.0015
        if (len(days_so_far) + 1) % 45 == 0:
            s -= 0.05
        days_so_far.append(min(0.25, max(0.0, s)))
    found = RC.soiling_ledger(spark.createDataFrame(rows, "plant_id string, date date, rain_mm double"), stretch_days=days)
    close(by_site(found, "date", "soiling"), expected)
    close(by_site(found, "date", "soiling_seen"), {site: [0.02, *values[:-1]] for site, values in expected.items()})
