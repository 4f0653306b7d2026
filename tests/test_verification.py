"""Forecast skill and telemetry clocks against plain pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gridcast.plans import verification as V
from gridcast.plans import weather as WX
from gridcast.sources.telemetry import load_scada
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def plants(spark, medium):
    return WX.load_plants(spark, medium).toPandas()[["plant_id", "type", "capacity_mw"]].query("capacity_mw > 0")


def test_skill_by_lead_time(spark, medium, plants):
    scada = load_scada(spark, medium).toPandas().merge(plants, on="plant_id")
    scada["share"] = scada["generation_mw"] / scada["capacity_mw"]
    scada = scada[scada["share"].between(0, 1.05) & (scada["availability_flag"] != 0)]
    series = {plant: own.set_index("timestamp")["share"].sort_index() for plant, own in scada.groupby("plant_id")}

    def measured(plant, at):
        own = series.get(plant, pd.Series(dtype=float, index=pd.DatetimeIndex([])))
        return own[(own.index >= at) & (own.index < at + pd.Timedelta(minutes=15))].mean()

    raw = WX.weather_payload_decode(spark, medium).toPandas()[["plant_id", "fetched_at", "timestamp", "shortwave_radiation", "wind_speed_10m"]]
    weather = WX.weather_normalize(spark, medium)
    wind = WX.wind_power_columns(WX.registry_rows(weather, spark, medium)).select("plant_id", "fetched_at", "timestamp", "fraction", "ghi_wm2").toPandas()
    rows = []
    for r in wind.merge(raw, on=["plant_id", "fetched_at", "timestamp"]).merge(plants, on="plant_id").itertuples():
        lead = (r.timestamp - r.fetched_at).total_seconds() / 3600
        if lead < 0 or pd.isna(r.shortwave_radiation if r.type == "solar" else r.wind_speed_10m):
            continue
        actual, before = measured(r.plant_id, r.timestamp), measured(r.plant_id, r.timestamp - pd.Timedelta(days=2 if lead > 24 else 1))
        if not np.isnan(actual) and not np.isnan(before):
            predicted = min(max(r.ghi_wm2 / 1000, 0), 1) if r.type == "solar" else r.fraction
            rows.append((r.type, int(lead), predicted - actual, before - actual))
    errors = pd.DataFrame(rows, columns=["plant_type", "lead_hours", "off", "persisted"])
    expected = errors.groupby(["plant_type", "lead_hours"]).agg(
        n=("off", "size"), bias=("off", "mean"), nrmse=("off", lambda e: np.sqrt((e ** 2).mean())),
        persistence_nrmse=("persisted", lambda e: np.sqrt((e ** 2).mean()))).reset_index()
    expected["skill"] = (1 - expected["nrmse"] / expected["persistence_nrmse"]).where(expected["persistence_nrmse"] > 0)
    assert len(expected)
    assert_same_rows(V.forecast_skill_by_lead_time(spark, medium).toPandas(), expected)


def test_clock_check_equals_every_shift_on_its_own(spark, medium, plants):
    scada = load_scada(spark, medium).toPandas()
    scada = scada[scada["plant_id"].isin(plants["plant_id"]) & scada["generation_mw"].notna() & (scada["availability_flag"] != 0)]
    power = WX.power_rows(spark, medium).toPandas().dropna(subset=["power_mw"]).sort_values("timestamp")

    def seconds(times):
        return (times - pd.Timestamp(0)).dt.total_seconds().to_numpy()

    rows = []
    for plant, own in scada.groupby("plant_id"):
        implied, found = power[power["plant_id"] == plant], []
        for shift in range(-720, 721, 15) if len(implied) else []:
            x = np.interp(seconds(own["timestamp"]) - 60 * shift, seconds(implied["timestamp"]), implied["power_mw"], left=np.nan, right=np.nan)
            x, y = x[~np.isnan(x)], own["generation_mw"].to_numpy()[~np.isnan(x)]
            if len(x) >= 96 and np.ptp(x) > 0 and np.ptp(y) > 0:
                found.append((np.corrcoef(x, y)[0, 1], -abs(shift), -shift))
        best = max(found, default=(None, None, None))
        rows.append((plant, len(own), None if best[0] is None else -best[2], best[0], next((r for r, _, s in found if s == 0), None)))
    expected = pd.DataFrame(rows, columns=["plant_id", "readings", "shift_min", "correlation", "unshifted_correlation"])
    assert expected["shift_min"].notna().any()
    assert_same_rows(V.telemetry_clock_check(spark, medium).toPandas(), expected)


def test_a_late_clock_shows_in_the_sums():
    """A made-up wave measured two hours late follows the expected one best at a shift of 120 minutes."""
    at = np.arange(0, 86_400, 900.0)
    knots = np.arange(-50_000, 140_000, 600.0)
    lines = pd.DataFrame({"second": knots[:-1], "value": np.sin(knots[:-1] / 9000), "next_second": knots[1:], "next_value": np.sin(knots[1:] / 9000)})
    sums = V.shifted_sums(pd.DataFrame({"second": at, "value": np.sin((at - 7200) / 9000)}), lines)
    top = sums["n"] * sums["xy"] - sums["x"] * sums["y"]
    r = top / np.sqrt((sums["n"] * sums["xx"] - sums["x"] ** 2) * (sums["n"] * sums["yy"] - sums["y"] ** 2))
    assert sums["shift_min"][r.idxmax()] == 120 and r.max() > 0.999
    assert V.shifted_sums(pd.DataFrame({"second": at, "value": at}), lines.iloc[:0]).empty


def test_clock_check_does_not_depend_on_its_blocks(spark, small, monkeypatch):
    expected = V.telemetry_clock_check(spark, small).toPandas()
    monkeypatch.setattr(V, "BLOCK_DAYS", 1)
    assert_same_rows(V.telemetry_clock_check(spark, small).toPandas(), expected)
