"""Interpolated series, and jobs over the irradiance archive, against pandas, given the sun position, panel irradiance and clearness that they build on."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gridcast.operators import resample as R
from gridcast.plans import irradiance as IRR
from tests.compare import assert_same_rows

KEY = ["plant_id", "timestamp"]


@pytest.fixture(scope="module")
def series(spark, small) -> pd.DataFrame:
    """The archive in order, with what earlier stages add and each value of the row before."""
    rows = IRR.irradiance_archive_load(spark, small).toPandas().drop(columns="azimuth")
    for job, columns in ((IRR.solar_position, ["zenith"]), (IRR.poa_isotropic, ["poa_global"]), (IRR.clearness_index, ["clearness"]),
                         (IRR.cloud_type_decode, ["tcc"])):
        rows = rows.merge(job(spark, small).toPandas()[KEY + columns], on=KEY)
    rows = rows.sort_values(KEY, ignore_index=True)
    before = rows.groupby("plant_id")[["ghi", "clearness", "tcc", "zenith", "wind_speed"]].shift(1)
    rows = rows.join(before.add_prefix("last_"))
    minutes = []
    for _, site in rows.groupby("plant_id"):
        since = None
        for zenith, last in zip(site.zenith, site.last_zenith.fillna(90)):
            since = 0 if zenith < 88 <= last else None if since is None else since + 30
            minutes.append(since)
    return rows.assign(minutes=pd.array(minutes, dtype="Float64").to_numpy(float, na_value=np.nan))


def regimes(rows: pd.DataFrame) -> np.ndarray:
    monsoon = rows.timestamp.dt.month.between(6, 9) & (rows.relative_humidity > 75) & (rows.tcc > 0.5)
    return np.select([monsoon, rows.tcc > 0.8, (rows.tcc < 0.1) & (rows.clearness > 0.7)], ["Monsoon", "Overcast", "Clear"], "PartlyCloudy")


def test_regime_and_daily_weather(spark, small, series):
    rows = series.assign(regime=regimes(series), date=series.timestamp.dt.date)
    assert_same_rows(IRR.weather_regime(spark, small).toPandas(), rows[KEY + ["regime"]])
    days = rows.assign(monsoon=rows.regime == "Monsoon").groupby(["plant_id", "date"]).agg(
        mean_rh=("relative_humidity", "mean"), mean_tcc=("tcc", "mean"), monsoon_share=("monsoon", "mean"), top=("ghi", "max")).reset_index()
    days["rain_likelihood"] = (0.25 * days.mean_rh / 100 + 0.35 * days.mean_tcc + 0.4 * days.monsoon_share).clip(0.05, 0.85)
    days["bright_day"] = days.pop("top") > 550
    assert_same_rows(IRR.daily_weather(spark, small).toPandas(), days)


def test_lags_and_sunrise(spark, small, series):
    assert_same_rows(IRR.minutes_since_sunrise(spark, small).toPandas().astype({"minutes_since_sunrise": float}),
                     series[KEY].assign(minutes_since_sunrise=series.minutes))
    lags = series[KEY].assign(ghi_lag_1=series.last_ghi, ghi_lag_2=series.groupby("plant_id").ghi.shift(2), clearness_lag_1=series.last_clearness,
                              ghi_diff=(series.ghi - series.last_ghi).fillna(0), tcc_diff=(series.tcc - series.last_tcc).fillna(0))
    assert_same_rows(IRR.irradiance_lags(spark, small).toPandas(), lags)


def test_cloud_edges_and_stow(spark, small, series):
    edge = ((series.tcc - series.last_tcc < -0.3) & (series.tcc < 0.7) & (series.zenith < 70) & (series.poa_global > 100) & (series.minutes >= 90))
    assert edge.any()
    assert_same_rows(IRR.cloud_edge_events(spark, small).toPandas(), series[KEY].assign(is_edge=edge))
    limit = float(series.wind_speed.quantile(0.9))
    stowed = (series.wind_speed > limit) | (series.last_wind_speed > limit)
    expected = series[KEY].assign(stowed=stowed, poa_used=series.ghi.where(stowed, series.poa_global))
    assert_same_rows(IRR.wind_stow(spark, small, limit).toPandas(), expected)


def test_cell_temperature_and_trips(spark, small, series):
    heat = series.temperature + 0.03 * series.poa_global
    cells, states = [], []
    middle = float(heat.median())
    for _, site in series.assign(x=heat).groupby("plant_id"):
        y, tripped = np.nan, False
        for x, minutes in zip(site.x, site.minutes):
            alpha = 0.06 if minutes <= 120 else 0.12
            y = y if np.isnan(x) else x if np.isnan(y) else alpha * x + (1 - alpha) * y
            cells.append(min(85.0, max(-20.0, y)) if y == y else np.nan)
            tripped = cells[-1] >= middle + 2 or (tripped and not cells[-1] <= middle)
            states.append(tripped)
    assert_same_rows(IRR.cell_temperature_lag(spark, small).toPandas(), series[KEY].assign(cell_temp=cells))
    found = IRR.trip_state(IRR.cell_temperature_lag(spark, small), middle + 2, middle).toPandas()
    assert_same_rows(found, series[KEY].assign(tripped=states))
    assert 0 < sum(states) < len(states)


def test_interpolation_sorts_only_the_given_rows(spark):
    rng = np.random.default_rng(5)
    start, rows, expected = pd.Timestamp("2025-03-01 00:07"), [], []
    for plant in ("a", "b"):
        minutes = np.sort(rng.choice(6000, 60, replace=False))
        value = np.where(rng.random(60) < 0.5, np.nan, rng.normal(size=60).round(3))
        rows += [(plant, (start + pd.Timedelta(minutes=int(m))).to_pydatetime(), None if np.isnan(v) else float(v)) for m, v in zip(minutes, value)]
        slots, known = np.arange(minutes[0], minutes[-1] + 1, 15), ~np.isnan(value)
        expected.append(pd.DataFrame({"plant_id": plant, "timestamp": start + pd.to_timedelta(slots, unit="min"),
                                      "ghi_wm2": np.interp(slots, minutes[known], value[known])}))
    weather = spark.createDataFrame(rows, "plant_id string, timestamp timestamp_ntz, ghi_wm2 double")
    found = R.interpolate_15min(weather, ["ghi_wm2"], days=1)
    assert_same_rows(found.toPandas(), pd.concat(expected))
    # A plan names its last step first: slots come after every shuffle and sort.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < min(plan.index("Exchange"), plan.index("Sort"))
