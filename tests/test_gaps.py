"""Gap-free output series and means over the nearest samples, against plain pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gridcast.operators import resample as R
from gridcast.operators.nearest import mean_of_nearest
from gridcast.plans import gaps
from gridcast.plans import weather as WX
from gridcast.sources.telemetry import load_nwp, load_scada
from tests.compare import assert_same_rows


def nearest_mean(x: np.ndarray, value: np.ndarray, at: float, k: int = 5) -> float | None:
    away = np.round(np.abs(x - at), 2)
    return value[away <= np.sort(away)[min(k, len(away)) - 1]].mean() if len(away) else None


def test_mean_of_nearest_counts_ties_and_few_samples(spark):
    """Made-up inputs with repeats, dense and empty stretches; one plant has three samples and one has none."""
    rng = np.random.default_rng(3)
    x = np.concatenate([np.zeros(40), rng.integers(0, 40, 60) / 4, rng.integers(500, 540, 80) / 256, [90.0, 300.0]])
    samples = [("a", float(v), float(k)) for k, v in enumerate(x)] + [("b", float(k), float(k)) for k in range(3)]
    wanted = [("a", float(v)) for v in [0.0, 0.125, 2.0, 2.03125, 5.5, 60.0, 299.0, 1e4, -3.0]] + [("b", 1.25), ("c", 1.0)]
    got = mean_of_nearest(spark.createDataFrame(samples, "plant_id string, x double, value double"),
                          spark.createDataFrame(wanted + wanted[:2], "plant_id string, x double"))
    table = pd.DataFrame(samples, columns=["plant_id", "x", "value"])
    rows = []
    for plant, at in wanted[:-1]:
        own = table[table["plant_id"] == plant]
        rows.append((plant, at, nearest_mean(own["x"].to_numpy(), own["value"].to_numpy(), at)))
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=["plant_id", "x", "mean"]))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_every_quarter_hour_has_a_source(spark, folder, request):
    folder = request.getfixturevalue(folder)
    plants = WX.load_plants(spark, folder).toPandas()[["plant_id", "type", "capacity_mw"]]
    scada = load_scada(spark, folder).toPandas().merge(plants, on="plant_id")
    scada = scada[(scada["generation_mw"] >= 0) & (scada["generation_mw"] <= 1.05 * scada["capacity_mw"])]
    weather = WX.wind_power_columns(WX.registry_rows(R.nwp_upsample(load_nwp(spark, folder)), spark, folder)).toPandas()
    weather["x"] = weather["ghi_wm2"].where(weather["plant_type"] == "solar", weather["hub_speed_ms"])
    rows = []
    for plant, own in scada.groupby("plant_id"):
        slots = own.assign(down=own["availability_flag"] == 0).groupby(own["timestamp"].dt.floor("15min")).agg(value=("generation_mw", "mean"), down=("down", "max"))
        x = weather[weather["plant_id"] == plant].set_index("timestamp")["x"]
        full = slots.reindex(pd.date_range(slots.index[0], slots.index[-1], freq="15min")).assign(x=x)
        usable = full[full["value"].notna() & full["down"].eq(False) & full["x"].notna()]
        gap = full["value"].notna().cumsum()
        length = full["value"].isna().groupby(gap).transform("sum")
        line = full["value"].interpolate()
        for at, value, weather_now, missing, between in zip(full.index, full["value"], full["x"], length, line):
            if not np.isnan(value):
                rows.append((plant, at, value, "measured"))
            elif missing <= 4:
                rows.append((plant, at, between, "interpolated"))
            else:
                mean = None if np.isnan(weather_now) else nearest_mean(usable["x"].to_numpy(), usable["value"].to_numpy(), weather_now)
                rows.append((plant, at, mean, "none" if mean is None else "similar_weather"))
    expected = pd.DataFrame(rows, columns=["plant_id", "timestamp", "generation_mw", "source"])
    assert_same_rows(gaps.gap_free_telemetry(spark, folder).toPandas(), expected)
