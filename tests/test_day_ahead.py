"""Day-ahead forecasts and the monthly wind resource against plain Python versions."""

from __future__ import annotations

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from gridcast.plans import events
from gridcast.plans import weather as WX
from gridcast.sources.telemetry import load_nwp, load_scada
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rewritten(spark, small, tmp_path_factory):
    """Made up for the test: from one date on, output is replaced, plants are down and every third row is missing."""
    folder = tmp_path_factory.mktemp("rewritten")
    for name in ("nwp", "plant_registry"):
        shutil.copyfile(f"{small}/{name}.parquet", folder / f"{name}.parquet")
    later = F.col("timestamp") >= "2025-09-30"
    scada = spark.read.parquet(f"{small}/scada.parquet").coalesce(1).where(~later | (F.minute("timestamp") != 15))
    (scada.withColumn("generation_mw", F.when(later, F.lit(0.1)).otherwise(F.col("generation_mw")))
     .withColumn("availability_flag", F.when(later, F.lit(0)).otherwise(F.col("availability_flag"))).write.parquet(str(folder / "scada.parquet")))
    return str(folder)


def test_wind_resource_equals_plain_version(spark, small):
    speed = WX.expected_wind_power(spark, small).toPandas()
    rows = speed.merge(load_nwp(spark, small).toPandas(), on=["plant_id", "timestamp"])
    rows = rows[rows.hub_speed_ms >= 0].assign(month=lambda r: r.timestamp.dt.to_period("M").dt.start_time)
    rows["density"] = 100 * rows.pressure_hpa / (287.05 * (rows.temperature_c + 273.15))
    expected = []
    for (plant, month), own in rows.groupby(["plant_id", "month"]):
        v = own.hub_speed_ms[own.hub_speed_ms > 0].to_numpy()
        low, high = 1e-3, 1e3
        for _ in range(200):
            k = (low * high) ** 0.5
            powers = (v / v.max())**k
            tilt = (powers * np.log(v)).sum() / powers.sum() - 1 / k - np.log(v).mean()
            low, high = (k, high) if tilt < 0 else (low, k)
        expected.append((plant, month, len(own), own.hub_speed_ms.mean(), own.density.mean(), (0.5 * own.density * own.hub_speed_ms**3).mean(),
                         k, v.max() * ((v / v.max())**k).mean() ** (1 / k)))
    names = ["plant_id", "month", "n", "mean_speed_ms", "air_density", "power_density_wm2", "weibull_k", "weibull_c"]
    assert_same_rows(events.wind_resource_assessment(spark, small).toPandas(), pd.DataFrame(expected, columns=names))


def test_equal_speeds_have_no_fit_and_scaling_moves_only_the_scale(spark):
    rows = [("a", 1.0 + k % 7) for k in range(50)] + [("b", 10 * (1.0 + k % 7)) for k in range(50)] + [("c", 4.0)] * 5
    found = {r.plant_id: r for r in events.fit_weibull(spark.createDataFrame(rows, "plant_id string, v double"), ["plant_id"]).collect()}
    assert set(found) == {"a", "b"}
    assert np.isclose(found["a"].weibull_k, found["b"].weibull_k) and np.isclose(10 * found["a"].weibull_c, found["b"].weibull_c)
