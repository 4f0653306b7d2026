"""The solar performance gap and forecast bias reports against pandas versions of their definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from gridcast.plans import telemetry as TEL
from tests.compare import assert_same_rows


def test_solar_performance_gap_report(spark, small):
    merged = TEL.merged(spark, small).toPandas()
    reg = pq.read_table(f"{small}/plant_registry.parquet").to_pandas()
    solar = reg[reg["type"].str.strip().str.lower() == "solar"][["plant_id", "capacity_kw"]]
    m = merged.merge(solar, on="plant_id")
    ts = pd.to_datetime(m["timestamp"])
    m = m[(ts.dt.minute % 15 == 0) & (ts.dt.second == 0)].copy()
    m["expected_mw"] = np.clip(m["ghi_wm2"] / 1000.0, 0, 1) * m["capacity_kw"] / 1000.0
    ok = m["generation_mw"].notna() & (m["availability_flag"] == 1) & m["expected_mw"].notna()
    m = m[ok].assign(date=pd.to_datetime(m["timestamp"]).dt.date)
    g = m.groupby(["plant_id", "date"])
    expected = pd.DataFrame({"slots": g.size(), "actual_mwh": g["generation_mw"].sum() * 0.25,
                             "expected_mwh": g["expected_mw"].sum() * 0.25}).reset_index()
    expected["ratio"] = np.where(expected["expected_mwh"] != 0,
                                 expected["actual_mwh"] / expected["expected_mwh"].replace(0, np.nan), np.nan)
    actual = TEL.solar_performance_gap_report(spark, small).toPandas()
    assert_same_rows(actual, expected)


def test_nwp_bias_report(spark, small):
    f = TEL.features(spark, small).toPandas()
    use = f["in_training"] & ~f["is_imputed"] & (f["plf"] > 0) & (f["plf"] < 1)
    f = f[use].copy()
    solar = (f["plant_type"] == "solar") & f["is_daytime"]
    wind = f["plant_type"] == "wind"
    f["err"] = np.where(solar, f["ghi_wm2"] - f["plf"] * 1000.0,
                        np.where(wind, f["hub_wind_ms"] - (3.0 + 9.0 * np.cbrt(f["plf"])), np.nan))
    f = f[f["err"].notna()].assign(month=pd.to_datetime(f["timestamp"]).dt.month)
    g = f.groupby(["plant_id", "plant_type", "month"])["err"]
    expected = pd.DataFrame({"n": g.size(), "bias": g.mean(), "spread": g.std(),
                             "mean_abs_error": g.apply(lambda s: s.abs().mean())}).reset_index()
    actual = TEL.nwp_bias_report(spark, small).toPandas()
    assert_same_rows(actual, expected, rel=1e-6, abs_=1e-6)
