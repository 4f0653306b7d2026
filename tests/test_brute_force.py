"""Core jobs against plain pandas versions written from their definitions, on whole small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridcast.operators import features as FE
from gridcast.operators import quality as Q
from gridcast.operators import resample as R
from gridcast.operators import series as S
from gridcast.plans import telemetry as TEL
from gridcast.sources.telemetry import NWP_MEASURES, SCADA_COLUMNS
from tests.compare import assert_same_rows


def raw(folder: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def last_in_file_order(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates(["plant_id", "timestamp"], keep="last")


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_scada_ingest_keeps_last_arrival(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    df = raw(folder, "scada")
    df["plant_type"] = df["plant_type"].str.strip().str.lower()
    expected = last_in_file_order(df)[SCADA_COLUMNS]
    actual = TEL.scada_ingest(spark, folder).toPandas()
    assert_same_rows(actual, expected)


def pandas_upsample(nwp: pd.DataFrame) -> pd.DataFrame:
    out = []
    for pid, g in nwp.sort_values("timestamp").groupby("plant_id"):
        first, last = g["timestamp"].iloc[0], g["timestamp"].iloc[-1]
        slots = pd.date_range(first, last, freq="15min")
        idx = np.searchsorted(g["timestamp"].to_numpy(), slots.to_numpy(), side="right") - 1
        rows = g.iloc[idx][NWP_MEASURES].reset_index(drop=True)
        rows.insert(0, "timestamp", slots)
        rows.insert(0, "plant_id", pid)
        out.append(rows)
    return pd.concat(out, ignore_index=True)


def test_nwp_upsample_matches_pandas(spark, small):
    nwp = last_in_file_order(raw(small, "nwp"))
    expected = pandas_upsample(nwp)
    actual = TEL.nwp_upsample(spark, small).toPandas()
    assert_same_rows(actual, expected)


def pandas_impute(g: pd.Series) -> pd.Series:
    v = g.to_numpy(dtype=float)
    known = np.where(~np.isnan(v))[0]
    out = v.copy()
    if len(known) == 0:
        return pd.Series(out, index=g.index)
    for k in range(len(v)):
        if not np.isnan(v[k]):
            continue
        before = known[known < k]
        after = known[known > k]
        if len(before) and len(after):
            i, j = before[-1], after[0]
            out[k] = v[i] + (v[j] - v[i]) * min(k - i, 4) / (j - i)
        elif len(after):
            out[k] = v[after[0]]
        else:
            out[k] = v[before[-1]]
    return pd.Series(out, index=g.index)


@pytest.mark.parametrize("chunk_rows", [1_000_000, 37])
def test_gap_impute_matches_pandas(spark, small, chunk_rows):
    merged = TEL.merged(spark, small).toPandas().sort_values(["plant_id", "timestamp"])
    expected = merged.copy()
    for c in Q.IMPUTED_COLUMNS:
        expected[c] = expected.groupby("plant_id", group_keys=False)[c].apply(pandas_impute)
    expected["is_imputed"] = merged["generation_mw"].isna() & expected["generation_mw"].notna()
    cols = ["plant_id", "timestamp", *Q.IMPUTED_COLUMNS, "is_imputed"]
    actual = Q.gap_impute(spark.createDataFrame(merged), chunk_rows=chunk_rows).select(*cols).toPandas()
    assert_same_rows(actual, expected[cols])


@pytest.mark.parametrize("chunk_rows", [1_000_000, 50])
def test_lags_and_rolling_match_pandas(spark, small, chunk_rows):
    base = TEL._plf_rows(spark, small).select("plant_id", "timestamp", "plf")
    pdf = base.toPandas().sort_values(["plant_id", "timestamp"])
    g = pdf.groupby("plant_id")["plf"]
    expected = pdf.copy()
    for n in FE.PLF_LAGS:
        expected[f"plf_lag_{n}"] = g.shift(n)
    for h in FE.ROLLING_HOURS:
        shifted = g.shift(1)
        roll = shifted.groupby(pdf["plant_id"]).rolling(4 * h, min_periods=1)
        expected[f"plf_mean_{h}h"] = roll.mean().reset_index(level=0, drop=True)
        std = shifted.groupby(pdf["plant_id"]).rolling(4 * h, min_periods=2).std()
        expected[f"plf_std_{h}h"] = std.reset_index(level=0, drop=True)
    actual = FE.lag_and_rolling(spark.createDataFrame(pdf), chunk_rows=chunk_rows).toPandas()
    cols = ["plant_id", "timestamp"] + [f"plf_lag_{n}" for n in FE.PLF_LAGS] + \
        [f"plf_{s}_{h}h" for h in FE.ROLLING_HOURS for s in ("mean", "std")]
    assert_same_rows(actual, expected[cols])


def test_sampling_step_matches_pandas(spark, odd):
    nwp = raw(odd, "nwp").drop_duplicates(["plant_id", "timestamp"])
    exp = []
    for pid, g in nwp.groupby("plant_id"):
        t = np.sort(g["timestamp"].unique())
        steps = (np.diff(t).astype("timedelta64[s]").astype(np.int64) // 60)
        if len(steps) == 0:
            exp.append((pid, 15))
            continue
        vals, counts = np.unique(steps, return_counts=True)
        exp.append((pid, int(vals[counts == counts.max()].min())))
    expected = pd.DataFrame(exp, columns=["plant_id", "step_minutes"])
    assert_same_rows(TEL.sampling_step(spark, odd).toPandas(), expected)


def test_schedule_blocks_copy_forecast_rows(spark, small):
    fc = TEL.fallback_forecast(spark, small).where(F.to_date("timestamp") == F.lit("2025-09-30"))
    rows = fc.select("plant_id", "timestamp", "p50_mw").toPandas()
    sched = TEL.day_ahead_schedule(spark, small, "2025-09-30").toPandas()
    assert len(sched) == 96 * rows["plant_id"].nunique()
    for pid, g in rows.groupby("plant_id"):
        g = g.sort_values("timestamp")
        t = g["timestamp"].to_numpy()
        for _, b in sched[sched["plant_id"] == pid].iterrows():
            start = np.datetime64("2025-09-30T00:00") + np.timedelta64(15 * (b["block_no"] - 1), "m")
            d = np.abs(t - start)
            best = g.iloc[int(np.argmin(d))]
            exact = bool(d.min() == np.timedelta64(0))
            assert (b["confidence_flag"] != "INTERPOLATED") == exact
            assert b["scheduled_gen_mw"] == pytest.approx(best["p50_mw"], abs=6e-4)


def test_chunks_with_their_halo_fit_the_window_buffer():
    assert S.DEFAULT_CHUNK_ROWS + max(FE.PLF_LAGS) <= 4096
