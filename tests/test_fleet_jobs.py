"""Curtailment, cleaning flags, load factors, wind columns, profiles and cluster totals against pandas."""

from __future__ import annotations

import shutil

import numpy as np
import pandas as pd
import pytest

from gridcast.plans import telemetry as TEL
from gridcast.plans import weather as WX
from tests.compare import assert_same_rows

KEY = ["plant_id", "timestamp"]


@pytest.fixture(scope="module")
def merged(spark, small) -> pd.DataFrame:
    return TEL.scada_nwp_merge(spark, small).toPandas()


@pytest.fixture(scope="module")
def audit(spark, small) -> pd.DataFrame:
    return TEL.audit(spark, small).toPandas().merge(TEL.solar_cos_zenith(spark, small).toPandas()[KEY + ["is_daytime"]], on=KEY)


@pytest.fixture(scope="module")
def load(audit) -> pd.Series:
    share = (audit.generation_mw / audit.installed_capacity_mw.where(audit.installed_capacity_mw > 0)).clip(0, 1)
    return share.mask((audit.plant_type == "solar") & ~audit.is_daytime, 0.0)


@pytest.fixture(params=["small", "odd"])
def overlapping(request, tmp_path) -> str:
    """Made up for the test: each order comes again later with another cap, and once more with that cap, half of them without an end."""
    folder = request.getfixturevalue(request.param)
    for name in ("nwp", "plant_registry"):
        shutil.copyfile(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    orders = pd.read_parquet(f"{folder}/curtailment_orders.parquet")
    later = orders.assign(order_id=orders.order_id + 1_000_000, starts_at=orders.starts_at + pd.Timedelta(minutes=30), cap_mw=orders.cap_mw * 0.8)
    again = later.assign(order_id=later.order_id + 1_000_000, ends_at=later.ends_at.where(later.order_id % 2 == 0))
    everything = pd.concat([orders, later, again]).astype({"starts_at": "datetime64[us]", "ends_at": "datetime64[us]"})
    everything.to_parquet(tmp_path / "curtailment_orders.parquet", index=False)
    return str(tmp_path)


def test_curtailment_equals_every_pair_of_row_and_order(spark, overlapping):
    folder = overlapping
    power = WX.power_rows(spark, folder).toPandas()
    orders = pd.read_parquet(f"{folder}/curtailment_orders.parquet").drop_duplicates("order_id")
    orders = orders[orders.cap_mw.notna() & (orders.ends_at.isna() | (orders.ends_at > orders.starts_at))]
    pairs = power.merge(orders[["order_id", "plant_id", "starts_at", "ends_at", "cap_mw"]], on="plant_id")
    pairs = pairs[(pairs.starts_at <= pairs.timestamp) & (pairs.ends_at.isna() | (pairs.timestamp < pairs.ends_at))]
    caps = pairs.groupby(KEY).cap_mw.min().rename("cap_mw_applied").reset_index()
    rows = power.merge(caps, on=KEY, how="left")
    capped = np.maximum(0, np.minimum(rows.power_mw, rows.cap_mw_applied))
    rows["curtailed_mw"] = rows.power_mw.where(rows.cap_mw_applied.isna(), capped)
    rows["is_curtailed"] = rows.cap_mw_applied.notna()
    assert pairs.duplicated(KEY).any() and pairs.ends_at.isna().any()
    assert_same_rows(WX.curtailment_apply(spark, folder).toPandas(), rows)

    hits = pairs.merge(rows[KEY + ["cap_mw_applied", "curtailed_mw"]], on=KEY).merge(TEL.sampling_step(spark, folder).toPandas(), on="plant_id", how="left")
    hits["lost"] = ((hits.power_mw - hits.curtailed_mw) * hits.step_minutes / 60).where(hits.cap_mw == hits.cap_mw_applied, 0.0)
    per = hits.groupby("order_id").agg(covered_rows=("lost", "size"), lost_mwh=("lost", "sum")).reset_index()
    expected = orders[["order_id", "plant_id"]].merge(per, on="order_id", how="left").fillna({"covered_rows": 0, "lost_mwh": 0.0})
    assert_same_rows(WX.curtailment_energy_loss(spark, folder).toPandas(), expected.astype({"covered_rows": int}))


def test_flags_come_from_values_before_gaps_are_filled(merged, audit):
    odd = ((merged.generation_mw < 0) | (merged.generation_mw > 1.05 * merged.installed_capacity_mw) | (merged.ghi_wm2 < 0)
           | (merged.wind_speed_ms < 0) | (merged.cloud_cover_pct < 0) | (merged.cloud_cover_pct > 100))
    down = merged.availability_flag == 0
    assert odd.any() and down.any()
    assert_same_rows(audit, merged[KEY].assign(is_outage=down, is_anomaly=odd, in_training=~odd & ~down))


def test_load_factor_and_wind_columns(spark, small, audit, load):
    assert_same_rows(TEL.plf_target(spark, small).toPandas(), audit[KEY].assign(plf=load))
    angle = np.radians(audit.wind_direction_deg)
    vectors = audit[KEY].assign(wind_u=-audit.wind_speed_ms * np.sin(angle), wind_v=-audit.wind_speed_ms * np.cos(angle), dir_sin=np.sin(angle),
                                dir_cos=np.cos(angle))
    assert_same_rows(TEL.wind_vectors(spark, small).toPandas(), vectors)


def test_profile(spark, small, merged, audit, load):
    rows = audit.assign(plf=load).merge(merged[KEY].assign(no_sun=merged.ghi_wm2.isna()), on=KEY)
    expected = rows.groupby("plant_id").agg(
        rows=("timestamp", "size"), first_ts=("timestamp", "min"), last_ts=("timestamp", "max"), weather_null_rate=("no_sun", "mean"),
        outage_rows=("is_outage", "sum"), anomaly_rows=("is_anomaly", "sum"), imputed_rows=("is_imputed", "sum"), mean_plf=("plf", "mean")).reset_index()
    assert_same_rows(TEL.data_profile(spark, small).toPandas(), expected)


def test_cluster_totals(spark, small):
    rows = TEL.fallback_forecast(spark, small).select("plant_id", "timestamp", "cluster", "p10_mw", "p50_mw", "p90_mw").toPandas()
    rows = rows[rows.timestamp.dt.date.astype(str) == TEL.DEFAULT_SCHEDULE_DATE].assign(cluster=lambda r: r.cluster.fillna("UNGROUPED"))
    totals = rows.groupby(["timestamp", "cluster"]).agg(p10_mw=("p10_mw", "sum"), p50_mw=("p50_mw", "sum"), p90_mw=("p90_mw", "sum"),
                                                        plant_count=("plant_id", "size")).reset_index()
    assert len(totals)
    assert_same_rows(TEL.cluster_forecast(spark, small).toPandas(), totals.assign(band_mw=totals.p90_mw - totals.p10_mw))
