"""Streams equal their batch jobs and survive replays; forecast and store laws hold."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridcast.plans import grid, models, store, weather
from gridcast.streaming import grid as grid_stream
from gridcast.sources.telemetry import load_scada
from tests.compare import assert_same_rows


def split_file(src: str, name: str, parts: int) -> str:
    """Copy a table into ``parts`` files named in arrival order in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        # Streams take the oldest file first, and files written at once may share a time.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_grid_stream_equals_batch(spark, medium):
    src = split_file(f"{medium}/grid_pages.parquet", "grid_pages", 4)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    grid_stream.run_grid_stream(spark, src, work)
    got = grid_stream.latest_revisions(spark, work).select(*grid_stream.LATEST_COLUMNS).toPandas()
    batch = grid.latest_per_site_time(grid.grid_state_extract(spark, medium)).select(*grid_stream.LATEST_COLUMNS)
    assert_same_rows(got, batch.toPandas())
    logs = spark.read.parquet(f"{work}/log").count()
    assert logs == spark.read.parquet(f"{medium}/grid_pages.parquet").count()


def test_short_history_trains_no_models(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert models.quantile_model_train(spark, small, folder).collect() == []
    assert models.portfolio_quantile_forecast(spark, small, folder).collect() == []
    assert models.gain_importance(spark, small, model_dir=folder).collect() == []


def test_window_replace_is_idempotent(spark, odd):
    cur = store.current_store(spark, odd)
    again = store.replace_rows(cur, cur)
    assert_same_rows(again.toPandas(), cur.toPandas())


def test_weather_history_order_free(spark, medium):
    rows = weather.weather_normalize(spark, medium)
    late_first = rows.orderBy(F.col("fetched_at").desc())
    a = weather.upsert(rows).toPandas()
    b = weather.merge_weather_history(weather.upsert(late_first.limit(400)), late_first).toPandas()
    assert_same_rows(b, a)


def test_payload_units_do_not_matter(spark, medium):
    out = weather.weather_normalize(spark, medium)
    assert out.where(F.col("wind_speed_ms") > 100).count() == 0


@pytest.fixture(scope="module")
def model_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_quantile_models_laws(spark, medium, model_dir):
    metrics = models.train_quantile_models(spark, medium, model_dir, n=1, days=5).collect()
    assert {(r["plant_type"], r["quantile"]) for r in metrics} == {(t, q) for t in ("solar", "wind") for q in (0.1, 0.5, 0.9)}
    assert all(r["cv_rmse"] <= r["persistence_rmse"] for r in metrics if r["quantile"] == 0.5)
    for r in metrics:
        assert 0.6 <= r["coverage"] <= 0.95
    fc = models.portfolio_quantile_forecast(spark, medium, model_dir)
    reg = spark.read.parquet(f"{medium}/plant_registry.parquet").select(
        "plant_id", (F.col("capacity_kw") / 1000).alias("cap"))
    bad = fc.join(reg, "plant_id").where(
        (F.col("p10_mw") < 0) | (F.col("p10_mw") > F.col("p50_mw")) | (F.col("p50_mw") > F.col("p90_mw"))
        | (F.col("p90_mw") > F.col("cap") + 1e-9))
    assert bad.count() == 0
    sched = models.quantile_block_schedule(spark, medium, model_dir=model_dir)
    per_plant = sched.groupBy("plant_id").count().where(F.col("count") != 96)
    assert per_plant.count() == 0


def test_shap_adds_up_to_prediction(spark, medium, model_dir):
    pick = F.col("plant_id").isin("PV-PARK-01", "WT-00-001")
    e = models.explained_rows(spark, medium, model_dir, where=pick)
    recon = e.groupBy("plant_id", "timestamp").agg((F.first("base_mw") + F.sum("shap_mw")).alias("recon"))
    pred = models.scored_rows(spark, medium, model_dir).where(pick).select(
        "plant_id", "timestamp", (F.col("plf_p50_raw") * F.col("cap_mw")).alias("pred"))
    worst = recon.join(pred, ["plant_id", "timestamp"]).select(
        F.max(F.abs(F.col("recon") - F.col("pred")) / F.greatest(F.abs("pred"), F.lit(1.0)))).first()[0]
    assert worst < 1e-6


def test_gain_importance_is_a_share(spark, medium, model_dir):
    g = models.gain_importance(spark, medium, model_dir=model_dir)
    sums = g.groupBy("plant_type", "quantile").agg(F.sum("importance").alias("s"), F.max("rank").alias("k"))
    for r in sums.collect():
        assert r["s"] <= 1 + 1e-9 and r["k"] <= 20
