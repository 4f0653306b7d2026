"""Hand-computed cases for single operators, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.functions import text as TX
from gridcast.functions import wind as WF
from gridcast.operators import quality as Q
from gridcast.operators import recurrence as RC
from gridcast.operators import resample as R
from gridcast.operators import series as S
from gridcast.plans import irradiance as IRR
from gridcast.plans import models as MD
from gridcast.plans import telemetry as TEL
from gridcast.plans.store import pinball
from tests.compare import assert_same_rows

T0 = dt.datetime(2025, 9, 1, 0, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def series_rows(spark, values, step=15, col="v", plant="P1"):
    return spark.createDataFrame([(plant, ts(i * step), v) for i, v in enumerate(values)],
                                 f"plant_id string, timestamp timestamp_ntz, {col} double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("timestamp").collect()]


@pytest.mark.parametrize("chunk_rows", [1_000_000, 3])
def test_gap_impute_first_four_rows_then_hold(spark, chunk_rows):
    vals = [None, 0.0, None, None, None, None, None, None, 7.0, None]
    df = series_rows(spark, vals, col="generation_mw")
    for c in Q.IMPUTED_COLUMNS[1:]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    out = Q.gap_impute(df, chunk_rows=chunk_rows)
    assert ordered(out, "generation_mw") == [0, 0, 1, 2, 3, 4, 4, 4, 7, 7]
    assert ordered(out, "is_imputed") == [True, False, True, True, True, True, True, True, False, True]
    assert ordered(out, "ghi_wm2") == [None] * 10


def test_upsample_copies_whole_rows_without_extending(spark):
    df = series_rows(spark, [1.0, None, 3.0], step=60, col="ghi_wm2")
    for c in R.NWP_MEASURES[1:]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    out = R.nwp_upsample(df, step_minutes=30)
    assert ordered(out, "ghi_wm2") == [1, 1, None, None, 3]


def test_sampling_step_modal_smallest_on_ties(spark):
    minutes = [0, 60, 75, 135, 150]
    df = spark.createDataFrame([("P1", ts(m)) for m in minutes] + [("P2", ts(0))],
                               "plant_id string, timestamp timestamp_ntz")
    got = {r["plant_id"]: r["step_minutes"] for r in R.sampling_step(df).collect()}
    assert got == {"P1": 15, "P2": 15}


def test_anomaly_flags_with_nulls(spark):
    rows = [(105.0,), (105.1,), (-1.0,), (None,)]
    df = spark.createDataFrame(rows, "generation_mw double").withColumns({
        "installed_capacity_mw": F.lit(100.0), "ghi_wm2": F.lit(None).cast("double"),
        "wind_speed_ms": F.lit(None).cast("double"), "cloud_cover_pct": F.lit(None).cast("double")})
    got = [r[0] for r in df.select(Q.anomaly_flag(df)).collect()]
    assert got == [False, True, True, False]


def test_power_curve(spark):
    df = spark.createDataFrame([(2.9,), (7.5,), (12.0,), (25.0,), (25.1,)], "v double")
    got = [r[0] for r in df.select(WF.power_fraction(F.col("v"))).collect()]
    assert got == pytest.approx([0.0, 0.125, 1.0, 1.0, 0.0])


def test_clean_number(spark):
    df = spark.createDataFrame([("260+1200",), ("1,234 MW",), ("-45",), ("1.2.3",), ("",), ("N/A",)], "t string")
    got = df.select(TX.clean_number(F.col("t")).alias("u"), TX.clean_number(F.col("t"), signed=True).alias("s"))
    rows = got.collect()
    assert [r["u"] for r in rows] == [1460.0, 1234.0, 45.0, 0.0, 0.0, 0.0]
    assert rows[2]["s"] == -45.0


def test_inverter_trip_hysteresis(spark):
    df = series_rows(spark, [60.0, 68.0, 65.0, 63.0, 65.0], col="cell_temp")
    assert ordered(IRR.trip_state(df, 68.0, 63.0), "tripped") == [False, True, True, False, False]


def test_dark_run_length_both_null_rules(spark):
    df = series_rows(spark, [0.0, 0.0, 9.0, 0.0, None, 0.0], col="ghi")
    assert ordered(IRR.dark_steps(df), "dark_steps") == [1, 2, 0, 1, 2, 3]
    assert ordered(IRR.dark_steps(df, null_holds=True), "dark_steps") == [1, 2, 0, 1, 1, 2]


def test_rolling_ghi_time_frames(spark):
    df = series_rows(spark, [1.0, 2.0, 3.0, 4.0, 5.0], col="ghi")
    assert ordered(IRR.rolling_ghi(df), "ghi_mean_1h") == pytest.approx([1, 1.5, 2, 2.5, 3.5])


def test_ewma_smoothing(spark):
    df = series_rows(spark, [0.0, 4.0, 4.0, 8.0], col="ghi")
    assert ordered(RC.ewma(df, "ghi", "y", 0.5), "y") == pytest.approx([0, 2, 3, 5.5])


def test_pinball_example(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 1.0)], "y double, p double")
    assert df.select(F.avg(pinball(F.col("y"), F.col("p"), 0.9))).first()[0] == pytest.approx(0.5)


def test_month_folds_clamp_to_month_end(spark):
    rows = spark.createDataFrame([("P1", dt.datetime(2023, 1, 1)), ("P1", dt.datetime(2023, 12, 31))],
                                 "plant_id string, timestamp timestamp_ntz")
    got = sorted((r["fold"], r["val_start"], r["val_end"]) for r in MD.fold_table(rows).collect())
    assert [(s.date().isoformat(), e.date().isoformat()) for _, s, e in got] == [
        ("2023-08-31", "2023-10-31"), ("2023-09-30", "2023-11-30"), ("2023-10-31", "2023-12-31")]


def test_soiling_ledger_rules(spark):
    days = [(dt.date(2025, 9, 1), 0.0), (dt.date(2025, 9, 2), 6.0), (dt.date(2025, 9, 3), 2.5),
            (dt.date(2025, 9, 4), 0.6)]
    df = spark.createDataFrame([("P1", d, r) for d, r in days], "plant_id string, date date, rain_mm double")
    rows = sorted(RC.soiling_ledger(df).collect(), key=lambda r: r["date"])
    assert [r["soiling"] for r in rows] == pytest.approx([0.0225, 0.003, 0.005, 0.0055])
    assert [r["soiling_seen"] for r in rows] == pytest.approx([0.02, 0.0225, 0.003, 0.005])


def test_asof_backward_falls_back_to_latest(spark):
    hist = spark.createDataFrame([("P1", ts(60), 1.0), ("P1", ts(120), 2.0)],
                                 "plant_id string, timestamp timestamp_ntz, ghi_wm2 double")
    probes = spark.createDataFrame([("P1", ts(0)), ("P1", ts(60)), ("P1", ts(90)), ("P2", ts(0))],
                                   "plant_id string, timestamp timestamp_ntz")
    out = {(r["plant_id"], r["timestamp"]): r for r in R.asof_backward(probes, hist, ["ghi_wm2"]).collect()}
    assert out[("P1", ts(0))]["ghi_wm2"] == 2.0 and out[("P1", ts(0))]["is_fallback"]
    assert out[("P1", ts(60))]["ghi_wm2"] == 1.0 and not out[("P1", ts(60))]["is_fallback"]
    assert out[("P1", ts(90))]["weather_time"] == ts(60)
    assert out[("P2", ts(0))]["weather_time"] is None


def test_interpolation_linear_in_time_with_off_grid_anchor(spark):
    hist = spark.createDataFrame([("P1", ts(0), 0.0), ("P1", ts(50), 10.0), ("P1", ts(60), None)],
                                 "plant_id string, timestamp timestamp_ntz, ghi_wm2 double")
    out = R.interpolate_15min(hist, ["ghi_wm2"])
    assert ordered(out, "ghi_wm2") == pytest.approx([0.0, 3.0, 6.0, 9.0, 10.0])


def test_running_sum_and_nearest_cross_chunks(spark):
    df = series_rows(spark, [1.0, None, None, None, None, 2.0, None, 3.0], col="v")
    idx = S.index_series(df, chunk_rows=2)
    near = S.nearest_non_null(idx, ["v"])
    prev = [r["_prev_v"]["v"] if r["_prev_v"] else None for r in near.orderBy("timestamp").collect()]
    nxt = [r["_next_v"]["v"] if r["_next_v"] else None for r in near.orderBy("timestamp").collect()]
    assert prev == [1, 1, 1, 1, 1, 2, 2, 3]
    assert nxt == [1, 2, 2, 2, 2, 2, 3, 3]
    cum = S.running_sum(idx, ["v"])
    assert ordered(cum, "_cum_v") == [1, 1, 1, 1, 1, 3, 3, 6]


def test_rolling_ghi_same_with_small_buckets(spark, medium):
    base = IRR.load_archive(spark, medium)
    day = IRR.rolling_ghi(base).toPandas()
    small = IRR.rolling_ghi(base, bucket_seconds=3 * 3600).toPandas()
    assert_same_rows(small, day)


def test_results_do_not_depend_on_the_session_time_zone(spark, small):
    from gridcast.plans import store, telemetry
    jobs = [lambda: store.zone_labels(spark, small), lambda: store.plant_daily_summary(spark, small),
            lambda: telemetry.day_ahead_schedule(spark, small)]
    base = [j().toPandas() for j in jobs]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = [j().toPandas() for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for a, b in zip(shifted, base):
        assert_same_rows(a, b)


def test_gaps_are_filled_across_stretches_of_time(spark):
    days = ["2024-01-01", "2024-05-01", "2024-09-01", "2024-09-02", "2025-02-01", "2025-07-01"]
    values = [None, 2.0, None, None, 8.0, None]
    rows = [("p", dt.datetime.fromisoformat(d), v) for d, v in zip(days, values)]
    df = spark.createDataFrame(rows, "plant_id string, timestamp timestamp_ntz, v double")
    found = {r.timestamp: r for r in S.index_gaps(df, ["v"]).collect()}
    got = [found[t] for _, t, _ in rows]
    assert [r._idx for r in got] == list(range(6))
    assert [r._prev_v and tuple(r._prev_v) for r in got if r.v is None] == [None, (1, 2.0), (1, 2.0), (4, 8.0)]
    assert [r._next_v and tuple(r._next_v) for r in got if r.v is None] == [(1, 2.0), (4, 8.0), (4, 8.0), None]


def test_merged_rows_are_not_shuffled_again_to_be_put_in_order(spark, small):
    rows = TEL.merged(spark, small)
    ordered = rows.withColumn("n", F.row_number().over(Window.partitionBy("plant_id", S.STRETCH).orderBy("timestamp")))
    before, after = (df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") for df in (rows, ordered))
    assert after == before
