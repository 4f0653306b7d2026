"""Jobs over the operational forecast store (``generation_data``): maintenance, fleet audit and scores.

The store holds actual and predicted kW per plant and 15-minute time, with
zone labels (``zone1`` settled history, ``zone2`` today up to now, ``zone3``
the next 24 h).  Refreshes leave overlapping rows; :func:`forecast_window_replace`
enforces one row per plant and time and every other job reads through it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.temporal import wall_clock
from gridcast.functions.text import round_half_away
from gridcast.operators import series as S
from gridcast.sources.registry import load_registry
from gridcast.sources.tables import latest_per_key, read_table

DEFAULT_AS_OF = "2025-09-30 12:00:00"
STORE_COLUMNS = ["id", "plant_id", "timestamp", "actual_kw", "predicted_kw", "zone_label", "reasons",
                 "weather_data"]
SLOT_HOURS = 0.25


def ts_lit(value: str | dt.datetime) -> Column:
    v = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return wall_clock(v)


def _midnight(value: str | dt.datetime) -> dt.datetime:
    v = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.datetime.combine(v.date(), dt.time())


def _as_dt(value: str | dt.datetime) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


# ----------------------------------------------------------------------------- maintenance

def enforce_key(store: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (plant_id, timestamp): the greatest id (the latest write) wins.

    ``columns`` limits the carried value columns, so the scan reads only what
    a job uses (the winning row is packed into one aggregate value).
    """
    keep = STORE_COLUMNS if columns is None else ["id", "plant_id", "timestamp"] + \
        [c for c in columns if c not in ("id", "plant_id", "timestamp")]
    return latest_per_key(store.select(*keep), ["plant_id", "timestamp"], "id", keep).select(*keep)


def current_store(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return enforce_key(read_table(spark, root, "generation_data"), columns)


def forecast_window_replace(spark: SparkSession, root: str) -> DataFrame:
    """The store after later writes replace earlier rows for the same plant and time."""
    return current_store(spark, root, [c for c in STORE_COLUMNS if c != "weather_data"])


def replace_rows(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Apply a refresh: rows of ``fresh`` replace stored rows with the same key.

    ``fresh`` rows must carry ids above the stored ones (write order).  The
    result depends only on the set of rows, so re-applying a refresh is a no-op.
    """
    return enforce_key(store.select(*STORE_COLUMNS).unionByName(fresh.select(*STORE_COLUMNS)))


def write_store_dates(store: DataFrame, fresh: DataFrame, path: str) -> None:
    """Rewrite only the dates the refresh touches (dynamic partition overwrite)."""
    from gridcast.sources.sinks import write_by_date
    dates = fresh.select(F.to_date("timestamp").alias("date")).distinct()
    touched = store.withColumn("date", F.to_date("timestamp")).join(dates, "date", "left_semi")
    write_by_date(replace_rows(touched.drop("date"), fresh), path)


def relabel_settled(store: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """zone2/zone3 rows before midnight of ``as_of``'s date become zone1."""
    cut = ts_lit(_midnight(as_of))
    return store.withColumn("zone_label", F.when(F.col("zone_label").isin("zone2", "zone3")
                                                 & (F.col("timestamp") < cut), "zone1")
                            .otherwise(F.col("zone_label")))


def midnight_relabel(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    raw = read_table(spark, root, "generation_data")
    return relabel_settled(raw, as_of).select("id", "plant_id", "timestamp", "zone_label")


def zone_labels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows within ± 24 h of ``as_of`` labelled zone2 (past) or zone3 (future); future actuals hidden."""
    now = _as_dt(as_of)
    s = current_store(spark, root, ["actual_kw", "predicted_kw"]).where(
        F.col("timestamp").between(ts_lit(now - dt.timedelta(hours=24)),
                                                                    ts_lit(now + dt.timedelta(hours=24))))
    return s.select("plant_id", "timestamp",
                    F.when(F.col("timestamp") < ts_lit(now), "zone2").otherwise("zone3").alias("zone_label"),
                    F.when(F.col("timestamp") <= ts_lit(now), F.col("actual_kw")).alias("actual_kw"),
                    "predicted_kw")


def plants_to_backfill(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Registry plants with at most ``threshold`` settled (zone1) rows, raw rows counted."""
    raw = read_table(spark, root, "generation_data")
    counts = raw.where(F.col("zone_label") == "zone1").groupBy("plant_id").agg(F.count(F.lit(1)).alias("n"))
    reg = load_registry(spark, root).select("plant_id")
    out = reg.join(counts, "plant_id", "left").select("plant_id", F.coalesce("n", F.lit(0)).alias("zone1_rows"))
    return out.where(F.col("zone1_rows") <= threshold)


# ----------------------------------------------------------------------------- one plant

def plant_generation_range(spark: SparkSession, root: str, plant_id: str = "PV-PARK-01",
                           start: str | None = None, end: str | None = None) -> DataFrame:
    """One plant's stored rows between optional inclusive bounds, oldest first."""
    s = current_store(spark, root, ["actual_kw", "predicted_kw", "zone_label"]).where(F.col("plant_id") == plant_id)
    if start is not None:
        s = s.where(F.col("timestamp") >= ts_lit(start))
    if end is not None:
        s = s.where(F.col("timestamp") <= ts_lit(end))
    return s.select("timestamp", "actual_kw", "predicted_kw", "zone_label").orderBy("timestamp")


def today_rows(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Store rows from midnight of ``as_of`` up to ``as_of`` with a measured actual."""
    now = _as_dt(as_of)
    return current_store(spark, root, ["actual_kw", "predicted_kw"]).where(
        F.col("timestamp").between(ts_lit(_midnight(now)), ts_lit(now)) & F.col("actual_kw").isNotNull())


def plant_daily_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Today's energy (kWh), accuracy (%) and peak per plant."""
    rows = today_rows(spark, root, as_of).withColumn("_p", F.coalesce("predicted_kw", F.lit(0.0)))
    a, p = F.col("actual_kw"), F.col("_p")
    top = F.greatest(a, p)
    agg = rows.groupBy("plant_id").agg(
        F.sum(a * SLOT_HOURS).alias("energy_kwh"),
        F.avg(F.when(top > 0, F.abs(a - p) / top)).alias("_err"),
        F.max(a).alias("peak_kw"),
        F.min_by("timestamp", F.struct(-a, F.col("timestamp"))).alias("peak_time"),
    )
    plants = load_registry(spark, root).select("plant_id").unionByName(
        read_table(spark, root, "generation_data").select("plant_id")).distinct()
    out = plants.join(agg, "plant_id", "left")
    acc = F.when(F.col("_err").isNull(), 100.0).otherwise(F.greatest(F.lit(0.0), 100.0 * (1.0 - F.col("_err"))))
    return out.select("plant_id", F.coalesce("energy_kwh", F.lit(0.0)).alias("energy_kwh"), acc.alias("accuracy"),
                      F.coalesce("peak_kw", F.lit(0.0)).alias("peak_kw"), "peak_time")


def type_daily_energy(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Today's measured MWh per registry plant type."""
    reg = load_registry(spark, root).select("plant_id", F.lower(F.trim("type")).alias("plant_type"))
    rows = today_rows(spark, root, as_of).join(reg, "plant_id")
    sums = rows.groupBy("plant_type").agg(F.sum(F.col("actual_kw") * SLOT_HOURS / 1000.0).alias("_mwh"))
    types = reg.select("plant_type").distinct()
    return types.join(sums, "plant_type", "left").select(
        "plant_type", round_half_away(F.coalesce("_mwh", F.lit(0.0)), 2).alias("energy_mwh"))


def plant_day_stats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Peak, mean and energy of today's measured output within ± 12 h of ``as_of``."""
    now = _as_dt(as_of)
    rows = current_store(spark, root, ["actual_kw"]).where(
        (F.to_date("timestamp") == F.lit(now.date()))
        & F.col("timestamp").between(ts_lit(now - dt.timedelta(hours=12)), ts_lit(now + dt.timedelta(hours=12)))
        & F.col("actual_kw").isNotNull())
    return rows.groupBy("plant_id").agg(
        (F.max("actual_kw") / 1000.0).alias("peak_mw"),
        (F.avg("actual_kw") / 1000.0).alias("mean_mw"),
        F.sum(F.col("actual_kw") * SLOT_HOURS / 1000.0).alias("energy_mwh"))


def live_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest measured reading of every registry plant (NULL time and zeros when none)."""
    s = current_store(spark, root, ["actual_kw", "predicted_kw"]).where(F.col("actual_kw").isNotNull())
    last = s.groupBy("plant_id").agg(F.max_by(F.struct("timestamp", "actual_kw", "predicted_kw"),
                                              "timestamp").alias("_r"))
    reg = load_registry(spark, root).select("plant_id")
    out = reg.join(last, "plant_id", "left")
    return out.select("plant_id", F.col("_r.timestamp").alias("timestamp"),
                      F.coalesce(F.col("_r.actual_kw"), F.lit(0.0)).alias("actual_kw"),
                      F.coalesce(F.col("_r.predicted_kw"), F.lit(0.0)).alias("predicted_kw"))


# ----------------------------------------------------------------------------- fleet audit

def fleet_range(as_of: str, start: str | None, end: str | None, include_future: bool) -> tuple[dt.datetime, dt.datetime]:
    now = _as_dt(as_of)
    lo = _as_dt(start) if start else _midnight(now)
    hi = _as_dt(end) if end else lo + dt.timedelta(days=2)
    if not include_future:
        hi = min(hi, now)
    return lo, hi


def fleet_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, start: str | None = None,
               end: str | None = None, include_future: bool = False,
               columns: list[str] | None = None) -> DataFrame:
    lo, hi = fleet_range(as_of, start, end, include_future)
    return current_store(spark, root, columns).where(F.col("timestamp").between(ts_lit(lo), ts_lit(hi)))


def fleet_generation_pivot(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, start: str | None = None,
                           end: str | None = None, include_future: bool = False) -> DataFrame:
    """Fleet actual and predicted kW per time, split by type; unknown plants count as solar."""
    rows = fleet_rows(spark, root, as_of, start, end, include_future, ["actual_kw", "predicted_kw"])
    reg = load_registry(spark, root).select("plant_id", F.lower(F.trim("type")).alias("_type"))
    typed = rows.join(reg, "plant_id", "left").withColumn(
        "_type", F.when(F.col("_type") == "wind", "wind").otherwise("solar"))
    a, p = F.coalesce("actual_kw", F.lit(0.0)), F.coalesce("predicted_kw", F.lit(0.0))
    agg = typed.groupBy("timestamp").agg(
        F.sum(F.when(F.col("_type") == "solar", a).otherwise(0.0)).alias("solar_actual_kw"),
        F.sum(F.when(F.col("_type") == "solar", p).otherwise(0.0)).alias("solar_predicted_kw"),
        F.sum(F.when(F.col("_type") == "wind", a).otherwise(0.0)).alias("wind_actual_kw"),
        F.sum(F.when(F.col("_type") == "wind", p).otherwise(0.0)).alias("wind_predicted_kw"),
    )
    return agg.withColumns({
        "total_actual_mw": (F.col("solar_actual_kw") + F.col("wind_actual_kw")) / 1000.0,
        "total_predicted_mw": (F.col("solar_predicted_kw") + F.col("wind_predicted_kw")) / 1000.0,
    })


DEVIATION_MIN_KW = 10.0
DEVIATION_SHARE = 0.10


def block_diagnostics(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, start: str | None = None,
                      end: str | None = None, include_future: bool = False) -> DataFrame:
    """Per time: deviating plants with causes, the combined reasons and a weather snapshot."""
    rows = fleet_rows(spark, root, as_of, start, end, include_future)
    a, p = F.col("actual_kw"), F.col("predicted_kw")
    deviates = (p > DEVIATION_MIN_KW) & a.isNotNull() & (F.abs(a - p) / p > DEVIATION_SHARE)
    item = F.struct(F.col("plant_id").alias("plant_id"),
                    round_half_away(100.0 * (a - p) / p, 1).alias("deviation_pct"),
                    F.coalesce("reasons", F.lit("Unexplained variance")).alias("cause"))
    agg = rows.groupBy("timestamp").agg(
        F.array_sort(F.collect_list(F.when(deviates, item))).alias("deviations"),
        F.array_sort(F.collect_set("reasons")).alias("_reasons"),
        F.max_by("weather_data", "plant_id").alias("weather"),
    )
    text = F.when(F.size("_reasons") > 0, F.array_join("_reasons", ". ")).otherwise("Normal operating conditions.")
    return agg.select("timestamp", "deviations", text.alias("reasons_text"), "weather")


def fleet_block_status(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, start: str | None = None,
                       end: str | None = None, include_future: bool = False) -> DataFrame:
    """Per block: on track, variance or anomaly, with the dominant condition and a cause."""
    piv = fleet_generation_pivot(spark, root, as_of, start, end, include_future)
    diag = block_diagnostics(spark, root, as_of, start, end, include_future)
    j = piv.join(diag, "timestamp", "left")
    a, p = F.col("total_actual_mw"), F.col("total_predicted_mw")
    e = F.when(p != 0, F.abs(a - p) / p)
    status = (F.when(p == 0, "Nominal").when(e < 0.02, "On Track").when(e < 0.10, "Variance").otherwise("Anomaly"))
    cond = (F.when(F.col("weather.ghi") > 500, "sun").when(F.col("weather.wind_speed") > 10, "wind")
            .otherwise("cloud"))
    cause = F.coalesce(F.try_element_at("deviations", F.lit(1))["cause"], F.col("reasons_text"))
    return j.select("timestamp", F.coalesce(e, F.lit(0.0)).alias("rel_error"), status.alias("status"),
                    cond.alias("condition"), cause.alias("cause"))


def recent_blocks(spark: SparkSession, root: str, n: int = 24, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The newest ``n`` blocks of the latest day, newest first."""
    st = fleet_block_status(spark, root, as_of)
    last_day = st.agg(F.to_date(F.max("timestamp")).alias("_d"))
    return (st.join(last_day, F.to_date(st["timestamp"]) == last_day["_d"], "left_semi")
            .orderBy(F.col("timestamp").desc()).limit(n))


def audit_stats(spark: SparkSession, root: str, n: int = 24, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    r = recent_blocks(spark, root, n, as_of)
    agg = r.agg(F.avg("rel_error").alias("_e"), F.count(F.lit(1)).alias("blocks"),
                F.avg(F.when(F.col("status") != "Anomaly", 1.0).otherwise(0.0)).alias("_ok"))
    e = F.coalesce("_e", F.lit(0.0))
    return agg.select((100.0 - 10.0 * e).alias("stability"), (100.0 * e).alias("deviation"),
                      F.coalesce(100.0 * F.col("_ok"), F.lit(100.0)).alias("compliance"), "blocks")


def cumulative_energy(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Running fleet MWh of actual and forecast output, solar and wind.

    The input is one row per time block of a bounded range (two days by
    default), so a single ordered window over it is small.
    """
    piv = fleet_generation_pivot(spark, root, as_of)
    w = Window.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)

    def run(c: str) -> Column:
        return F.sum(F.col(c) * SLOT_HOURS / 1000.0).over(w)

    return piv.select("timestamp", run("solar_actual_kw").alias("solar_actual_mwh"),
                      run("solar_predicted_kw").alias("solar_forecast_mwh"),
                      run("wind_actual_kw").alias("wind_actual_mwh"),
                      run("wind_predicted_kw").alias("wind_forecast_mwh"))


def fleet_shortfall(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Performance against forecast at the latest block; anomaly when a type is below 90 %."""
    c = cumulative_energy(spark, root, as_of).orderBy(F.col("timestamp").desc()).limit(1)

    def perf(a: str, f: str) -> Column:
        den = F.when(F.col(f) == 0, F.lit(1.0)).otherwise(F.col(f))
        return 100.0 * F.col(a) / den

    return c.select("timestamp", perf("solar_actual_mwh", "solar_forecast_mwh").alias("solar_performance_pct"),
                    perf("wind_actual_mwh", "wind_forecast_mwh").alias("wind_performance_pct"),
                    ((F.col("solar_actual_mwh") < 0.9 * F.col("solar_forecast_mwh"))
                     | (F.col("wind_actual_mwh") < 0.9 * F.col("wind_forecast_mwh"))).alias("is_anomaly"))


# ----------------------------------------------------------------------------- scores

def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    return current_store(spark, root, ["actual_kw", "predicted_kw"]).where(
        F.col("actual_kw").isNotNull() & F.col("predicted_kw").isNotNull())


def error_metrics(df: DataFrame, keys: list[str], y: str, yhat: str) -> DataFrame:
    """n, RMSE, MAE, MAPE (over y > 0.001) and R² (1 − SSE/SST) per group, in one aggregate."""
    r = F.col(y) - F.col(yhat)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(r * r).alias("_mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.avg(F.when(F.col(y) > 0.001, F.abs(r) / F.col(y))).alias("_mape"),
        F.sum(r * r).alias("_sse"),
        F.var_pop(y).alias("_var"),
    )
    return agg.select(*keys, "n", F.sqrt("_mse").alias("rmse"), "mae", (100.0 * F.col("_mape")).alias("mape"),
                      F.when(F.col("_var") > 0, 1.0 - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"))


def pinball(y: Column, yhat: Column, q: float | Column) -> Column:
    r = y - yhat
    qq = q if isinstance(q, Column) else F.lit(q)
    return F.when(r >= 0, qq * r).otherwise((qq - 1.0) * r)


def prediction_metrics(spark: SparkSession, root: str) -> DataFrame:
    return error_metrics(scored_rows(spark, root), ["plant_id"], "actual_kw", "predicted_kw")


def pinball_loss(spark: SparkSession, root: str, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    rows = scored_rows(spark, root).withColumn("quantile", F.explode(F.array(*[F.lit(q) for q in quantiles])))
    return rows.groupBy("plant_id", "quantile").agg(
        F.avg(pinball(F.col("actual_kw"), F.col("predicted_kw"), F.col("quantile"))).alias("pinball"),
        F.count(F.lit(1)).alias("n"))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    reg = load_registry(spark, root).select("plant_id", "capacity_kw")
    rows = scored_rows(spark, root).join(reg, "plant_id").withColumns({
        "_y": F.try_divide(F.col("actual_kw"), F.col("capacity_kw")),
        "_yh": F.try_divide(F.col("predicted_kw"), F.col("capacity_kw")),
    })
    agg = rows.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_y") > 0.05).alias("filtered_rows"),
        F.avg(F.when(F.col("_y") > 0.05, F.abs(F.col("_y") - F.col("_yh")) / F.col("_y"))).alias("_m"))
    mape = 100.0 * F.col("_m")
    return agg.select("plant_id", "total_rows", "filtered_rows", mape.alias("mape"),
                      F.when(mape.isNotNull(), F.greatest(F.lit(0.0), 100.0 - mape)).alias("accuracy"))


ROLLING_WINDOW_ROWS = 288
ROLLING_MIN_ROWS = 144


def rolling_residuals(spark: SparkSession, root: str, window: int = ROLLING_WINDOW_ROWS,
                      min_periods: int = ROLLING_MIN_ROWS, legacy_labels: bool = False) -> DataFrame:
    """Three-day rolling bias per plant against ± 0.1 × the plant's actual deviation.

    Actual above forecast is under-forecasting; ``legacy_labels`` swaps the
    two labels for consumers of the older naming.
    """
    rows = scored_rows(spark, root).withColumn("residual", F.col("actual_kw") - F.col("predicted_kw"))
    idx = S.index_series(rows.select("plant_id", "timestamp", "actual_kw", "residual"))
    frame = S.series_window().rowsBetween(-(window - 1), 0)
    out = S.lagged(idx, {"_m": F.avg("residual").over(frame), "_c": F.count("residual").over(frame)},
                   max_lag=window - 1)
    thr = rows.groupBy("plant_id").agg((0.1 * F.stddev_samp("actual_kw")).alias("_thr"))
    out = out.join(thr, "plant_id")
    mean = F.when(F.col("_c") >= min_periods, F.col("_m"))
    under, over = ("OVER_FORECASTING", "UNDER_FORECASTING") if legacy_labels else \
        ("UNDER_FORECASTING", "OVER_FORECASTING")
    status = (F.when(mean.isNull(), F.lit(None).cast("string"))
              .when(mean > F.col("_thr"), under).when(mean < -F.col("_thr"), over).otherwise("STABLE"))
    return out.select("plant_id", "timestamp", "residual", mean.alias("mean_residual"), status.alias("status"))
