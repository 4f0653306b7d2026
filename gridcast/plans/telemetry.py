"""Telemetry jobs: ingest, merge, quality flags, imputation, features and the fallback schedule.

Each public function takes ``(spark, root)`` where ``root`` is the folder of
input tables, plus job parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import temporal as TF
from gridcast.functions import wind as WF
from gridcast.operators import features as FE
from gridcast.operators import quality as Q
from gridcast.operators import resample as R
from gridcast.operators import schedule as SC
from gridcast.operators import series as S
from gridcast.session import cut_lineage
from gridcast.sources import registry as REG
from gridcast.sources import telemetry as T
from gridcast.sources.tables import ARRIVAL, latest_per_key, read_with_arrival, table_path

DEFAULT_SCHEDULE_DATE = "2025-09-30"


# ----------------------------------------------------------------------------- shared stages

def merged(spark: SparkSession, root: str) -> DataFrame:
    """SCADA and forecasts by plant and time, with the stretch of time that later ordered steps go by."""
    return R.scada_nwp_merge(T.arriving_scada(spark, root), T.arriving_nwp(spark, root), REG.load_registry(spark, root), keep_stretch=True)


def audit(spark: SparkSession, root: str, keep_index: bool = False) -> DataFrame:
    return Q.clean_split(merged(spark, root), keep_index=keep_index)


def features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows; the lag stage reuses the series index built for imputation."""
    return S.drop_index(FE.feature_matrix(audit(spark, root, keep_index=True)))


# ----------------------------------------------------------------------------- ingest

def scada_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed SCADA, one row per plant and time, the latest arrival winning."""
    return T.load_scada(spark, root)


def nwp_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed forecasts, one row per plant and time; absent measures added as NULL."""
    return T.load_nwp(spark, root)


def registry_defaults(spark: SparkSession, root: str) -> DataFrame:
    return REG.load_plants(spark, root)


MASTER_SCADA = ["timestamp", "plant_id", "plant_type", "installed_capacity_mw", "generation_mw",
                "availability_flag", "latitude", "longitude", "hub_height_m"]
MASTER_WEATHER = ["timestamp", "plant_id", "temperature_c", "wind_speed_ms", "wind_speed_80m",
                  "wind_speed_120m", "wind_direction_deg", "humidity_pct"]


def parse_mixed_time(text: F.Column) -> F.Column:
    """Wall-clock IST from the export's mixed time texts; NULL when none fits.

    'YYYY-MM-DD HH:MM:SS' is IST; ISO text with an offset is converted to IST
    (+05:30 unchanged, Z adds 5 h 30 min); 'DD/MM/YYYY HH:MM' is day first.
    """
    t = F.trim(text)
    iso = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?$"
    dmy = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"

    def g(p: str, i: int) -> F.Column:
        return F.regexp_extract(t, p, i).cast("int")

    local = F.try_make_timestamp_ntz(g(iso, 1), g(iso, 2), g(iso, 3), g(iso, 4), g(iso, 5), g(iso, 6))
    zone = F.regexp_extract(t, iso, 7)
    sign = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
    off_min = F.when(zone == "Z", 0).when(zone != "", sign * (F.substring(zone, 2, 2).cast("int") * 60
                                                              + F.substring(zone, 5, 2).cast("int")))
    shift = F.when(zone == "", 0).otherwise(330 - off_min)
    iso_ts = F.when(t.rlike(iso), local + F.make_dt_interval(F.lit(0), F.lit(0), shift, F.lit(0)))
    dmy_ts = F.when(t.rlike(dmy), F.try_make_timestamp_ntz(g(dmy, 3), g(dmy, 2), g(dmy, 1), g(dmy, 4), g(dmy, 5),
                                                           F.lit(0)))
    return F.coalesce(iso_ts, dmy_ts)


def master_history_parsed(spark: SparkSession, root: str) -> DataFrame:
    raw = read_with_arrival(spark, table_path(root, "master_history"))
    return raw.withColumn("_ts", parse_mixed_time(F.col("timestamp")))


def master_history_split(spark: SparkSession, root: str) -> DataFrame:
    """The wind export as one keyed table holding SCADA and weather columns.

    :func:`master_history_tables` gives the two tables and the count of rows
    whose time did not parse.
    """
    raw = master_history_parsed(spark, root).where(F.col("_ts").isNotNull())
    rows = raw.select(
        F.col("_ts").alias("timestamp"), "plant_id", F.lit("wind").alias("plant_type"),
        F.col("capacity_mw").alias("installed_capacity_mw"), F.col("power_output_mw").alias("generation_mw"),
        F.lit(1).alias("availability_flag"), "latitude", "longitude", "hub_height_m", "temperature_c",
        F.col("wind_speed_80m").alias("wind_speed_ms"), "wind_speed_80m", "wind_speed_120m",
        "wind_direction_deg", "humidity_pct", ARRIVAL)
    cols = ["timestamp", "plant_id", "plant_type", "installed_capacity_mw", "generation_mw", "availability_flag",
            "latitude", "longitude", "hub_height_m", "temperature_c", "wind_speed_ms", "wind_speed_80m",
            "wind_speed_120m", "wind_direction_deg", "humidity_pct"]
    return latest_per_key(rows, ["plant_id", "timestamp"], ARRIVAL, cols).select(*cols)


def master_history_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(scada table, weather table, one-row count of unparseable times)."""
    both = master_history_split(spark, root)
    bad = master_history_parsed(spark, root).agg(F.count_if(F.col("_ts").isNull()).alias("unparsed_rows"))
    return both.select(*MASTER_SCADA), both.select(*MASTER_WEATHER), bad


def write_master_history(spark: SparkSession, root: str, out: str) -> None:
    from gridcast.sources.sinks import write_by_date
    scada, weather, _ = master_history_tables(spark, root)
    write_by_date(scada, f"{out}/scada")
    write_by_date(weather, f"{out}/weather")


# ----------------------------------------------------------------------------- resampling and merge

def sampling_step(spark: SparkSession, root: str) -> DataFrame:
    return R.sampling_step(T.load_nwp(spark, root))


def nwp_upsample(spark: SparkSession, root: str) -> DataFrame:
    return R.nwp_upsample(T.load_nwp(spark, root))


def scada_nwp_merge(spark: SparkSession, root: str) -> DataFrame:
    return merged(spark, root).select(*R.MERGED_COLUMNS)


def weather_asof_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Latest forecast at or before each telemetry row, else the plant's latest forecast."""
    scada, nwp = T.load_scada(spark, root), T.load_nwp(spark, root)
    return R.asof_backward(scada, nwp, ["ghi_wm2", "cloud_cover_pct", "temperature_c", "wind_speed_ms"])


# ----------------------------------------------------------------------------- quality

def outage_flags(spark: SparkSession, root: str) -> DataFrame:
    m = merged(spark, root)
    return m.select("plant_id", "timestamp", "availability_flag",
                    Q.outage_flag(F.col("availability_flag")).alias("is_outage"))


def anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    m = merged(spark, root)
    return m.select("plant_id", "timestamp", Q.anomaly_flag(m).alias("is_anomaly"))


def gap_impute(spark: SparkSession, root: str) -> DataFrame:
    return Q.gap_impute(merged(spark, root)).select("plant_id", "timestamp", *Q.IMPUTED_COLUMNS, "is_imputed")


def clean_split(spark: SparkSession, root: str) -> DataFrame:
    return audit(spark, root).select(
        "plant_id", "timestamp", "plant_type", "installed_capacity_mw", "generation_mw", "ghi_wm2",
        "cloud_cover_pct", "wind_speed_ms", "is_outage", "is_anomaly", "is_imputed", "in_training")


def write_clean_split(spark: SparkSession, root: str, out: str) -> None:
    """Write the audit set and the training set as date-partitioned tables."""
    from gridcast.sources.sinks import write_by_date
    a = audit(spark, root)
    write_by_date(a, f"{out}/audit")
    write_by_date(Q.training_rows(a), f"{out}/training")


def data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-plant profile of the merged and cleaned series."""
    m = merged(spark, root).withColumn("_ghi_raw_null", F.col("ghi_wm2").isNull())
    a = Q.gap_impute(Q.with_flags(m))
    f = FE.plf(FE.solar_night_mask(a))
    return f.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.avg(F.col("_ghi_raw_null").cast("double")).alias("weather_null_rate"),
        F.count_if("is_outage").alias("outage_rows"),
        F.count_if("is_anomaly").alias("anomaly_rows"),
        F.count_if("is_imputed").alias("imputed_rows"),
        F.avg("plf").alias("mean_plf"),
    )


# ----------------------------------------------------------------------------- features

def temporal_features(spark: SparkSession, root: str) -> DataFrame:
    s = T.load_scada(spark, root)
    return s.select("plant_id", "timestamp", *[v.alias(k) for k, v in TF.temporal_features(F.col("timestamp")).items()])


def solar_cos_zenith(spark: SparkSession, root: str, utc_offset_hours: float = 5.5) -> DataFrame:
    a = FE.solar_night_mask(audit(spark, root), utc_offset_hours)
    return a.select("plant_id", "timestamp", "cos_zenith", "is_daytime", "ghi_wm2")


def _plf_rows(spark: SparkSession, root: str, keep_index: bool = False) -> DataFrame:
    return FE.plf(FE.solar_night_mask(audit(spark, root, keep_index)))


def load_factors(spark: SparkSession, root: str, lags: list[int] | None = None) -> DataFrame:
    """The feature rows with calendar columns and only the given lags, for jobs that need no others."""
    rows = _plf_rows(spark, root, keep_index=bool(lags))
    if lags:
        rows = S.drop_index(FE.lag_and_rolling(rows, lags=lags, hours=[], indexed=True))
    return rows.withColumns(TF.temporal_features(F.col("timestamp")))


def plf_target(spark: SparkSession, root: str) -> DataFrame:
    return _plf_rows(spark, root).select("plant_id", "timestamp", "plf")


def wind_vectors(spark: SparkSession, root: str) -> DataFrame:
    a = audit(spark, root)
    return a.select("plant_id", "timestamp", *[v.alias(k) for k, v in
                                               WF.wind_vectors(F.col("wind_speed_ms"),
                                                               F.col("wind_direction_deg")).items()])


def hub_height_wind(spark: SparkSession, root: str) -> DataFrame:
    a = audit(spark, root)
    return a.select("plant_id", "timestamp",
                    WF.hub_height_wind(F.col("wind_speed_ms"), F.col("hub_height_m")).alias("hub_wind_ms"))


def plf_lags(spark: SparkSession, root: str) -> DataFrame:
    out = FE.lag_and_rolling(_plf_rows(spark, root, keep_index=True), hours=[], indexed=True)
    return out.select("plant_id", "timestamp", "plf_lag_1", "plf_lag_4", "plf_lag_96")


def plf_rolling(spark: SparkSession, root: str) -> DataFrame:
    out = FE.lag_and_rolling(_plf_rows(spark, root, keep_index=True), lags=[], indexed=True)
    return out.select("plant_id", "timestamp", *[f"plf_{s}_{h}h" for h in FE.ROLLING_HOURS
                                                 for s in ("mean", "std")])


def feature_matrix_build(spark: SparkSession, root: str) -> DataFrame:
    return features(spark, root).select(*FE.FEATURE_MATRIX_COLUMNS)


def write_feature_matrix(spark: SparkSession, root: str, out: str) -> None:
    from gridcast.sources.sinks import write_by_date
    write_by_date(feature_matrix_build(spark, root), out)


# ----------------------------------------------------------------------------- fallback forecast and schedule

def fallback_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per-row persistence fallback (P10/P50/P90) for registry plants."""
    feats = features(spark, root)
    reg = REG.load_registry(spark, root).select("plant_id", "cluster", (F.col("capacity_kw") / 1000.0).alias("_cap"))
    rows = feats.join(reg, "plant_id")
    return SC.persistence_fallback(rows, F.col("_cap"))


def day_ahead_schedule(spark: SparkSession, root: str, date: str = DEFAULT_SCHEDULE_DATE) -> DataFrame:
    """Each registry plant's 96-block schedule for ``date`` from the persistence fallback."""
    return SC.block_schedule(fallback_forecast(spark, root), date).select(*SC.SCHEDULE_COLUMNS)


def cluster_forecast(spark: SparkSession, root: str, date: str = DEFAULT_SCHEDULE_DATE,
                     use_mapping: bool = True) -> DataFrame:
    """Cluster totals per time of the day's fallback forecasts, with plant counts."""
    day = dt.date.fromisoformat(date)
    fc = fallback_forecast(spark, root).where(F.to_date("timestamp") == F.lit(day))
    cluster = F.coalesce("cluster", F.lit("UNGROUPED")) if use_mapping else F.lit("ALL")
    out = fc.withColumn("cluster", cluster).groupBy("timestamp", "cluster").agg(
        F.sum("p10_mw").alias("p10_mw"), F.sum("p50_mw").alias("p50_mw"), F.sum("p90_mw").alias("p90_mw"),
        F.count(F.lit(1)).alias("plant_count"))
    return out.select("timestamp", "cluster", "p10_mw", "p50_mw", "p90_mw",
                      (F.col("p90_mw") - F.col("p10_mw")).alias("band_mw"), "plant_count")


# ----------------------------------------------------------------------------- plant performance

EFFICIENCY_DAYS = 7
RATIO_DAYS = 30
EFFICIENCY_MIN_VALUES = 4
RATIO_MIN_VALUES = 10
PERFORMANCE_SHIFT_ROWS = 48


def trailing_means(indexed: DataFrame, columns: list[str], days: dict[str, int]) -> DataFrame:
    """Mean and count of each column over the time frame (t − days, t] per plant, as ``<tag>_mean_<column>`` and ``<tag>_n_<column>``.

    Series are cut into buckets as long as the longest frame, each with the rows of the bucket before.  A frame's sum
    is the difference of two running sums, so the work per row does not grow with the frame.
    """
    longest = max(days.values()) * 86400
    rows = S.time_buckets(indexed, "timestamp", longest, longest).withColumn("_at", F.unix_micros(F.col("timestamp").cast("timestamp")))
    w = Window.partitionBy("plant_id", "_tb").orderBy("_at")
    exprs = {}
    for tag, length in days.items():
        for c in columns:
            value = F.coalesce(F.col(c), F.lit(0.0))
            so_far, before = (w.rangeBetween(Window.unboundedPreceding, end) for end in (0, -length * 86400 * 1_000_000))
            n = F.count(c).over(so_far) - F.count(c).over(before)
            exprs[f"{tag}_n_{c}"] = n
            exprs[f"{tag}_mean_{c}"] = F.when(n > 0, (F.sum(value).over(so_far) - F.coalesce(F.sum(value).over(before), F.lit(0.0))) / n)
    return S.own_rows(S.spread(rows, 2 * indexed.count(), "plant_id", "_tb").withColumns(exprs)).drop("_tb", "_at")


def rolling_performance(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7-day efficiency and 30-day performance ratio of each solar plant."""
    a = audit(spark, root).where(F.col("plant_type") == "solar").select("plant_id", "timestamp", "generation_mw",
                                                                         "ghi_wm2")
    idx = S.index_series(a)
    w = S.series_window()
    shifted = S.lagged(idx, {"x": F.lag("generation_mw", PERFORMANCE_SHIFT_ROWS).over(w),
                             "g": F.lag("ghi_wm2", PERFORMANCE_SHIFT_ROWS).over(w)},
                       max_lag=PERFORMANCE_SHIFT_ROWS)
    both = trailing_means(shifted, ["x", "g"], {"d7": EFFICIENCY_DAYS, "d30": RATIO_DAYS})
    dc = REG.load_plants(spark, root).select("plant_id", "dc_mw")
    both = both.join(dc, "plant_id", "left")

    def ratio(tag: str, min_n: int) -> F.Column:
        ok = (F.col(f"{tag}_n_x") >= min_n) & (F.col(f"{tag}_n_g") >= min_n)
        return F.when(ok & (F.col(f"{tag}_mean_g") != 0), F.col(f"{tag}_mean_x") / F.col(f"{tag}_mean_g"))

    eff = ratio("d7", EFFICIENCY_MIN_VALUES)
    pr = F.when(F.col("dc_mw") > 0, ratio("d30", RATIO_MIN_VALUES) / (F.col("dc_mw") / 1000.0))
    pr = F.when(pr.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(pr, F.lit(0.0)), F.lit(2.0)))
    # Values and the ends of their chunks both read these rows; they are written once.
    staged = cut_lineage(both.select("plant_id", "timestamp", S.IDX, S.CHUNK, eff.alias("_eff"), pr.alias("_pr")))
    near = S.nearest_non_null(staged, ["_eff", "_pr"])
    return near.select("plant_id", "timestamp",
                       F.coalesce(F.col("_prev__eff.v"), F.lit(0.0)).alias("efficiency"),
                       F.coalesce(F.col("_prev__pr.v"), F.lit(0.0)).alias("performance_ratio"))


def performance_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily measured versus expected energy of each wind plant on the 15-minute grid."""
    from gridcast.plans.weather import wind_power_columns
    m = merged(spark, root)
    plants = REG.load_plants(spark, root).where(F.col("type") == "wind").select(
        "plant_id", "capacity_mw", F.col("hub_height_m").alias("_hub"))
    grid = (F.minute("timestamp") % 15 == 0) & (F.second("timestamp") == 0)
    rows = wind_power_columns(m.where(grid).join(plants, "plant_id"))
    ok = F.col("generation_mw").isNotNull() & (F.col("availability_flag") == 1) & F.col("power_mw").isNotNull()
    agg = rows.where(ok).groupBy("plant_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum(F.col("generation_mw") * 0.25).alias("actual_mwh"),
        F.sum(F.col("power_mw") * 0.25).alias("expected_mwh"))
    return agg.withColumn("ratio", F.when(F.col("expected_mwh") != 0, F.col("actual_mwh") / F.col("expected_mwh")))


def solar_performance_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily measured versus irradiance-baseline energy of each solar plant on the 15-minute grid.

    Expected output is the irradiance-only baseline clip(GHI/1000, 0, 1) × capacity on the merged
    forecast of the same row; rows count when output, availability = 1 and expected are all known.
    """
    from gridcast.functions.solar import ghi_baseline_power
    m = merged(spark, root)
    plants = REG.load_plants(spark, root).where(F.col("type") == "solar").select("plant_id", "capacity_mw")
    grid = (F.minute("timestamp") % 15 == 0) & (F.second("timestamp") == 0)
    rows = m.where(grid).join(plants, "plant_id").withColumn(
        "expected_mw", ghi_baseline_power(F.col("ghi_wm2"), F.col("capacity_mw")))
    ok = F.col("generation_mw").isNotNull() & (F.col("availability_flag") == 1) & F.col("expected_mw").isNotNull()
    agg = rows.where(ok).groupBy("plant_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum(F.col("generation_mw") * 0.25).alias("actual_mwh"),
        F.sum(F.col("expected_mw") * 0.25).alias("expected_mwh"))
    return agg.withColumn("ratio", F.when(F.col("expected_mwh") != 0, F.col("actual_mwh") / F.col("expected_mwh")))


def nwp_bias_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bias and spread of the forecast driver of each plant against what its output implies.

    Solar: forecast GHI against the GHI implied by the irradiance-only baseline (load factor × 1000 W/m²),
    daytime rows only.  Wind: forecast hub-height wind against the speed implied by the cubic power curve
    (3 + 9·plf^(1/3) m/s).  Only measured, non-imputed training rows with 0 < plf < 1 count, where both
    curves can be inverted.
    """
    from gridcast.functions.wind import CUT_IN_MS, RATED_MS
    f = FE.wind_features(_plf_rows(spark, root))
    usable = (F.col("in_training") & ~F.col("is_imputed") & (F.col("plf") > 0) & (F.col("plf") < 1))
    solar = (F.col("plant_type") == "solar") & F.col("is_daytime")
    wind = F.col("plant_type") == "wind"
    implied = (F.when(solar, F.col("plf") * 1000.0)
               .when(wind, CUT_IN_MS + (RATED_MS - CUT_IN_MS) * F.pow(F.col("plf"), 1.0 / 3.0)))
    forecast = F.when(solar, F.col("ghi_wm2")).when(wind, F.col("hub_wind_ms"))
    rows = f.where(usable).select("plant_id", "plant_type", F.month("timestamp").alias("month"),
                                  (forecast - implied).alias("_err"))
    rows = rows.where(F.col("_err").isNotNull())
    agg = rows.groupBy("plant_id", "plant_type", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_err").alias("bias"), F.stddev_samp("_err").alias("spread"),
        F.avg(F.abs("_err")).alias("mean_abs_error"))
    unit = F.when(F.col("plant_type") == "solar", F.lit("W/m2")).otherwise(F.lit("m/s"))
    return agg.withColumn("unit", unit)
