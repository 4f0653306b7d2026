"""Solar-site jobs over the satellite irradiance archive: physics columns, loss diagnostics and features.

``irradiance_archive_load`` builds the site time series; every other job adds
columns to it.  Ordered per-site steps (lags, sunrise counters, runs) use the
balanced series index; values that build on the one before use
:mod:`gridcast.operators.recurrence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import solar as SF
from gridcast.functions import temporal as TF
from gridcast.operators import recurrence as RC
from gridcast.operators import series as S
from gridcast.sources.registry import DEFAULT_AZIMUTH_DEG, DEFAULT_TILT_DEG, load_plants, load_registry
from gridcast.sources.telemetry import load_scada
from gridcast.sources.tables import read_table

ARCHIVE_STEP_MINUTES = 30
TRUSTED_FILL_FLAGS = (0, 2)
MEASURES = ["ghi", "dni", "dhi", "temperature", "dew_point", "relative_humidity", "pressure", "wind_speed"]

# Satellite cloud-type code -> (total, low, mid, high) cloud fraction.
CLOUD_TYPES = {
    0: (0.0, 0.0, 0.0, 0.0),
    1: (0.10, 0.05, 0.03, 0.02),
    2: (1.0, 1.0, 0.0, 0.0),
    3: (1.0, 1.0, 0.0, 0.0),
    4: (1.0, 0.8, 0.2, 0.0),
    5: (1.0, 0.3, 0.4, 0.3),
    6: (1.0, 0.0, 0.0, 1.0),
    7: (0.4, 0.0, 0.0, 0.4),
    8: (1.0, 0.3, 0.3, 0.4),
    9: (1.0, 0.2, 0.3, 0.5),
    10: (0.5, 0.2, 0.15, 0.15),
    11: (0.0, 0.0, 0.0, 0.0),
    12: (0.0, 0.0, 0.0, 0.0),
    -15: (0.0, 0.0, 0.0, 0.0),
}
TRANSMITTANCE_DEPTH = 0.75
TRANSMITTANCE_EXPONENT = 3.4
SUNRISE_ZENITH = 88.0


# ----------------------------------------------------------------------------- load and physics stages

def load_archive(spark: SparkSession, root: str) -> DataFrame:
    """Trusted samples (fill flag 0 or 2) with IST time and site constants from the registry."""
    raw = read_table(spark, root, "irradiance_archive").where(F.col("fill_flag").isin(*TRUSTED_FILL_FLAGS))
    ts = F.make_timestamp_ntz("year", "month", "day", "hour", "minute", F.lit(0))
    reg = load_registry(spark, root).select(
        "plant_id", F.col("latitude"), F.col("longitude"),
        F.coalesce("tilt", F.lit(DEFAULT_TILT_DEG)).alias("tilt"),
        F.coalesce("azimuth", F.lit(DEFAULT_AZIMUTH_DEG)).alias("azimuth"))
    rows = raw.select("plant_id", ts.alias("timestamp"), "fill_flag", "cloud_type", *MEASURES)
    return rows.join(reg, "plant_id", "left")


def irradiance_archive_load(spark: SparkSession, root: str) -> DataFrame:
    return load_archive(spark, root)


def with_position(df: DataFrame) -> DataFrame:
    return SF.solar_position(df)


def with_clear_sky(df: DataFrame, altitude_m: float = SF.DEFAULT_ALTITUDE_M) -> DataFrame:
    staged = SF.clear_sky(SF.solar_atmosphere(with_position(df)), altitude_m=altitude_m)
    return staged.withColumn("clearness", SF.clearness(F.col("ghi"), F.col("clear_ghi")))


def with_poa(df: DataFrame) -> DataFrame:
    return SF.poa_isotropic(with_position(df) if "apparent_zenith" not in df.columns else df)


def cloud_columns(code: Column) -> dict[str, Column]:
    m = F.create_map(*[x for k, v in CLOUD_TYPES.items() for x in (F.lit(k), F.array(*[F.lit(f) for f in v]))])
    arr = m[code.cast("int")]
    tcc = arr[0]
    return {"tcc": tcc, "low_cloud": arr[1], "mid_cloud": arr[2], "high_cloud": arr[3],
            "transmittance": 1.0 - TRANSMITTANCE_DEPTH * F.pow(tcc, TRANSMITTANCE_EXPONENT)}


def with_cloud(df: DataFrame) -> DataFrame:
    return df.withColumns(cloud_columns(F.col("cloud_type")))


def regime(month: Column, rh: Column, tcc: Column, clearness: Column) -> Column:
    monsoon = month.isin(6, 7, 8, 9) & (rh > 75) & (tcc > 0.5)
    return (F.when(F.coalesce(monsoon, F.lit(False)), "Monsoon")
            .when(F.coalesce(tcc > 0.8, F.lit(False)), "Overcast")
            .when(F.coalesce((tcc < 0.1) & (clearness > 0.7), F.lit(False)), "Clear")
            .otherwise("PartlyCloudy"))


def with_sequence(df: DataFrame, step_minutes: int = ARCHIVE_STEP_MINUTES) -> DataFrame:
    """Ordered per-site columns in one indexed pass: previous-row values, sunrise counter."""
    idx = S.index_series(df)
    w = S.series_window()
    lagged = S.lagged(idx, {
        "_prev_zenith": F.lag("zenith", 1).over(w),
        "_prev_tcc": F.lag("tcc", 1).over(w) if "tcc" in df.columns else F.lit(None).cast("double"),
        "ghi_lag_1": F.lag("ghi", 1).over(w),
        "ghi_lag_2": F.lag("ghi", 2).over(w),
        "clearness_lag_1": F.lag("clearness", 1).over(w) if "clearness" in df.columns
        else F.lit(None).cast("double"),
        "_prev_wind": F.lag("wind_speed", 1).over(w),
    }, max_lag=2)
    prev_z = F.when(F.col(S.IDX) == 0, F.lit(90.0)).otherwise(F.col("_prev_zenith"))
    sunrise = F.coalesce((F.col("zenith") < SUNRISE_ZENITH) & (prev_z >= SUNRISE_ZENITH), F.lit(False))
    marked = lagged.withColumn("_sunrise_idx", F.when(sunrise, F.col(S.IDX)))
    near = S.nearest_non_null(marked, ["_sunrise_idx"])
    minutes = (F.col(S.IDX) - F.col("_prev__sunrise_idx.v")) * step_minutes
    out = near.withColumn("minutes_since_sunrise", minutes.cast("int"))
    return out.drop("_prev__sunrise_idx", "_next__sunrise_idx", "_sunrise_idx")


def physics(spark: SparkSession, root: str, altitude_m: float = SF.DEFAULT_ALTITUDE_M) -> DataFrame:
    """Archive rows with position, atmosphere, clear sky, clearness, POA and cloud columns."""
    return with_cloud(with_poa(with_clear_sky(load_archive(spark, root), altitude_m)))


def sequenced(spark: SparkSession, root: str) -> DataFrame:
    return with_sequence(physics(spark, root))


# ----------------------------------------------------------------------------- per-sample physics queries

def solar_position(spark: SparkSession, root: str) -> DataFrame:
    p = with_position(load_archive(spark, root))
    return p.select("plant_id", "timestamp", "zenith", "apparent_zenith", "cos_zenith",
                    F.col("sun_azimuth").alias("azimuth"), "elevation", "shading_flag")


def solar_atmosphere(spark: SparkSession, root: str) -> DataFrame:
    p = SF.solar_atmosphere(with_position(load_archive(spark, root)))
    return p.select("plant_id", "timestamp", "declination", "air_mass", "extra_irradiance")


def clear_sky(spark: SparkSession, root: str, altitude_m: float = SF.DEFAULT_ALTITUDE_M) -> DataFrame:
    p = with_clear_sky(load_archive(spark, root), altitude_m)
    return p.select("plant_id", "timestamp", "clear_ghi", "clear_dni")


def clearness_index(spark: SparkSession, root: str) -> DataFrame:
    return with_clear_sky(load_archive(spark, root)).select("plant_id", "timestamp", "clearness")


def poa_isotropic(spark: SparkSession, root: str) -> DataFrame:
    p = with_poa(load_archive(spark, root))
    return p.select("plant_id", "timestamp", "poa_beam", "poa_sky", "poa_ground", "poa_global")


def poa_perez(spark: SparkSession, root: str) -> DataFrame:
    """Perez (1990) plane-of-array irradiance next to the isotropic result."""
    p = SF.poa_perez(SF.solar_atmosphere(with_position(load_archive(spark, root))))
    p = SF.poa_isotropic(p)
    return p.select("plant_id", "timestamp", F.col("poa_beam_perez").alias("poa_beam"),
                    F.col("poa_sky_perez").alias("poa_sky"), F.col("poa_ground_perez").alias("poa_ground"),
                    F.col("poa_global_perez").alias("poa_global"),
                    F.col("poa_global").alias("poa_global_isotropic"))


def derived_weather(spark: SparkSession, root: str) -> DataFrame:
    p = SF.derived_weather(load_archive(spark, root))
    return p.select("plant_id", "timestamp", "dew_point_est", "heat_penalty", "aerosol_depth")


def expected_power_rows(spark: SparkSession, root: str) -> DataFrame:
    plants = load_plants(spark, root).select("plant_id", "dc_mw", "ac_mw")
    p = with_poa(load_archive(spark, root)).join(plants, "plant_id", "left")
    return SF.expected_solar_power(p)


def expected_solar_power(spark: SparkSession, root: str) -> DataFrame:
    return expected_power_rows(spark, root).select("plant_id", "timestamp", "cell_temp_c", "dc_mw_out", "ac_mw_out")


def cloud_type_decode(spark: SparkSession, root: str) -> DataFrame:
    p = with_cloud(load_archive(spark, root))
    return p.select("plant_id", "timestamp", "cloud_type", "tcc", "low_cloud", "mid_cloud", "high_cloud",
                    "transmittance")


def weather_regime(spark: SparkSession, root: str) -> DataFrame:
    p = with_cloud(with_clear_sky(load_archive(spark, root)))
    return p.select("plant_id", "timestamp", regime(F.month("timestamp"), F.col("relative_humidity"),
                                                    F.col("tcc"), F.col("clearness")).alias("regime"))


RAIN_LIKELIHOOD_MIN = 0.05
RAIN_LIKELIHOOD_MAX = 0.85
BRIGHT_DAY_GHI = 550.0


def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    p = with_cloud(with_clear_sky(load_archive(spark, root)))
    p = p.withColumn("_regime", regime(F.month("timestamp"), F.col("relative_humidity"), F.col("tcc"),
                                       F.col("clearness")))
    agg = p.groupBy("plant_id", F.to_date("timestamp").alias("date")).agg(
        F.avg("relative_humidity").alias("mean_rh"),
        F.avg("tcc").alias("mean_tcc"),
        F.avg(F.when(F.col("_regime") == "Monsoon", 1.0).otherwise(0.0)).alias("monsoon_share"),
        F.max("ghi").alias("_max_ghi"))
    likelihood = SF.not_null_clip(0.25 * F.col("mean_rh") / 100.0 + 0.35 * F.col("mean_tcc")
                                  + 0.40 * F.col("monsoon_share"), RAIN_LIKELIHOOD_MIN, RAIN_LIKELIHOOD_MAX)
    return agg.select("plant_id", "date", "mean_rh", "mean_tcc", "monsoon_share",
                      likelihood.alias("rain_likelihood"),
                      F.coalesce(F.col("_max_ghi") > BRIGHT_DAY_GHI, F.lit(False)).alias("bright_day"))


# ----------------------------------------------------------------------------- ordered per-site queries

def minutes_since_sunrise(spark: SparkSession, root: str, step_minutes: int = ARCHIVE_STEP_MINUTES) -> DataFrame:
    p = with_sequence(with_position(load_archive(spark, root)), step_minutes)
    return p.select("plant_id", "timestamp", "minutes_since_sunrise")


def irradiance_lags(spark: SparkSession, root: str) -> DataFrame:
    p = sequenced(spark, root)
    return p.select("plant_id", "timestamp", "ghi_lag_1", "ghi_lag_2", "clearness_lag_1",
                    F.coalesce(F.col("ghi") - F.col("ghi_lag_1"), F.lit(0.0)).alias("ghi_diff"),
                    F.coalesce(F.col("tcc") - F.col("_prev_tcc"), F.lit(0.0)).alias("tcc_diff"))


EDGE_TCC_DROP = -0.3
EDGE_TCC_MAX = 0.7
EDGE_ZENITH_MAX = 70.0
EDGE_POA_MIN = 100.0
EDGE_MINUTES_MIN = 90


def cloud_edge_events(spark: SparkSession, root: str) -> DataFrame:
    p = sequenced(spark, root)
    edge = ((F.col("tcc") - F.col("_prev_tcc") < EDGE_TCC_DROP) & (F.col("tcc") < EDGE_TCC_MAX)
            & (F.col("zenith") < EDGE_ZENITH_MAX) & (F.col("poa_global") > EDGE_POA_MIN)
            & (F.col("minutes_since_sunrise") >= EDGE_MINUTES_MIN))
    return p.select("plant_id", "timestamp", F.coalesce(edge, F.lit(False)).alias("is_edge"))


DARK_GHI = 5.0


def dark_steps(base: DataFrame, null_holds: bool = False) -> DataFrame:
    """``dark_steps`` per (plant_id, timestamp): length of the current run of GHI < 5, reset by light.

    The count is a running sum of dark rows minus its value at the latest
    light row, both over the balanced series, so runs of any length are exact.
    """
    idx = S.index_series(base.select("plant_id", "timestamp", "ghi"))
    light = F.col("ghi") >= DARK_GHI
    counted = F.when(F.col("ghi").isNull(), F.lit(0.0 if null_holds else 1.0)) \
        .when(light, F.lit(0.0)).otherwise(F.lit(1.0))
    run = S.running_sum(idx.withColumn("_dark", counted), ["_dark"])
    run = run.withColumn("_light_cum", F.when(F.coalesce(light, F.lit(False)), F.col("_cum__dark")))
    near = S.nearest_non_null(run, ["_light_cum"])
    steps = F.col("_cum__dark") - F.coalesce(F.col("_prev__light_cum.v"), F.lit(0.0))
    return near.select("plant_id", "timestamp", steps.cast("int").alias("dark_steps"))


def dark_run_length(spark: SparkSession, root: str, null_holds: bool = False) -> DataFrame:
    """Length of the current run of dark samples (GHI < 5), reset by light."""
    return dark_steps(load_archive(spark, root), null_holds)


def irradiance_smoothing(spark: SparkSession, root: str, span: int = 3) -> DataFrame:
    alpha = 2.0 / (span + 1.0)
    return RC.ewma(load_archive(spark, root), "ghi", "ghi_smooth", alpha)


CELL_HEATING = 0.03
SLOW_ALPHA = 0.06
FAST_ALPHA = 0.12
SLOW_MINUTES = 120
CELL_MIN_C = -20.0
CELL_MAX_C = 85.0


def cell_temperature_rows(spark: SparkSession, root: str) -> DataFrame:
    p = sequenced(spark, root)
    p = p.withColumns({
        "_x": F.col("temperature") + CELL_HEATING * F.col("poa_global"),
        "_a": F.when(F.col("minutes_since_sunrise") <= SLOW_MINUTES, SLOW_ALPHA).otherwise(FAST_ALPHA),
    })
    y = RC.ewma(p, "_x", "_y", "_a")
    return y.select("plant_id", "timestamp", SF.not_null_clip(F.col("_y"), CELL_MIN_C, CELL_MAX_C).alias("cell_temp"))


def cell_temperature_lag(spark: SparkSession, root: str) -> DataFrame:
    return cell_temperature_rows(spark, root)


def trip_state(df: DataFrame, on: float, off: float) -> DataFrame:
    """Hysteresis: tripped from ``cell_temp >= on`` until ``cell_temp <= off``; starts untripped."""
    idx = S.index_series(df)
    ev = F.when(F.col("cell_temp") >= on, F.lit(1)).when(F.col("cell_temp") <= off, F.lit(0))
    near = S.nearest_non_null(idx.withColumn("_ev", ev), ["_ev"])
    return near.select("plant_id", "timestamp", (F.coalesce(F.col("_prev__ev.v"), F.lit(0)) == 1).alias("tripped"))


def inverter_trip(spark: SparkSession, root: str, on: float = 68.0, off: float = 63.0) -> DataFrame:
    return trip_state(cell_temperature_rows(spark, root), on, off)


def wind_stow(spark: SparkSession, root: str, limit: float = 14.0) -> DataFrame:
    p = sequenced(spark, root)
    stowed = F.coalesce(F.col("wind_speed") > limit, F.lit(False)) | F.coalesce(F.col("_prev_wind") > limit,
                                                                                F.lit(False))
    return p.select("plant_id", "timestamp", stowed.alias("stowed"),
                    F.when(stowed, F.col("ghi")).otherwise(F.col("poa_global")).alias("poa_used"))


def ramp_limit(spark: SparkSession, root: str) -> DataFrame:
    plants = load_plants(spark, root).select("plant_id", "dc_mw", "ac_mw")
    p = sequenced(spark, root).join(plants, "plant_id", "left")
    p = SF.expected_solar_power(p)
    return RC.ramp_limit(p)


def rolling_ghi(base: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """GHI means over 45 min, 1 h, 3 h and the 1-hour sample deviation, frames (t − d, t].

    Range frames run inside time buckets that carry a 3-hour halo of the
    previous bucket, so each window partition is one site-day.
    """
    b = S.time_buckets(base.select("plant_id", "timestamp", "ghi"), "timestamp", bucket_seconds=bucket_seconds,
                       halo_seconds=3 * 3600)
    b = b.withColumn("_t", S.epoch_seconds(F.col("timestamp")).cast("long"))
    w = Window.partitionBy("plant_id", "_tb").orderBy("_t")

    def frame(seconds: int) -> Window:
        return w.rangeBetween(-(seconds - 1), 0)

    out = b.withColumns({
        "ghi_mean_45m": F.avg("ghi").over(frame(45 * 60)),
        "ghi_mean_1h": F.avg("ghi").over(frame(3600)),
        "ghi_mean_3h": F.avg("ghi").over(frame(3 * 3600)),
        "ghi_std_1h": F.stddev_samp("ghi").over(frame(3600)),
    })
    return S.own_rows(out).select("plant_id", "timestamp", "ghi_mean_45m", "ghi_mean_1h", "ghi_mean_3h",
                                  "ghi_std_1h")


def ghi_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Rolling GHI means over 45 min, 1 h, 3 h and the 1-hour deviation per site."""
    return rolling_ghi(load_archive(spark, root))


def daily_rain(spark: SparkSession, root: str) -> DataFrame:
    """One row per site and day from its first to last observation; rain = greatest reading, else 0."""
    r = read_table(spark, root, "rain_gauge")
    per_day = r.groupBy("plant_id", "obs_date").agg(F.max("rain_mm").alias("_rain"))
    span = r.groupBy("plant_id").agg(F.min("obs_date").alias("_a"), F.max("obs_date").alias("_b"))
    days = span.select("plant_id", F.explode(F.sequence("_a", "_b")).alias("date"))
    j = days.join(per_day.withColumnRenamed("obs_date", "date"), ["plant_id", "date"], "left")
    return j.select("plant_id", "date", F.coalesce("_rain", F.lit(0.0)).alias("rain_mm"))


def soiling_ledger(spark: SparkSession, root: str) -> DataFrame:
    return RC.soiling_ledger(daily_rain(spark, root))


# Inverter efficiency by load (share of AC capacity), linear between points.
INVERTER_CURVE = [(0.0, 0.82), (0.05, 0.95), (0.2, 0.98), (0.6, 0.985), (1.0, 0.97)]
HOT_LIMIT_C = 50.0
HOT_DERATE_PER_C = 0.012
HOT_DERATE_FLOOR = 0.88


def inverter_efficiency(load: Column) -> Column:
    x = SF.not_null_clip(load, 0.0, 1.0)
    expr = F.lit(INVERTER_CURVE[-1][1])
    for (x0, y0), (x1, y1) in reversed(list(zip(INVERTER_CURVE[:-1], INVERTER_CURVE[1:]))):
        expr = F.when(x <= x1, y0 + (y1 - y0) * (x - x0) / (x1 - x0)).otherwise(expr)
    return expr


def solar_loss_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Expected AC output with a column per loss: soiling, availability, ageing and system,
    inverter efficiency, heat derating of the AC limit and over-temperature trips."""
    plants = load_plants(spark, root).select("plant_id", "dc_mw", "ac_mw")
    p = physics(spark, root).join(plants, "plant_id", "left")
    p = SF.expected_solar_power(p)
    soil = soiling_ledger(spark, root).select("plant_id", "date", "soiling_seen")
    p = p.withColumn("date", F.to_date("timestamp")).join(soil, ["plant_id", "date"], "left")
    cells = cell_temperature_rows(spark, root)
    trips = trip_state(cells, 68.0, 63.0)
    p = p.join(cells, ["plant_id", "timestamp"], "left").join(trips, ["plant_id", "timestamp"], "left")
    half_hour = F.col("timestamp") - F.make_dt_interval(F.lit(0), F.lit(0), F.minute("timestamp") % 30, F.second("timestamp"))
    up = (load_scada(spark, root).select("plant_id", half_hour.alias("timestamp"), "availability_flag")
          .groupBy("plant_id", "timestamp").agg(F.avg("availability_flag").alias("measured_availability")))
    p = p.join(up, ["plant_id", "timestamp"], "left")
    ageing = SF.not_null_clip(1.0 - SF.AGEING_PER_YEAR * (F.year("timestamp") - SF.AGEING_BASE_YEAR), 0.8, 1.0)
    raw_dc = F.when(F.col("zenith") > SF.SUN_CUTOFF_ZENITH, 0.0).otherwise(
        F.col("dc_mw") * F.col("poa_global") / 1000.0 * (1.0 - SF.TEMP_COEFF * (F.col("cell_temp_c") - 25.0)))
    p = p.withColumns({
        "dc_raw_mw": raw_dc,
        "soiling_loss": F.coalesce("soiling_seen", F.lit(RC.SOILING_START)),
        "availability": F.coalesce("measured_availability", F.lit(1.0)),
        "ageing": ageing,
    })
    p = p.withColumn("dc_net_mw", F.col("dc_raw_mw") * (1.0 - F.col("soiling_loss")) * F.col("availability")
                     * F.col("ageing") * SF.SYSTEM_FACTOR)
    load = F.try_divide(F.col("dc_net_mw"), F.col("ac_mw"))
    p = p.withColumn("inverter_eff", inverter_efficiency(load))
    derate = F.greatest(F.lit(HOT_DERATE_FLOOR),
                        1.0 - HOT_DERATE_PER_C * F.greatest(F.lit(0.0), F.col("cell_temp") - HOT_LIMIT_C))
    p = p.withColumn("ac_limit_mw", F.col("ac_mw") * F.coalesce(derate, F.lit(1.0)))
    ac = SF.not_null_clip(F.col("dc_net_mw") * F.col("inverter_eff"), F.lit(0.0), F.col("ac_limit_mw"))
    p = p.withColumn("ac_mw_out", F.when(F.coalesce("tripped", F.lit(False)), 0.0).otherwise(ac))
    return p.select("plant_id", "timestamp", "dc_raw_mw", "soiling_loss", "availability", "ageing", "dc_net_mw",
                    "inverter_eff", "cell_temp", "ac_limit_mw", F.coalesce("tripped", F.lit(False)).alias("tripped"),
                    "ac_mw_out")


# ----------------------------------------------------------------------------- physics feature set

SOLAR_PHYSICS_FEATURES = [
    "ghi", "dni", "dhi", "temperature", "relative_humidity", "pressure", "wind_speed", "zenith", "apparent_zenith",
    "cos_zenith", "elevation", "sun_azimuth", "air_mass", "extra_irradiance", "clear_ghi", "clear_dni",
    "clearness", "poa_global", "poa_beam", "poa_sky", "tcc", "transmittance", "hour", "month", "day_of_year",
    "hour_sin", "hour_cos", "doy_sin", "doy_cos", "doy_sin2", "doy_cos2", "ghi_lag_1", "ghi_lag_2",
    "clearness_lag_1", "ghi_diff", "tcc_diff", "ghi_mean_45m", "ghi_mean_1h", "ghi_mean_3h", "ghi_std_1h",
    "dark_steps",
]
NIGHT_ZENITH = 89.0


def solar_physics_rows(spark: SparkSession, root: str) -> DataFrame:
    p = sequenced(spark, root)
    p = p.withColumns(TF.temporal_features(F.col("timestamp"))).withColumns(TF.solar_harmonics(F.col("timestamp")))
    p = p.withColumns({
        "ghi_diff": F.coalesce(F.col("ghi") - F.col("ghi_lag_1"), F.lit(0.0)),
        "tcc_diff": F.coalesce(F.col("tcc") - F.col("_prev_tcc"), F.lit(0.0)),
    })
    roll = ghi_rolling(spark, root)
    dark = dark_run_length(spark, root)
    p = p.join(roll, ["plant_id", "timestamp"], "left").join(dark, ["plant_id", "timestamp"], "left")
    night = (F.col("zenith") >= NIGHT_ZENITH) | (F.col("clear_ghi") <= 0)
    night = F.coalesce(night, F.lit(False))
    p = p.withColumns({c: F.when(night, F.lit(0.0)).otherwise(F.col(c)) for c in ("ghi", "dni", "dhi", "clearness")})
    p = p.withColumn("ghi_std_1h", F.coalesce("ghi_std_1h", F.lit(0.0)))
    return p


def solar_physics_features(spark: SparkSession, root: str) -> DataFrame:
    """Full solar physics feature set in model column order, night-masked."""
    return solar_physics_rows(spark, root).select("plant_id", "timestamp", *SOLAR_PHYSICS_FEATURES)


def training_set_export(spark: SparkSession, root: str) -> DataFrame:
    """Solar physics features with the measured target (SCADA output) for sites that have it."""
    feats = solar_physics_features(spark, root)
    target = load_scada(spark, root).select("plant_id", "timestamp", F.col("generation_mw").alias("target_mw"))
    out = feats.join(target, ["plant_id", "timestamp"])
    return out.where(F.col("target_mw").isNotNull())


def write_training_set(spark: SparkSession, root: str, out: str) -> None:
    training_set_export(spark, root).write.mode("overwrite").parquet(out)

