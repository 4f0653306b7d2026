"""Model features: night mask, load factor, wind features, calendar, lags and rolling statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import solar as SF
from gridcast.functions import temporal as TF
from gridcast.functions import wind as WF
from gridcast.operators import series as S

PLF_LAGS = [1, 4, 96]
ROLLING_HOURS = [1, 3, 6]
ROWS_PER_HOUR = 4

FEATURE_MATRIX_COLUMNS = [
    "plant_id", "timestamp", "plant_type", "plf", "cos_zenith", "is_daytime", "wind_u", "wind_v", "dir_sin",
    "dir_cos", "hub_wind_ms", "hour", "month", "weekday", "block_of_day", "plf_lag_1", "plf_lag_4",
    "plf_lag_96", "plf_mean_1h", "plf_std_1h", "plf_mean_3h", "plf_std_3h", "plf_mean_6h", "plf_std_6h",
    "in_training",
]
WIND_ONLY = ["wind_u", "wind_v", "dir_sin", "dir_cos", "hub_wind_ms"]


def solar_night_mask(df: DataFrame, utc_offset_hours: float = SF.IST_OFFSET_HOURS) -> DataFrame:
    """``cos_zenith`` and ``is_daytime`` for solar rows; GHI set to 0 at night.  Other rows: NULL, false."""
    solar = F.col("plant_type") == "solar"
    cz = SF.cos_zenith_simple(F.col("timestamp"), F.col("latitude"), F.col("longitude"), utc_offset_hours)
    staged = df.withColumn("cos_zenith", F.when(solar, cz))
    day = F.coalesce(F.col("cos_zenith") > 0, F.lit(False))
    return staged.withColumns({
        "is_daytime": day,
        "ghi_wm2": F.when(solar & ~day, F.lit(0.0)).otherwise(F.col("ghi_wm2")),
    })


def plf(df: DataFrame) -> DataFrame:
    """Load factor: output ÷ capacity clipped to [0, 1]; 0 for solar at night; NULL when undefined."""
    cap = F.col("installed_capacity_mw")
    ratio = F.when(cap > 0, F.col("generation_mw") / cap)
    value = F.when(ratio.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(ratio, F.lit(0.0)),
                                                                                  F.lit(1.0)))
    night_solar = (F.col("plant_type") == "solar") & ~F.col("is_daytime")
    return df.withColumn("plf", F.when(night_solar, F.lit(0.0)).otherwise(value))


def wind_features(df: DataFrame) -> DataFrame:
    out = df.withColumns(WF.wind_vectors(F.col("wind_speed_ms"), F.col("wind_direction_deg")))
    return out.withColumn("hub_wind_ms", WF.hub_height_wind(F.col("wind_speed_ms"), F.col("hub_height_m")))


def lag_and_rolling(df: DataFrame, lags: list[int] = PLF_LAGS, hours: list[int] = ROLLING_HOURS,
                    chunk_rows: int = S.DEFAULT_CHUNK_ROWS, indexed: bool = False) -> DataFrame:
    """``plf_lag_n`` counted in rows, and mean / sample deviation of the previous 4·h rows.

    Runs over the indexed series with a halo as long as the longest look-back,
    so a plant with any number of rows is cut into bounded window partitions.
    """
    idx = df if indexed else S.index_series(df, chunk_rows=chunk_rows)
    w = S.series_window()
    exprs = {f"plf_lag_{n}": F.lag("plf", n).over(w) for n in lags}
    for h in hours:
        frame = w.rowsBetween(-ROWS_PER_HOUR * h, -1)
        exprs[f"plf_mean_{h}h"] = F.avg("plf").over(frame)
        exprs[f"plf_std_{h}h"] = F.stddev_samp("plf").over(frame)
    back = max(lags + [ROWS_PER_HOUR * h for h in hours])
    return S.lagged(idx, exprs, max_lag=back, chunk_rows=chunk_rows)


def feature_matrix(audit: DataFrame, chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All rows of the audit set with every model feature; lags count the full series."""
    staged = solar_night_mask(audit)
    # Features of single rows come last, so that they need not be shuffled.
    staged = wind_features(lag_and_rolling(plf(staged), chunk_rows=chunk_rows, indexed=S.IDX in audit.columns))
    return staged.withColumns(TF.temporal_features(F.col("timestamp")))


# Forecast weather that each plant type's output follows, beside the columns of the feature matrix.
WEATHER_INPUTS = {
    "solar": ["ghi_wm2", "cloud_cover_pct", "temperature_c", "humidity_pct", "pressure_hpa"],
    "wind": ["wind_speed_ms", "wind_speed_80m", "wind_speed_120m", "temperature_c", "pressure_hpa"],
}


def feature_list(plant_type: str) -> list[str]:
    """Model inputs by plant type (the solar list excludes the wind columns)."""
    skipped = ["plant_id", "timestamp", "plant_type", "plf", "in_training", "is_daytime"]
    if plant_type == "solar":
        skipped += WIND_ONLY
    return [c for c in FEATURE_MATRIX_COLUMNS if c not in skipped] + WEATHER_INPUTS[plant_type]
