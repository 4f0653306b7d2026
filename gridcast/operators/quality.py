"""Data quality: outage and anomaly flags, gap imputation and the training/audit split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators import series as S

IMPUTED_COLUMNS = ["generation_mw", "ghi_wm2", "cloud_cover_pct", "temperature_c", "wind_speed_ms",
                   "wind_direction_deg", "pressure_hpa", "humidity_pct"]
SHORT_GAP_ROWS = 4
ANOMALY_CAPACITY_FACTOR = 1.05


def outage_flag(availability: Column) -> Column:
    """True when the plant reported itself unavailable; NULL means available."""
    return F.coalesce(availability.cast("int") == 0, F.lit(False))


def anomaly_flag(df: DataFrame) -> Column:
    """Physically impossible output or weather; a NULL operand never flags."""
    gen, cap = F.col("generation_mw"), F.col("installed_capacity_mw")
    tests = [gen < 0, gen > F.lit(ANOMALY_CAPACITY_FACTOR) * cap, F.col("ghi_wm2") < 0,
             F.col("wind_speed_ms") < 0, F.col("cloud_cover_pct") < 0, F.col("cloud_cover_pct") > 100]
    return _any(tests)


def _any(tests: list[Column]) -> Column:
    out = F.lit(False)
    for t in tests:
        out = out | F.coalesce(t, F.lit(False))
    return out


def with_flags(merged: DataFrame) -> DataFrame:
    return merged.withColumns({"is_outage": outage_flag(F.col("availability_flag")),
                               "is_anomaly": anomaly_flag(merged)})


def gap_impute(merged: DataFrame, columns: list[str] = IMPUTED_COLUMNS, limit: int = SHORT_GAP_ROWS,
               chunk_rows: int = S.DEFAULT_CHUNK_ROWS, keep_index: bool = False) -> DataFrame:
    """Fill NULL measures per plant by row position.

    Inside a gap between known values a (row i) and b (row j), row i + k gets
    a + (b - a) * min(k, limit) / (j - i): the first ``limit`` rows are
    interpolated across the whole gap and later rows hold that value.  Leading
    NULLs take the first known value, trailing NULLs the last.
    ``is_imputed`` marks rows whose output was NULL and now has a value.
    ``keep_index`` keeps the series position columns for later ordered steps
    over the same rows.
    """
    near = S.index_gaps(merged, columns)
    filled = {}
    for c in columns:
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        k = F.col(S.IDX) - p["i"]
        span = n["i"] - p["i"]
        inner = p["v"] + (n["v"] - p["v"]) * F.least(k, F.lit(limit)) / span
        filled[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                     .when(p.isNotNull() & n.isNotNull(), inner)
                     .when(p.isNotNull(), p["v"])
                     .otherwise(n["v"]))
    out = near.withColumn("is_imputed", F.col("generation_mw").isNull()).withColumns(filled)
    out = out.withColumn("is_imputed", F.col("is_imputed") & F.col("generation_mw").isNotNull())
    out = out.drop(*[f"_prev_{c}" for c in columns], *[f"_next_{c}" for c in columns])
    if keep_index:
        return out.withColumn(S.CHUNK, F.floor(F.col(S.IDX) / F.lit(chunk_rows)).cast("long"))
    return out.drop(S.IDX)


def clean_split(merged: DataFrame, chunk_rows: int = S.DEFAULT_CHUNK_ROWS, keep_index: bool = False) -> DataFrame:
    """Audit set: every merged row with flags from raw values, imputed measures and ``in_training``.

    The training set is ``audit.where("in_training")``; see :func:`training_rows`.
    """
    flagged = with_flags(merged)
    audit = gap_impute(flagged, chunk_rows=chunk_rows, keep_index=keep_index)
    return audit.withColumn("in_training", ~F.col("is_outage") & ~F.col("is_anomaly"))


def training_rows(audit: DataFrame) -> DataFrame:
    return audit.where(F.col("in_training"))
