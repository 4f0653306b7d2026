"""How well forecasts and feeds agree with measured output: skill by lead time, and telemetry clocks that are off."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import solar as SF
from gridcast.operators import series as S
from gridcast.plans import weather as WX
from gridcast.session import cut_lineage
from gridcast.sources.registry import load_plants
from gridcast.sources.telemetry import load_scada

# ----------------------------------------------------------------------------- skill by lead time


def mean_load_from(times: DataFrame, scada: DataFrame) -> DataFrame:
    """plant_id, timestamp and ``load``: the mean share of capacity in the quarter hour that begins at each of ``times``.

    Such a quarter hour touches at most two of the clock, so each reading is offered to the times of two.
    """
    quarter = F.floor(S.epoch_seconds(F.col("timestamp")) / 900)
    offered = (scada.select("plant_id", F.col("timestamp").alias("_read"), "share", F.explode(F.array(quarter, quarter - 1)).alias("_quarter")))
    inside = (F.col("_read") >= F.col("timestamp")) & (F.col("_read") < F.col("timestamp") + F.make_dt_interval(mins=F.lit(15)))
    return (times.withColumn("_quarter", quarter).join(offered, ["plant_id", "_quarter"]).where(inside)
            .groupBy("plant_id", "timestamp").agg(F.avg("share").alias("load")))


def forecast_skill_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Errors of weather-driven forecasts per plant type and whole hours since the fetch, against persistence.

    Persistence is the output a day earlier, or two days earlier where a day-old output was not yet known at the fetch.
    """
    plants = load_plants(spark, root).where("capacity_mw > 0").select("plant_id", F.col("type").alias("plant_type"), "capacity_mw")
    decoded = WX.weather_payload_decode(spark, root).where("timestamp >= fetched_at")
    driver = F.when(F.col("plant_type") == "solar", F.col("shortwave_radiation")).when(F.col("plant_type") == "wind", F.col("wind_speed_10m"))
    given = decoded.join(plants, "plant_id").where(driver.isNotNull()).select(*decoded.columns)
    rows = WX.wind_power_columns(WX.registry_rows(WX.normalize(given), spark, root))
    predicted = F.when(F.col("plant_type") == "wind", F.col("fraction")).otherwise(SF.ghi_baseline_power(F.col("ghi_wm2"), F.lit(1.0)))
    lead = S.epoch_seconds(F.col("timestamp")) - S.epoch_seconds(F.col("fetched_at"))
    back = F.make_dt_interval(F.when(lead > 86_400, 2).otherwise(1))
    forecasts = cut_lineage(rows.select("plant_id", "plant_type", "timestamp", (F.col("timestamp") - back).alias("_before"),
                                        F.floor(lead / 3600).cast("int").alias("lead_hours"), predicted.alias("_predicted")))

    share = F.col("generation_mw") / F.col("capacity_mw")
    scada = (load_scada(spark, root).join(plants, "plant_id").withColumn("share", share)
             .where(F.col("share").between(0, 1.05) & ~F.coalesce(F.col("availability_flag") == 0, F.lit(False))))
    times = forecasts.select("plant_id", "timestamp").union(forecasts.select("plant_id", "_before")).distinct()
    loads = cut_lineage(mean_load_from(times, scada))
    known = (forecasts.join(loads.withColumnRenamed("load", "_measured"), ["plant_id", "timestamp"])
             .join(loads.select("plant_id", F.col("timestamp").alias("_before"), F.col("load").alias("_persisted")), ["plant_id", "_before"]))

    def rmse(value: str) -> Column:
        off = F.col(value) - F.col("_measured")
        return F.sqrt(F.avg(off * off))

    out = known.where("_predicted is not null").groupBy("plant_type", "lead_hours").agg(
        F.count("*").alias("n"), F.avg(F.col("_predicted") - F.col("_measured")).alias("bias"),
        rmse("_predicted").alias("nrmse"), rmse("_persisted").alias("persistence_nrmse"))
    return out.withColumn("skill", 1 - F.try_divide("nrmse", "persistence_nrmse"))


# ----------------------------------------------------------------------------- clocks

SHIFTS = np.arange(-720, 721, 15)
SLICE = 8192
# Days of a plant that are compared in one call: each call has fixed costs.
BLOCK_DAYS = 14
SUMS = ["n", "x", "y", "xx", "yy", "xy"]
RANGES = ["x_low", "x_high", "y_low", "y_high"]


def shifted_sums(readings: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """For each shift, the sums that a correlation needs over some days' ``readings`` (second, value).

    ``lines`` (second, value, next_second, next_value) join known expected values and lie end to end.
    """
    points = pd.concat([lines[["second", "value"]], lines[["next_second", "next_value"]].set_axis(["second", "value"], axis=1)])
    points = points.drop_duplicates("second").sort_values("second")
    out = np.zeros((len(SUMS), len(SHIFTS)))
    ranges = np.array([[np.inf], [-np.inf]] * 2) * np.ones(len(SHIFTS))
    for low in range(0, len(readings) if len(points) else 0, SLICE):
        part = readings.iloc[low:low + SLICE]
        at = part["second"].to_numpy()[:, None] - 60.0 * SHIFTS
        x = np.interp(at, points["second"], points["value"], left=np.nan, right=np.nan)
        known = ~np.isnan(x)
        y = np.where(known, part["value"].to_numpy()[:, None], 0.0)
        x = np.where(known, x, 0.0)
        out += [known.sum(0), x.sum(0), y.sum(0), (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)]
        for k, value in enumerate((x, y)):
            ranges[2 * k] = np.minimum(ranges[2 * k], np.where(known, value, np.inf).min(0))
            ranges[2 * k + 1] = np.maximum(ranges[2 * k + 1], np.where(known, value, -np.inf).max(0))
    table = pd.DataFrame(np.vstack([out, ranges]).T, columns=SUMS + RANGES)
    return table.assign(shift_min=SHIFTS)[table["n"] > 0]


def telemetry_clock_check(spark: SparkSession, root: str, min_pairs: int = 96) -> DataFrame:
    """Per plant, the shift of its clock at which measured output follows the output that the weather implies best.

    A plant's readings are compared in blocks of days with the expected output half a day around each, for all shifts
    at once; the blocks' sums then give each shift's correlation.
    """
    second = S.epoch_seconds(F.col("timestamp"))
    block_seconds = BLOCK_DAYS * 86_400
    block = F.floor(F.col("second") / block_seconds)
    registered = load_plants(spark, root).select("plant_id")
    running = ~F.coalesce(F.col("availability_flag") == 0, F.lit(False))
    readings = cut_lineage(load_scada(spark, root).where(F.col("generation_mw").isNotNull() & running).join(registered, "plant_id")
                           .select("plant_id", second.alias("second"), F.col("generation_mw").alias("value")).withColumn("block", block))
    power = S.index_series(WX.power_rows(spark, root).where("power_mw is not null").select("plant_id", "timestamp", "power_mw"))
    ahead = S.series_window()
    lines = S.lagged(power, {"_next": F.lead("timestamp").over(ahead), "_next_mw": F.lead("power_mw").over(ahead)}, max_lag=0, lead=1).select(
        "plant_id", second.alias("second"), F.col("power_mw").alias("value"),
        S.epoch_seconds(F.coalesce("_next", "timestamp")).alias("next_second"), F.coalesce("_next_mw", "power_mw").alias("next_value"))
    half_day = 43_200
    blocks = F.sequence(F.floor((F.col("second") - half_day) / block_seconds), F.floor((F.col("next_second") + half_day) / block_seconds))
    lines = lines.withColumn("block", F.explode(blocks))

    def compare(key: tuple, own: pd.DataFrame, implied: pd.DataFrame) -> pd.DataFrame:
        return shifted_sums(own, implied).assign(plant_id=key[0])[["plant_id", "shift_min", *SUMS, *RANGES]]

    schema = "plant_id string, shift_min int, " + ", ".join(f"{c} double" for c in SUMS + RANGES)
    sums = (readings.groupBy("plant_id", "block").cogroup(lines.groupBy("plant_id", "block"))
            .applyInPandas(compare, schema))
    total = sums.groupBy("plant_id", "shift_min").agg(
        *[F.sum(c).alias(c) for c in SUMS], *[(F.min if c.endswith("low") else F.max)(c).alias(c) for c in RANGES])
    n, x, y, xx, yy, xy = (F.col(c) for c in SUMS)
    spread = F.sqrt(F.greatest(n * xx - x * x, F.lit(0.0))) * F.sqrt(F.greatest(n * yy - y * y, F.lit(0.0)))
    counting = total.where((n >= min_pairs) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high")))
    found = counting.withColumn("r", F.try_divide(n * xy - x * y, spread)).where("r is not null")
    best = found.groupBy("plant_id").agg(
        F.max_by(F.struct("shift_min", "r"), F.struct("r", -F.abs("shift_min"), -F.col("shift_min"))).alias("_best"),
        F.max(F.when(F.col("shift_min") == 0, F.col("r"))).alias("unshifted_correlation"))
    return readings.groupBy("plant_id").agg(F.count("*").alias("readings")).join(best, "plant_id", "left").select(
        "plant_id", "readings", "_best.shift_min", F.col("_best.r").alias("correlation"), "unshifted_correlation")
