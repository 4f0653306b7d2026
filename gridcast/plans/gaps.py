"""Output series without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import resample as R
from gridcast.operators import series as S
from gridcast.operators.nearest import mean_of_nearest
from gridcast.plans import weather as WX
from gridcast.session import cut_lineage
from gridcast.sources.registry import load_plants
from gridcast.sources.telemetry import load_nwp, load_scada

QUARTER = 900
SHORT_GAP = 4


def gap_free_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Every quarter hour of each plant from its first to its last sound reading, with the source of its value.

    Gaps of up to four quarter hours are bridged by a straight line.  Longer ones take the plant's mean output in the
    most similar weather: irradiance for solar plants and wind at the hub for wind plants.
    """
    limits = load_plants(spark, root).select("plant_id", (1.05 * F.col("capacity_mw")).alias("_limit"))
    readings = load_scada(spark, root).join(limits, "plant_id").where(F.col("generation_mw").between(0, F.col("_limit")))
    slots = readings.groupBy("plant_id", S.quarter_hour(F.col("timestamp")).alias("timestamp")).agg(
        F.avg("generation_mw").alias("value"), F.coalesce(F.max(F.col("availability_flag") == 0), F.lit(False)).alias("down"))
    ahead = S.series_window()
    measured = cut_lineage(S.lagged(S.index_series(slots), {"_next": F.lead("timestamp").over(ahead), "_next_value": F.lead("value").over(ahead)},
                                    max_lag=0, lead=1).select("plant_id", "timestamp", "value", "down", "_next", "_next_value"))

    missing = ((S.epoch_seconds(F.col("_next")) - S.epoch_seconds(F.col("timestamp"))) / QUARTER - 1).cast("int")
    holes = measured.withColumn("_missing", missing).where("_missing > 0").withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_missing"))))
    line = F.col("value") + (F.col("_next_value") - F.col("value")) * F.col("_k") / (F.col("_missing") + 1)
    holes = holes.select("plant_id", (F.col("timestamp") + F.make_dt_interval(mins=15 * F.col("_k"))).alias("timestamp"), "_missing", line.alias("line"))

    weather = WX.wind_power_columns(WX.registry_rows(R.nwp_upsample(load_nwp(spark, root)), spark, root))
    driver = F.when(F.col("plant_type") == "solar", F.col("ghi_wm2")).when(F.col("plant_type") == "wind", F.col("hub_speed_ms"))
    weather = cut_lineage(weather.select("plant_id", "timestamp", driver.alias("x")).where("x is not null"))
    long = cut_lineage(holes.where(F.col("_missing") > SHORT_GAP).join(weather, ["plant_id", "timestamp"], "left").select("plant_id", "timestamp", "x"))
    samples = measured.where("not down").join(weather, ["plant_id", "timestamp"]).select("plant_id", "x", "value")
    similar = long.join(mean_of_nearest(samples, long.where("x is not null")), ["plant_id", "x"], "left")

    parts = [measured.select("plant_id", "timestamp", F.col("value").alias("generation_mw"), F.lit("measured").alias("source")),
             holes.where(F.col("_missing") <= SHORT_GAP).select("plant_id", "timestamp", F.col("line").alias("generation_mw"), F.lit("interpolated").alias("source")),
             similar.select("plant_id", "timestamp", F.col("mean").alias("generation_mw"),
                            F.when(F.col("mean").isNull(), "none").otherwise("similar_weather").alias("source"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
