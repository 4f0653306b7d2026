"""Weather jobs: decode stored provider payloads, normalize, keep the newest fetch, resample,
and turn forecasts into physical power, reasons, snapshots and curtailed output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from gridcast.functions import solar as SF
from gridcast.functions import text as TX
from gridcast.functions import wind as WF
from gridcast.operators import orders as O
from gridcast.operators import resample as R
from gridcast.session import cut_lineage
from gridcast.sources.registry import load_plants
from gridcast.sources.tables import latest_per_key, read_table
from gridcast.sources.telemetry import load_nwp

PAYLOAD_METRICS = [
    "temperature_2m", "dewpoint_2m", "relative_humidity_2m", "surface_pressure", "cloud_cover", "cloud_cover_low",
    "cloud_cover_mid", "cloud_cover_high", "wind_speed_10m", "wind_speed_80m", "wind_speed_100m",
    "wind_speed_120m", "wind_direction_10m", "shortwave_radiation", "direct_normal_irradiance",
    "diffuse_radiation",
]
PAYLOAD_SCHEMA = StructType([
    StructField("error", BooleanType()),
    StructField("hourly_units", StructType([StructField("wind_speed_10m", StringType())])),
    StructField("hourly", StructType([StructField("time", ArrayType(StringType()))]
                                     + [StructField(m, ArrayType(DoubleType())) for m in PAYLOAD_METRICS])),
])
KMH_PER_MS = 3.6
WEATHER_COLUMNS = ["ghi_wm2", "cloud_cover_pct", "temperature_c", "wind_speed_ms", "wind_direction_deg",
                   "pressure_hpa", "humidity_pct", "wind_speed_80m", "wind_speed_120m"]


# ----------------------------------------------------------------------------- payloads

def parse_payloads(raw: DataFrame) -> DataFrame:
    """Each distinct payload with its parsed body ``_j``."""
    return raw.dropDuplicates(["plant_id", "fetched_at", "payload"]).withColumn("_j", F.from_json("payload", PAYLOAD_SCHEMA))


def parsed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return parse_payloads(read_table(spark, root, "weather_payloads"))


def _usable(j: Column) -> Column:
    return j.isNotNull() & j["hourly"]["time"].isNotNull() & ~F.coalesce(j["error"], F.lit(False))


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejected_payloads(parsed_payloads(spark, root))


def rejected_payloads(p: DataFrame) -> DataFrame:
    """Parsed payloads to keep aside: cut off or not JSON, error bodies, or no hourly times."""
    reason = (F.when(F.col("_j").isNull() | F.col("_j.hourly").isNull() & F.col("_j.error").isNull(), "unparsed")
              .when(F.coalesce(F.col("_j.error"), F.lit(False)), "error_body")
              .otherwise("no_hourly_time"))
    return p.where(~_usable(F.col("_j"))).select("plant_id", "fetched_at", reason.alias("reason"), "payload")


def parse_local_minute(text: Column) -> Column:
    """'YYYY-MM-DDTHH:MM' as wall-clock time; NULL when it does not fit."""
    pat = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})"
    g = [F.regexp_extract(text, pat, i).cast("int") for i in range(1, 6)]
    return F.when(text.rlike(pat), F.try_make_timestamp_ntz(g[0], g[1], g[2], g[3], g[4], F.lit(0)))


def decode_payloads(parsed: DataFrame) -> DataFrame:
    """One row per usable payload and position of ``hourly.time``."""
    ok = parsed.where(_usable(F.col("_j")))
    rows = ok.select("plant_id", "fetched_at", F.col("_j.hourly_units.wind_speed_10m").alias("wind_unit"),
                     "_j", F.posexplode("_j.hourly.time").alias("_k", "_time"))
    metrics = {m: F.try_element_at(F.col("_j.hourly")[m], F.col("_k") + 1) for m in PAYLOAD_METRICS}
    out = rows.select("plant_id", "fetched_at", parse_local_minute(F.col("_time")).alias("timestamp"),
                      "wind_unit", *[v.alias(k) for k, v in metrics.items()])
    out = out.where(F.col("timestamp").isNotNull())
    return out.dropDuplicates(["plant_id", "fetched_at", "timestamp"])


def weather_payload_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode_payloads(parsed_payloads(spark, root))


def normalize(decoded: DataFrame) -> DataFrame:
    """Forecast-table names, defaults for NULL readings, winds in m/s."""
    kmh = F.col("wind_unit") == "km/h"

    def speed(c: str) -> Column:
        return F.when(kmh, F.col(c) / KMH_PER_MS).otherwise(F.col(c))

    ws10 = speed("wind_speed_10m")
    return decoded.select(
        "plant_id", "fetched_at", "timestamp",
        F.coalesce("shortwave_radiation", F.lit(0.0)).alias("ghi_wm2"),
        F.coalesce("cloud_cover", F.lit(0.0)).alias("cloud_cover_pct"),
        F.coalesce("temperature_2m", F.lit(25.0)).alias("temperature_c"),
        F.coalesce(ws10, F.lit(0.0)).alias("wind_speed_ms"),
        F.coalesce("wind_direction_10m", F.lit(0.0)).alias("wind_direction_deg"),
        F.coalesce("surface_pressure", F.lit(1013.0)).alias("pressure_hpa"),
        F.coalesce("relative_humidity_2m", F.lit(50.0)).alias("humidity_pct"),
        F.coalesce(speed("wind_speed_80m"), ws10, F.lit(0.0)).alias("wind_speed_80m"),
        F.coalesce(speed("wind_speed_120m"), speed("wind_speed_100m"), ws10, F.lit(0.0)).alias("wind_speed_120m"),
    )


def weather_normalize(spark: SparkSession, root: str) -> DataFrame:
    return normalize(weather_payload_decode(spark, root))


def upsert(rows: DataFrame) -> DataFrame:
    """Newest fetch wins per (plant_id, timestamp); order of batches does not matter."""
    cols = ["plant_id", "timestamp", "fetched_at"] + WEATHER_COLUMNS
    return latest_per_key(rows, ["plant_id", "timestamp"], "fetched_at", cols).select(*cols)


def merge_weather_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of normalized rows into a stored history; re-applying a batch changes nothing."""
    cols = ["plant_id", "timestamp", "fetched_at"] + WEATHER_COLUMNS
    return upsert(history.select(*cols).unionByName(batch.select(*cols)))


def weather_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    return upsert(weather_normalize(spark, root))


def weather_interpolate_15min(spark: SparkSession, root: str) -> DataFrame:
    return R.interpolate_15min(weather_history_upsert(spark, root), WEATHER_COLUMNS)


# ----------------------------------------------------------------------------- reasons and snapshots

def registry_rows(nwp: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    plants = load_plants(spark, root).select("plant_id", F.col("type").alias("plant_type"), "capacity_mw",
                                             F.col("hub_height_m").alias("_hub"))
    return nwp.join(plants, "plant_id")


def reason_columns(df: DataFrame) -> DataFrame:
    wind = F.coalesce("wind_speed_80m", "wind_speed_ms")
    cat = TX.reason_category(F.col("plant_type"), F.col("ghi_wm2"), F.col("cloud_cover_pct"), wind)
    staged = df.withColumn("reason_category", cat)
    return staged.withColumn("reason_text", TX.reason_text(F.col("reason_category"), F.col("ghi_wm2"),
                                                           F.col("cloud_cover_pct"), wind))


def reason_category(spark: SparkSession, root: str) -> DataFrame:
    rows = reason_columns(registry_rows(load_nwp(spark, root), spark, root))
    return rows.select("plant_id", "timestamp", "reason_category", "reason_text")


def weather_snapshot(spark: SparkSession, root: str) -> DataFrame:
    n = load_nwp(spark, root)
    snap = TX.weather_snapshot(F.col("ghi_wm2"), F.col("wind_speed_ms"), F.col("temperature_c"),
                               F.col("humidity_pct"), F.col("cloud_cover_pct"), F.col("pressure_hpa"))
    out = n.select("plant_id", "timestamp", snap.alias("weather"))
    return out.withColumn("weather_json", F.to_json("weather"))


# ----------------------------------------------------------------------------- power from weather

def wind_power_columns(df: DataFrame, hub: str = "_hub", capacity: str = "capacity_mw") -> DataFrame:
    v = WF.hub_speed(F.col("wind_speed_80m"), F.col("wind_speed_120m"), F.col("wind_speed_ms"), F.col(hub))
    staged = df.withColumn("hub_speed_ms", v)
    staged = staged.withColumn("fraction", WF.power_fraction(F.col("hub_speed_ms")))
    return staged.withColumn("power_mw", F.col("fraction") * F.col(capacity))


def expected_wind_power(spark: SparkSession, root: str) -> DataFrame:
    rows = registry_rows(load_nwp(spark, root), spark, root).where(F.col("plant_type") == "wind")
    return wind_power_columns(rows).select("plant_id", "timestamp", "hub_speed_ms", "fraction", "power_mw")


def ghi_baseline_power(spark: SparkSession, root: str) -> DataFrame:
    rows = registry_rows(load_nwp(spark, root), spark, root).where(F.col("plant_type") == "solar")
    return rows.select("plant_id", "timestamp",
                       SF.ghi_baseline_power(F.col("ghi_wm2"), F.col("capacity_mw")).alias("power_mw"))


def physics_fallback_rows(spark: SparkSession, root: str) -> DataFrame:
    """Newest-fetch weather with physics forecasts in kW for every registry plant."""
    hist = weather_history_upsert(spark, root)
    dec = weather_payload_decode(spark, root).select(
        "plant_id", "fetched_at", "timestamp", F.col("direct_normal_irradiance").alias("dni"),
        F.col("diffuse_radiation").alias("dhi"))
    rows = hist.join(dec, ["plant_id", "fetched_at", "timestamp"], "left")
    plants = load_plants(spark, root).select(
        "plant_id", F.col("type").alias("plant_type"), "capacity_mw", "dc_mw", "ac_mw", "tilt", "azimuth",
        "latitude", "longitude", F.col("hub_height_m").alias("_hub"))
    rows = rows.join(plants, "plant_id")
    rows = wind_power_columns(rows)
    rows = SF.solar_position(rows)
    rows = SF.poa_isotropic(rows, ghi="ghi_wm2", dni="dni", dhi="dhi")
    rows = SF.expected_solar_power(rows, temperature="temperature_c")
    kw = F.when(F.col("plant_type") == "wind", F.col("power_mw") * 1000.0) \
        .when(F.col("plant_type") == "solar", F.col("ac_mw_out") * 1000.0)
    rows = rows.withColumn("predicted_kw", TX.round_half_away(kw, 2))
    return reason_columns(rows)


def physics_fallback_forecast(spark: SparkSession, root: str) -> DataFrame:
    return physics_fallback_rows(spark, root).select("plant_id", "timestamp", "predicted_kw", "reason_category")


# ----------------------------------------------------------------------------- curtailment

def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "curtailment_orders").dropDuplicates(["order_id"])
    ok = F.col("cap_mw").isNotNull() & (F.col("ends_at").isNull() | (F.col("ends_at") > F.col("starts_at")))
    return o.where(ok).select("order_id", "plant_id", "starts_at", "ends_at", "cap_mw")


def power_rows(spark: SparkSession, root: str) -> DataFrame:
    wind = expected_wind_power(spark, root).select("plant_id", "timestamp", "power_mw")
    return wind.unionByName(ghi_baseline_power(spark, root))


def curtailed(power: DataFrame, orders: DataFrame) -> DataFrame:
    """Power under the least cap in force; NULL power stays NULL."""
    capped = F.greatest(F.lit(0.0), F.least(F.col("power_mw"), F.col("cap_mw_applied")))
    out = F.when(F.col("power_mw").isNull(), F.lit(None).cast("double")) \
        .when(F.col("cap_mw_applied").isNull(), F.col("power_mw")).otherwise(capped)
    return O.with_least_cap(power, orders).select(
        "plant_id", "timestamp", "power_mw", "cap_mw_applied", out.alias("curtailed_mw"),
        F.col("cap_mw_applied").isNotNull().alias("is_curtailed"))


def curtailment_apply(spark: SparkSession, root: str) -> DataFrame:
    return curtailed(power_rows(spark, root), valid_orders(spark, root))


def curtailment_energy_loss(spark: SparkSession, root: str) -> DataFrame:
    """Energy each valid order removed (MWh): rows where its cap is the binding one count."""
    orders = valid_orders(spark, root)
    steps = R.sampling_step(load_nwp(spark, root))
    lost = (F.col("power_mw") - F.col("curtailed_mw")) * F.col("step_minutes") / 60.0
    rows = cut_lineage(curtailed(power_rows(spark, root), orders).where("is_curtailed").join(steps, "plant_id", "left")
                       .select("plant_id", "timestamp", "cap_mw_applied", lost.alias("lost")))
    return orders.select("order_id", "plant_id").join(O.order_totals(rows, orders), "order_id", "left").select(
        "order_id", "plant_id", F.coalesce("covered_rows", F.lit(0)).cast("long").alias("covered_rows"),
        F.coalesce("lost_mwh", F.lit(0.0)).alias("lost_mwh"))
