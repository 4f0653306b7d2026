"""Text cleaning, reason labels and weather snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero on the decimal value (Spark's ``round`` is HALF_UP)."""
    return F.round(x, places)


def _unsigned_number(text: Column) -> Column:
    """Digits and dots only; NULL when that is empty or not a number."""
    kept = F.regexp_replace(text, r"[^0-9.]", "")
    return F.when(kept != "", kept).try_cast("double")


def clean_number(text: Column, signed: bool = False) -> Column:
    """Number text from a dispatch page as a value.

    With '+', each part keeps digits and dots and the non-empty parts are
    summed (a part that is not a number makes the whole text fall back to
    the plain rule).  Otherwise digits and dots only; empty or invalid is 0.
    ``signed`` keeps a leading minus sign.
    """
    t = F.coalesce(text, F.lit(""))
    parts = F.split(t, r"\+")
    cleaned = F.transform(parts, lambda p: F.regexp_replace(p, r"[^0-9.]", ""))
    nonempty = F.filter(cleaned, lambda p: p != "")
    values = F.transform(nonempty, lambda p: p.try_cast("double"))
    all_ok = F.forall(values, lambda v: v.isNotNull())
    summed = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    plain = F.coalesce(_unsigned_number(t), F.lit(0.0))
    value = F.when(F.instr(t, "+") > 0, F.when(all_ok, summed).otherwise(plain)).otherwise(plain)
    if signed:
        neg = F.trim(t).startswith("-")
        value = F.when(neg, -value).otherwise(value)
    return value


# Reason categories and their thresholds.
SOLAR_NIGHT_GHI = 10.0
HEAVY_CLOUD_PCT = 80.0
INTERMITTENT_CLOUD_PCT = 40.0
CUT_IN_REASON_MS = 3.5
NEAR_CUT_OUT_MS = 22.0
STRONG_WIND_MS = 12.0


def reason_category(plant_type: Column, ghi: Column, cloud: Column, wind: Column) -> Column:
    solar = (F.when(ghi.isNull() & cloud.isNull(), "standard")
             .when(ghi < SOLAR_NIGHT_GHI, "night")
             .when(cloud > HEAVY_CLOUD_PCT, "heavy_cloud")
             .when(cloud > INTERMITTENT_CLOUD_PCT, "intermittent_cloud")
             .otherwise("clear"))
    windy = (F.when(wind.isNull(), "standard")
             .when(wind < CUT_IN_REASON_MS, "below_cut_in")
             .when(wind > NEAR_CUT_OUT_MS, "near_cut_out")
             .when(wind > STRONG_WIND_MS, "strong_wind")
             .otherwise("steady_wind"))
    return F.when(plant_type == "solar", solar).when(plant_type == "wind", windy).otherwise("standard")


def reason_text(category: Column, ghi: Column, cloud: Column, wind: Column) -> Column:
    """A readable sentence naming the category and the reading that decided it."""
    fmt = F.format_number
    return (F.when(category == "night", F.concat(F.lit("Night time: irradiance "), fmt(ghi, 1), F.lit(" W/m²")))
            .when(category == "heavy_cloud", F.concat(F.lit("Heavy cloud cover at "), fmt(cloud, 0),
                                                       F.lit("% limits solar output")))
            .when(category == "intermittent_cloud", F.concat(F.lit("Intermittent cloud at "), fmt(cloud, 0),
                                                              F.lit("% causes variable output")))
            .when((category == "clear") & ghi.isNull(), F.concat(F.lit("Clear sky with cloud cover at "), fmt(F.coalesce(cloud, F.lit(0.0)), 0), F.lit("%")))
            .when(category == "clear", F.concat(F.lit("Clear sky with irradiance "), fmt(ghi, 1),
                                                 F.lit(" W/m²")))
            .when(category == "below_cut_in", F.concat(F.lit("Wind "), fmt(wind, 1),
                                                        F.lit(" m/s is below cut-in speed")))
            .when(category == "near_cut_out", F.concat(F.lit("Wind "), fmt(wind, 1),
                                                        F.lit(" m/s is near cut-out speed")))
            .when(category == "strong_wind", F.concat(F.lit("Strong wind of "), fmt(wind, 1),
                                                       F.lit(" m/s gives high output")))
            .when(category == "steady_wind", F.concat(F.lit("Steady wind of "), fmt(wind, 1), F.lit(" m/s")))
            .otherwise(F.lit("Standard operating conditions")))


# Defaults for missing snapshot readings.
SNAPSHOT_DEFAULTS = {"ghi": 0.0, "wind_speed": 0.0, "temp": 25.0, "humidity": 50.0, "clouds": 0.0,
                     "pressure": 1013.0}


def weather_snapshot(ghi: Column, wind: Column, temp: Column, humidity: Column, clouds: Column,
                     pressure: Column) -> Column:
    src = {"ghi": ghi, "wind_speed": wind, "temp": temp, "humidity": humidity, "clouds": clouds,
           "pressure": pressure}
    return F.struct(*[round_half_away(F.coalesce(src[k], F.lit(v)), 1).cast("double").alias(k)
                      for k, v in SNAPSHOT_DEFAULTS.items()])
