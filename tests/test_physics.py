"""Physical invariants of the solar geometry and irradiance columns, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridcast.functions import solar as SF


def sites(spark, rows):
    return spark.createDataFrame(rows, "plant_id string, timestamp timestamp_ntz, latitude double, longitude double")


def test_equinox_noon_on_the_equator(spark):
    # 2025-09-22 12:00 UTC at 0°N 0°E is 17:30 IST; the sun is close to overhead.
    df = sites(spark, [("P", dt.datetime(2025, 9, 22, 17, 30), 0.0, 0.0)])
    r = SF.solar_position(df).first()
    assert r["zenith"] < 2.5
    assert r["shading_flag"] == 1


def test_night_and_position_ranges(spark):
    rows = [("P", dt.datetime(2025, 6, 21, 0, 0) + dt.timedelta(minutes=5 * k), 15.0, 77.0) for k in range(288)]
    out = SF.solar_position(sites(spark, rows)).orderBy("timestamp").collect()
    assert out[0]["elevation"] < 0 and out[0]["shading_flag"] == 0
    noon = min(out, key=lambda r: r["zenith"])
    # Solar noon at 77°E is about 12:23 IST (meridian offset 22 min plus the equation of time).
    assert dt.datetime(2025, 6, 21, 12, 15) <= noon["timestamp"] <= dt.datetime(2025, 6, 21, 12, 30)
    # Near the June solstice at 15°N the noon zenith is about 23.4 − 15 = 8.4 degrees.
    assert noon["zenith"] == pytest.approx(8.4, abs=0.6)
    for r in out:
        assert 0 <= r["sun_azimuth"] < 360
        assert math.cos(math.radians(r["zenith"])) == pytest.approx(r["cos_zenith"], abs=1e-9)


def test_clear_sky_bounds_and_flat_panel(spark):
    rows = [("P", dt.datetime(2025, 3, 20, h, 30), 13.0, 77.0) for h in range(5, 20)]
    df = SF.clear_sky(SF.solar_atmosphere(SF.solar_position(sites(spark, rows))))
    for r in df.collect():
        assert 0 <= r["clear_ghi"] <= 1.1 * r["extra_irradiance"]
        assert 0 <= r["clear_dni"] <= r["extra_irradiance"]
        if r["apparent_zenith"] >= 90:
            assert r["clear_ghi"] == 0 and r["clear_dni"] == 0
    flat = SF.solar_position(sites(spark, rows)).withColumns({
        "tilt": F.lit(0.0), "azimuth": F.lit(180.0), "dni": F.lit(800.0), "dhi": F.lit(100.0)})
    flat = flat.withColumn("ghi", F.greatest(F.lit(0.0), 800.0 * F.cos(F.radians("apparent_zenith"))) + 100.0)
    for r in SF.poa_isotropic(flat).collect():
        assert r["poa_global"] == pytest.approx(r["ghi"], rel=1e-9)


def test_simple_cos_zenith_matches_its_formula(spark):
    df = sites(spark, [("P", dt.datetime(2025, 9, 30, 12, 0), 14.0, 77.0)])
    got = df.select(SF.cos_zenith_simple(F.col("timestamp"), F.col("latitude"), F.col("longitude"))).first()[0]
    doy = 273
    b = math.radians(360 / 365 * (doy - 81))
    eot = 9.87 * math.sin(2 * b) - 7.53 * math.cos(b) - 1.5 * math.sin(b)
    dec = math.radians(23.45 * math.sin(b))
    t = 12 + (77.0 - 82.5) / 15 + eot / 60
    phi = math.radians(14.0)
    want = math.sin(phi) * math.sin(dec) + math.cos(phi) * math.cos(dec) * math.cos(math.radians(15 * (t - 12)))
    assert got == pytest.approx(want, abs=1e-12)
