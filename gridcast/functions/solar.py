"""Solar geometry, clear-sky irradiance, plane-of-array irradiance and PV output.

All functions are native column expressions.  Multi-step formulas are staged
into intermediate columns (``withColumns``) so Catalyst does not duplicate
large expression subtrees.  Angles are in degrees unless a name says radians.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.series import epoch_seconds

IST_OFFSET_HOURS = 5.5

# Linke turbidity by calendar month, January to December.
MONTHLY_TURBIDITY = [2.5, 2.5, 3.5, 3.8, 3.8, 4.5, 4.5, 4.5, 4.2, 3.2, 3.0, 2.7]
DEFAULT_ALTITUDE_M = 600.0
GROUND_ALBEDO = 0.25


def rad(c: Column) -> Column:
    return c * F.lit(math.pi / 180.0)


def deg(c: Column) -> Column:
    return c * F.lit(180.0 / math.pi)


def not_null_clip(x: Column, lo: float | Column | None, hi: float | Column | None) -> Column:
    """Clip that keeps NULL as NULL (``least``/``greatest`` skip NULLs)."""
    y = x
    if lo is not None:
        y = F.greatest(y, lo if isinstance(lo, Column) else F.lit(lo))
    if hi is not None:
        y = F.least(y, hi if isinstance(hi, Column) else F.lit(hi))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(y)


def turbidity(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in MONTHLY_TURBIDITY]), month.cast("int"))


def hour_fraction(ts: Column) -> Column:
    return F.hour(ts) + F.minute(ts) / 60.0


# ----------------------------------------------------------------------------- simple zenith

def cos_zenith_simple(ts: Column, lat: Column, lon: Column, utc_offset_hours: float | None = IST_OFFSET_HOURS
                      ) -> Column:
    """Cosine of the solar zenith from a simple declination and equation-of-time model.

    B = 360/365·(doy − 81)°; EoT = 9.87 sin 2B − 7.53 cos B − 1.5 sin B (minutes);
    δ = 23.45° sin B; solar time t = h + (λ − 15·offset)/15 + EoT/60;
    cos z = sin φ sin δ + cos φ cos δ cos(15°·(t − 12)), clipped to [−1, 1].
    ``utc_offset_hours=None`` uses the nearest meridian (round(λ/15)).
    """
    b = rad(F.lit(360.0 / 365.0) * (F.dayofyear(ts) - 81))
    eot = 9.87 * F.sin(2 * b) - 7.53 * F.cos(b) - 1.5 * F.sin(b)
    dec = rad(F.lit(23.45) * F.sin(b))
    meridian = F.lit(15.0 * utc_offset_hours) if utc_offset_hours is not None else 15.0 * F.round(lon / 15.0)
    t = hour_fraction(ts) + (lon - meridian) / 15.0 + eot / 60.0
    phi = rad(lat)
    cz = F.sin(phi) * F.sin(dec) + F.cos(phi) * F.cos(dec) * F.cos(rad(15.0 * (t - 12.0)))
    return not_null_clip(cz, -1.0, 1.0)


# ----------------------------------------------------------------------------- precise position

def solar_position(df: DataFrame, ts: str = "timestamp", lat: str = "latitude", lon: str = "longitude",
                   utc_offset_hours: float = IST_OFFSET_HOURS) -> DataFrame:
    """Add zenith, apparent_zenith, cos_zenith, sun_azimuth, elevation, shading_flag.

    Low-precision solar coordinates (Meeus, as used by NOAA's calculator;
    about 0.01° over 1800–2100) with standard atmospheric refraction.
    The wall clock is converted to UTC with ``utc_offset_hours``.
    """
    jd = (epoch_seconds(F.col(ts)) - F.lit(utc_offset_hours * 3600.0)) / 86400.0 + 2440587.5
    staged = df.withColumn("_jc", (jd - 2451545.0) / 36525.0)
    jc = F.col("_jc")
    staged = staged.withColumns({
        "_l0": F.pmod(280.46646 + jc * (36000.76983 + jc * 0.0003032), F.lit(360.0)),
        "_m": 357.52911 + jc * (35999.05029 - 0.0001537 * jc),
        "_e": 0.016708634 - jc * (0.000042037 + 0.0000001267 * jc),
        "_om": 125.04 - 1934.136 * jc,
    })
    m = rad(F.col("_m"))
    staged = staged.withColumns({
        "_c": F.sin(m) * (1.914602 - jc * (0.004817 + 0.000014 * jc)) + F.sin(2 * m) * (0.019993 - 0.000101 * jc)
        + F.sin(3 * m) * 0.000289,
        "_eps": 23.0 + (26.0 + (21.448 - jc * (46.815 + jc * (0.00059 - jc * 0.001813))) / 60.0) / 60.0
        + 0.00256 * F.cos(rad(F.col("_om"))),
    })
    staged = staged.withColumn("_lam", F.col("_l0") + F.col("_c") - 0.00569
                               - 0.00478 * F.sin(rad(F.col("_om"))))
    staged = staged.withColumns({
        "_dec": F.asin(F.sin(rad(F.col("_eps"))) * F.sin(rad(F.col("_lam")))),
        "_y": F.pow(F.tan(rad(F.col("_eps") / 2.0)), 2),
    })
    l0, e, y = rad(F.col("_l0")), F.col("_e"), F.col("_y")
    staged = staged.withColumn("_eot", 4.0 * deg(
        y * F.sin(2 * l0) - 2 * e * F.sin(m) + 4 * e * y * F.sin(m) * F.cos(2 * l0)
        - 0.5 * y * y * F.sin(4 * l0) - 1.25 * e * e * F.sin(2 * m)))
    utc_minutes = F.pmod((epoch_seconds(F.col(ts)) - F.lit(utc_offset_hours * 3600.0)) / 60.0, F.lit(1440.0))
    staged = staged.withColumn("_tst", F.pmod(utc_minutes + F.col("_eot") + 4.0 * F.col(lon), F.lit(1440.0)))
    staged = staged.withColumn("_ha", F.when(F.col("_tst") / 4.0 < 0, F.col("_tst") / 4.0 + 180.0)
                               .otherwise(F.col("_tst") / 4.0 - 180.0))
    phi, dec = rad(F.col(lat)), F.col("_dec")
    staged = staged.withColumn("_cz", not_null_clip(
        F.sin(phi) * F.sin(dec) + F.cos(phi) * F.cos(dec) * F.cos(rad(F.col("_ha"))), -1.0, 1.0))
    staged = staged.withColumn("zenith", deg(F.acos(F.col("_cz"))))
    el = 90.0 - F.col("zenith")
    te = F.tan(rad(el))
    refr = (F.when(el > 85.0, 0.0)
            .when(el > 5.0, 58.1 / te - 0.07 / F.pow(te, 3) + 0.000086 / F.pow(te, 5))
            .when(el > -0.575, 1735.0 + el * (-518.2 + el * (103.4 + el * (-12.79 + el * 0.711))))
            .otherwise(-20.772 / te)) / 3600.0
    staged = staged.withColumn("elevation", el + refr)
    sz = F.sin(rad(F.col("zenith")))
    acos_arg = not_null_clip(F.try_divide(F.sin(phi) * F.cos(rad(F.col("zenith"))) - F.sin(dec), F.cos(phi) * sz),
                             -1.0, 1.0)
    az = F.when(F.col("_ha") > 0, F.pmod(deg(F.acos(acos_arg)) + 180.0, F.lit(360.0))) \
        .otherwise(F.pmod(540.0 - deg(F.acos(acos_arg)), F.lit(360.0)))
    out = staged.withColumns({
        "apparent_zenith": 90.0 - F.col("elevation"),
        "cos_zenith": F.col("_cz"),
        "sun_azimuth": az,
        "shading_flag": F.when(F.col("elevation") > 0, 1).otherwise(0),
    })
    return out.drop("_jc", "_l0", "_m", "_e", "_om", "_c", "_eps", "_lam", "_dec", "_y", "_eot", "_tst",
                    "_ha", "_cz")


# ----------------------------------------------------------------------------- atmosphere

def spencer_gamma(ts: Column) -> Column:
    return F.lit(2 * math.pi) * (F.dayofyear(ts) - 1) / 365.0


def declination_spencer(ts: Column) -> Column:
    """Declination in radians (Spencer 1971)."""
    g = spencer_gamma(ts)
    return (0.006918 - 0.399912 * F.cos(g) + 0.070257 * F.sin(g) - 0.006758 * F.cos(2 * g)
            + 0.000907 * F.sin(2 * g) - 0.002697 * F.cos(3 * g) + 0.00148 * F.sin(3 * g))


def extra_irradiance(ts: Column) -> Column:
    """Extraterrestrial normal irradiance (W/m²), Spencer's distance correction."""
    g = spencer_gamma(ts)
    return 1366.1 * (1.00011 + 0.034221 * F.cos(g) + 0.00128 * F.sin(g) + 0.000719 * F.cos(2 * g)
                     + 0.000077 * F.sin(2 * g))


def air_mass_kasten_young(zenith_deg: Column) -> Column:
    """Relative air mass (Kasten and Young 1989); NULL at or below the horizon."""
    am = 1.0 / (F.cos(rad(zenith_deg)) + 0.50572 * F.pow(96.07995 - zenith_deg, -1.6364))
    return F.when(zenith_deg < 90.0, am)


def solar_atmosphere(df: DataFrame, ts: str = "timestamp", apparent_zenith: str = "apparent_zenith") -> DataFrame:
    return df.withColumns({
        "declination": declination_spencer(F.col(ts)),
        "air_mass": air_mass_kasten_young(F.col(apparent_zenith)),
        "extra_irradiance": extra_irradiance(F.col(ts)),
    })


# ----------------------------------------------------------------------------- clear sky

def clear_sky(df: DataFrame, ts: str = "timestamp", altitude_m: float = DEFAULT_ALTITUDE_M) -> DataFrame:
    """Ineichen–Perez clear-sky GHI and DNI with monthly turbidity (needs solar_atmosphere columns)."""
    h = altitude_m
    f1, f2 = math.exp(-h / 8000.0), math.exp(-h / 1250.0)
    staged = df.withColumns({
        "_tl": turbidity(F.month(F.col(ts))),
        "_am": F.col("air_mass") * math.exp(-h / 8434.5),
        "_cz": F.cos(rad(F.col("apparent_zenith"))),
    })
    tl, am, cz, i0 = F.col("_tl"), F.col("_am"), F.col("_cz"), F.col("extra_irradiance")
    ghi = (5.09e-5 * h + 0.868) * i0 * cz * F.exp(-(3.92e-5 * h + 0.0387) * am * (f1 + f2 * (tl - 1.0)))
    staged = staged.withColumn("_ghi", ghi)
    b = (0.664 + 0.163 / f1) * i0 * F.exp(-0.09 * am * (tl - 1.0))
    alt = F.col("_ghi") * (1.0 - (0.1 - 0.2 * F.exp(-tl)) / (0.1 + 0.882 / f1)) / cz
    up = F.col("apparent_zenith") < 90.0
    out = staged.withColumns({
        "clear_ghi": F.when(up, F.greatest(F.col("_ghi"), F.lit(0.0))).otherwise(0.0),
        "clear_dni": F.when(up, F.greatest(F.least(b, alt), F.lit(0.0))).otherwise(0.0),
    })
    return out.drop("_tl", "_am", "_cz", "_ghi")


def clearness(ghi: Column, clear_ghi: Column) -> Column:
    """GHI ÷ clear-sky GHI clipped to [0, 1.2]; 0 when undefined."""
    r = F.try_divide(ghi, F.when(clear_ghi != 0, clear_ghi))
    return F.coalesce(not_null_clip(r, 0.0, 1.2), F.lit(0.0))


# ----------------------------------------------------------------------------- plane of array

def _cos_aoi(tilt: Column, panel_az: Column, zenith: Column, sun_az: Column) -> Column:
    return (F.cos(rad(zenith)) * F.cos(rad(tilt))
            + F.sin(rad(zenith)) * F.sin(rad(tilt)) * F.cos(rad(sun_az - panel_az)))


def poa_isotropic(df: DataFrame, ghi: str = "ghi", dni: str = "dni", dhi: str = "dhi", tilt: str = "tilt",
                  azimuth: str = "azimuth", zenith: str = "apparent_zenith", sun_azimuth: str = "sun_azimuth",
                  albedo: float = GROUND_ALBEDO) -> DataFrame:
    """Beam, isotropic sky and ground-reflected irradiance on the panel (NULL irradiance as 0)."""
    staged = df.withColumn("_caoi", _cos_aoi(F.col(tilt), F.col(azimuth), F.col(zenith), F.col(sun_azimuth)))
    g, b, d = (F.coalesce(F.col(c), F.lit(0.0)) for c in (ghi, dni, dhi))
    ct = F.cos(rad(F.col(tilt)))
    staged = staged.withColumns({
        "poa_beam": F.greatest(b * F.col("_caoi"), F.lit(0.0)),
        "poa_sky": d * (1.0 + ct) / 2.0,
        "poa_ground": albedo * g * (1.0 - ct) / 2.0,
    })
    return staged.withColumn("poa_global", F.col("poa_beam") + F.col("poa_sky") + F.col("poa_ground")) \
        .drop("_caoi")


# Perez et al. (1990) "allsites composite" coefficients, one row per sky-clearness bin
# (epsilon bins with lower edges 1, 1.065, 1.23, 1.5, 1.95, 2.8, 4.5, 6.2); columns F11, F12, F13, F21, F22, F23.
PEREZ_1990 = [
    [-0.0083117, 0.5877285, -0.0620636, -0.0596012, 0.0721249, -0.0220216],
    [0.1299457, 0.6825954, -0.1513752, -0.0189325, 0.0659650, -0.0288748],
    [0.3296958, 0.4868735, -0.2210958, 0.0554140, -0.0639588, -0.0260542],
    [0.5682053, 0.1874525, -0.2951290, 0.1088631, -0.1519229, -0.0139754],
    [0.8730280, -0.3920403, -0.3616149, 0.2255647, -0.4620442, 0.0012448],
    [1.1326077, -1.2367284, -0.4118494, 0.2877813, -0.8230357, 0.0558651],
    [1.0601591, -1.5999137, -0.3589221, 0.2642124, -1.1272340, 0.1310694],
    [0.6777470, -0.3272588, -0.2504286, 0.1561313, -1.3765031, 0.2506212],
]
PEREZ_EPSILON_EDGES = [1.065, 1.23, 1.5, 1.95, 2.8, 4.5, 6.2]


def poa_perez(df: DataFrame, ghi: str = "ghi", dni: str = "dni", dhi: str = "dhi", tilt: str = "tilt",
              azimuth: str = "azimuth", zenith: str = "apparent_zenith", sun_azimuth: str = "sun_azimuth",
              extra: str = "extra_irradiance", air_mass: str = "air_mass",
              coefficients: list[list[float]] = PEREZ_1990, albedo: float = GROUND_ALBEDO) -> DataFrame:
    """Plane-of-array irradiance with the Perez (1990) anisotropic sky model.

    Adds ``poa_beam_perez``, ``poa_sky_perez``, ``poa_ground_perez`` and
    ``poa_global_perez``.  ``coefficients`` is the 8 × 6 table by clearness bin.
    """
    kappa = 1.041
    g, b, d = (F.coalesce(F.col(c), F.lit(0.0)) for c in (ghi, dni, dhi))
    zr = rad(F.col(zenith))
    staged = df.withColumns({
        "_caoi": _cos_aoi(F.col(tilt), F.col(azimuth), F.col(zenith), F.col(sun_azimuth)),
        "_eps": F.when(d > 0, ((d + b) / d + kappa * F.pow(zr, 3)) / (1.0 + kappa * F.pow(zr, 3))),
        "_delta": F.when(F.col(extra) > 0, d * F.coalesce(F.col(air_mass), F.lit(0.0)) / F.col(extra)),
    })
    bin_ = F.lit(0)
    for edge in PEREZ_EPSILON_EDGES:
        bin_ = bin_ + F.when(F.col("_eps") >= edge, 1).otherwise(0)
    coef = F.array(*[F.array(*[F.lit(v) for v in row]) for row in coefficients])
    staged = staged.withColumn("_k", F.element_at(coef, bin_ + 1))
    k = F.col("_k")
    delta = F.coalesce(F.col("_delta"), F.lit(0.0))
    f1 = F.greatest(F.lit(0.0), k[0] + k[1] * delta + k[2] * zr)
    f2 = k[3] + k[4] * delta + k[5] * zr
    a = F.greatest(F.col("_caoi"), F.lit(0.0))
    bb = F.greatest(F.cos(zr), F.lit(math.cos(math.radians(85.0))))
    ct = F.cos(rad(F.col(tilt)))
    sky = d * ((1.0 - f1) * (1.0 + ct) / 2.0 + f1 * a / bb + f2 * F.sin(rad(F.col(tilt))))
    staged = staged.withColumns({
        "poa_beam_perez": F.greatest(b * F.col("_caoi"), F.lit(0.0)),
        "poa_sky_perez": F.when(F.col("_eps").isNull() | (F.col(zenith) >= 90.0), F.lit(0.0))
        .otherwise(F.greatest(sky, F.lit(0.0))),
        "poa_ground_perez": albedo * g * (1.0 - ct) / 2.0,
    })
    return staged.withColumn("poa_global_perez", F.col("poa_beam_perez") + F.col("poa_sky_perez")
                             + F.col("poa_ground_perez")).drop("_caoi", "_eps", "_delta", "_k")


# ----------------------------------------------------------------------------- derived weather and power

def gauss_hour(hour: Column, mu: float, sigma: float) -> Column:
    return F.exp(-0.5 * F.pow((hour - mu) / sigma, 2))


def derived_weather(df: DataFrame, ts: str = "timestamp", temperature: str = "temperature",
                    humidity: str = "relative_humidity") -> DataFrame:
    t, rh = F.col(temperature), F.col(humidity)
    h = hour_fraction(F.col(ts))
    return df.withColumns({
        "dew_point_est": t - (100.0 - rh) / 5.0,
        "heat_penalty": F.when(t.isNotNull(), 0.004 * F.greatest(F.lit(0.0), t - 25.0)),
        "aerosol_depth": (0.15 + 0.15 * gauss_hour(h, 7.0, 2.5) + 0.10 * gauss_hour(h, 17.0, 2.0))
        * turbidity(F.month(F.col(ts))) / 3.5,
    })


# PV model constants: temperature coefficient (per °C), cell heating per W/m², system and inverter factors.
TEMP_COEFF = 0.004
CELL_HEATING = 0.03
SYSTEM_FACTOR = 0.97
INVERTER_FACTOR = 0.98
AGEING_PER_YEAR = 0.005
AGEING_BASE_YEAR = 2016
SUN_CUTOFF_ZENITH = 88.0


def expected_solar_power(df: DataFrame, poa: str = "poa_global", temperature: str = "temperature",
                         zenith: str = "zenith", dc_mw: str = "dc_mw", ac_mw: str = "ac_mw",
                         ts: str = "timestamp") -> DataFrame:
    """Noise-free DC and AC output (MW) from POA irradiance, cell temperature and ageing."""
    tc = F.col(temperature) + CELL_HEATING * F.col(poa)
    ageing = not_null_clip(1.0 - AGEING_PER_YEAR * (F.year(F.col(ts)) - AGEING_BASE_YEAR), 0.8, 1.0)
    staged = df.withColumn("cell_temp_c", tc)
    dc = (F.col(dc_mw) * F.col(poa) / 1000.0 * (1.0 - TEMP_COEFF * (F.col("cell_temp_c") - 25.0))
          * ageing * SYSTEM_FACTOR)
    down = F.coalesce(F.col(zenith) > SUN_CUTOFF_ZENITH, F.lit(False))
    staged = staged.withColumn("dc_mw_out", F.when(down, 0.0).otherwise(dc))
    ac = not_null_clip(INVERTER_FACTOR * F.col("dc_mw_out"), F.lit(0.0), F.col(ac_mw))
    return staged.withColumn("ac_mw_out", F.when(down, 0.0).otherwise(ac))


def ghi_baseline_power(ghi: Column, capacity_mw: Column) -> Column:
    """Irradiance-only baseline: clip(GHI/1000, 0, 1) × capacity."""
    return not_null_clip(ghi / 1000.0, 0.0, 1.0) * capacity_mw
