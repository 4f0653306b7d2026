"""Wind vectors, hub-height extrapolation and the turbine power curve."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.solar import rad

REFERENCE_HEIGHT_M = 10.0
SHEAR_EXPONENT = 0.143

# Cubic power curve: cut-in, rated and cut-out speeds (m/s).
CUT_IN_MS = 3.0
RATED_MS = 12.0
CUT_OUT_MS = 25.0


def wind_vectors(speed: Column, direction_deg: Column) -> dict[str, Column]:
    """Eastward/northward components (meteorological 'from' direction) and direction sine/cosine."""
    th = rad(direction_deg)
    return {
        "wind_u": -speed * F.sin(th),
        "wind_v": -speed * F.cos(th),
        "dir_sin": F.sin(th),
        "dir_cos": F.cos(th),
    }


def hub_height_wind(speed_10m: Column, hub_height_m: Column, exponent: float = SHEAR_EXPONENT,
                    reference_m: float = REFERENCE_HEIGHT_M) -> Column:
    """Power-law scaling v·(hub/ref)^α where hub > 0, else v unchanged."""
    return F.when(hub_height_m > 0, speed_10m * F.pow(hub_height_m / reference_m, exponent)).otherwise(speed_10m)


def hub_speed(ws_80: Column, ws_120: Column, ws_10: Column, hub_height_m: Column) -> Column:
    """Forecast speed at the hub: 80 m for hubs up to 90 m (or unknown), 120 m above 110 m,
    otherwise (and whenever the chosen level is missing) the 10 m speed scaled to the hub."""
    scaled = hub_height_wind(ws_10, hub_height_m)
    chosen = (F.when(hub_height_m.isNull() | (hub_height_m <= 90), ws_80)
              .when(hub_height_m > 110, ws_120))
    return F.coalesce(chosen, scaled)


def power_fraction(v: Column, cut_in: float = CUT_IN_MS, rated: float = RATED_MS,
                   cut_out: float = CUT_OUT_MS) -> Column:
    """Share of capacity: 0 outside [cut-in, cut-out], 1 from rated speed, cubic in between."""
    return (F.when(v.isNull(), F.lit(None).cast("double"))
            .when((v < cut_in) | (v > cut_out), 0.0)
            .when(v >= rated, 1.0)
            .otherwise(F.pow((v - cut_in) / (rated - cut_in), 3)))
