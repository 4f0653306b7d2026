"""Calendar and cyclic time features from the wall clock."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def temporal_features(ts: Column) -> dict[str, Column]:
    """Hour, month, weekday (Monday 0), day of year, quarter, weekend, cyclic encodings, 15-minute block."""
    hour, month, doy = F.hour(ts), F.month(ts), F.dayofyear(ts)
    two_pi = 2 * math.pi
    return {
        "hour": hour,
        "month": month,
        "weekday": F.weekday(ts),
        "day_of_year": doy,
        "quarter": F.quarter(ts),
        "is_weekend": F.weekday(ts) >= 5,
        "hour_sin": F.sin(two_pi * hour / 24.0),
        "hour_cos": F.cos(two_pi * hour / 24.0),
        "month_sin": F.sin(two_pi * month / 12.0),
        "month_cos": F.cos(two_pi * month / 12.0),
        "doy_sin": F.sin(two_pi * doy / 365.0),
        "doy_cos": F.cos(two_pi * doy / 365.0),
        "block_of_day": (4 * hour + F.floor(F.minute(ts) / 15)).cast("int"),
    }


def solar_harmonics(ts: Column) -> dict[str, Column]:
    """Second annual harmonic used by the solar feature set."""
    doy = F.dayofyear(ts)
    return {"doy_sin2": F.sin(4 * math.pi * doy / 365.0), "doy_cos2": F.cos(4 * math.pi * doy / 365.0)}


def wall_clock(value: str | dt.datetime) -> Column:
    """A wall-clock literal as TIMESTAMP_NTZ, built from text so no time zone can shift it."""
    v = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")
