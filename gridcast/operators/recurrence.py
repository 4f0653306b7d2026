"""Values that each depend on the one before: smoothing, ramp limits and the soiling ledger.

Every row's step has the same form: the value before, ``v``, becomes
``min(high, max(low, a * v + b))`` with ``a >= 0``, or ``first`` when there is none before.
Two such steps in a row are again one such step.  So a long series is cut into
stretches of days, each stretch chains its own steps, and only one step per
stretch has to be passed along a site to learn where each stretch starts.
No site's whole series ever meets in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import cut_lineage

STEP = ["a", "b", "low", "high", "first"]
STRETCH_DAYS = 90
NO_LOW, NO_HIGH = float("-inf"), float("inf")


def after(value: Column, step: Column) -> Column:
    """What ``step`` makes of ``value``; NULL stands for no value yet."""
    moved = F.least(F.greatest(step["a"] * value + step["b"], step["low"]), step["high"])
    return F.when(value.isNull(), step["first"]).otherwise(moved)


def follow(rows: DataFrame, step: Column, out: str, keep: list[str] | None = None, key: str = "plant_id", order: str = "timestamp",
           stretch_days: int = STRETCH_DAYS) -> DataFrame:
    """``key``, ``order``, the columns ``keep``, and in ``out`` the value after each row's ``step`` (a struct of ``STEP``).

    ``(key, order)`` must be unique and not NULL.  A task holds the rows of one site over ``stretch_days``.
    """
    stretch = F.floor(F.unix_date(F.to_date(order)) / stretch_days).alias("_stretch")
    staged = rows.select(key, order, *(keep or []), stretch, step.alias("_step")).select("*", *[F.col(f"_step.{c}").alias(f"_{c}") for c in STEP])
    staged = staged.drop("_step")
    names = [f"_{c}" for c in STEP]

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        """Replace each row's step by all steps from the stretch's start up to it, joining runs of 1, 2, 4, … steps."""
        pdf = pdf.sort_values(order)
        a, b, low, high, first = (pdf[c].to_numpy(dtype=float, na_value=np.nan, copy=True) for c in names)
        run = 1
        while run < len(pdf):
            a2, b2, low2, high2 = a[run:], b[run:], low[run:], high[run:]

            def then(v: np.ndarray) -> np.ndarray:
                with np.errstate(invalid="ignore"):
                    return np.minimum(np.maximum(np.where(a2 == 0, 0.0, a2 * v) + b2, low2), high2)

            joined = (a2 * a[:-run], a2 * b[:-run] + b2, then(low[:-run]), then(high[:-run]),
                      np.where(np.isnan(first[:-run]), first[run:], then(first[:-run])))
            for column, values in zip((a, b, low, high, first), joined):
                column[run:] = values
            run *= 2
        return pdf.assign(**dict(zip(names, (a, b, low, high, first))))

    chained = cut_lineage(staged.groupBy(key, "_stretch").applyInPandas(chain, staged.schema))
    whole = F.struct(*[F.col(f"_{c}").alias(c) for c in STEP[:-1]], F.nullif("_first", F.lit(float("nan"))).alias("first"))
    earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    # One row per site and stretch.
    starts = chained.groupBy(key, "_stretch").agg(F.max_by(whole, order).alias("_all")).select(
        key, "_stretch", F.aggregate(F.collect_list("_all").over(earlier), F.lit(None).cast("double"), after).alias("_start"))
    return chained.join(starts, [key, "_stretch"]).select(key, order, *(keep or []), after(F.col("_start"), whole).alias(out))


def step_of(a: Column | float, b: Column | float, low: Column | float, high: Column | float, first: Column) -> Column:
    parts = zip(STEP, (a, b, low, high, first))
    return F.struct(*[(v if isinstance(v, Column) else F.lit(float(v))).cast("double").alias(c) for c, v in parts])


def ewma(df: DataFrame, value: str, out: str, alpha: float | str, key: str = "plant_id", order: str = "timestamp",
         stretch_days: int = STRETCH_DAYS) -> DataFrame:
    """Exponentially smoothed ``value`` per site; ``alpha`` is a constant or a column.

    The first value starts the series, a NULL keeps the smoothed value before it.
    """
    x = F.col(value).cast("double")
    share = F.col(alpha) if isinstance(alpha, str) else F.lit(float(alpha))
    known = x.isNotNull()
    step = step_of(F.when(known, 1 - share).otherwise(1.0), F.when(known, share * x).otherwise(0.0), NO_LOW, NO_HIGH, x)
    return follow(df, step, out, key=key, order=order, stretch_days=stretch_days)


def ramp_limit(df: DataFrame, power: str = "dc_mw_out", minutes: str = "minutes_since_sunrise",
               capacity: str = "dc_mw", share: float = 0.06, window_minutes: int = 60, key: str = "plant_id",
               order: str = "timestamp", stretch_days: int = STRETCH_DAYS) -> DataFrame:
    """Limit morning ramp-up: within ``window_minutes`` after sunrise the output may exceed the
    previous *limited* value by at most ``share`` of capacity.  NULL output counts as 0 for the next row."""
    p, rise = F.coalesce(F.col(power).cast("double"), F.lit(0.0)), share * F.col(capacity)
    limited = F.coalesce((F.col(minutes) <= window_minutes) & F.col(power).isNotNull() & rise.isNotNull(), F.lit(False))
    step = step_of(F.when(limited, 1.0).otherwise(0.0), F.when(limited, rise).otherwise(p), NO_LOW, p, p)
    known = df.withColumn("_known", F.col(power).isNotNull())
    res = follow(known, step, "dc_limited_mw", ["_known"], key, order, stretch_days)
    return res.select(key, order, F.when(F.col("_known"), F.col("dc_limited_mw")).alias("dc_limited_mw"))


# Soiling ledger parameters: starting loss, rain thresholds (mm), daily build-up and cleaning.
SOILING_START = 0.02
HEAVY_RAIN_MM = 5.0
MODERATE_RAIN_MM = 2.0
LIGHT_RAIN_MM = 0.5
SOILING_AFTER_HEAVY = 0.003
MODERATE_WASH = 0.03
MODERATE_FLOOR = 0.005
LIGHT_RAIN_GAIN = 0.0005
MONSOON_GAIN = 0.0025
DRY_GAIN = 0.0015
MONSOON_MONTHS = (6, 7, 8, 9)
CLEANING_EVERY_DAYS = 45
CLEANING_GAIN = 0.05
SOILING_MAX = 0.25


def soiling_ledger(daily_rain: DataFrame, stretch_days: int = STRETCH_DAYS) -> DataFrame:
    """Daily soiling per site from ``(plant_id, date, rain_mm)`` with one row per day of the ledger."""
    first_day = daily_rain.groupBy("plant_id").agg(F.min("date").alias("_first_day"))
    days = daily_rain.join(first_day, "plant_id").withColumn("rain_mm", F.coalesce(F.col("rain_mm").cast("double"), F.lit(0.0)))
    rain, cleaned = F.col("rain_mm"), (F.datediff("date", "_first_day") + 1) % CLEANING_EVERY_DAYS == 0
    gain = F.when(F.month("date").isin(*MONSOON_MONTHS), MONSOON_GAIN).otherwise(DRY_GAIN)
    heavy, moderate = rain >= HEAVY_RAIN_MM, (rain >= MODERATE_RAIN_MM) & (rain < HEAVY_RAIN_MM)
    change = F.when(heavy, SOILING_AFTER_HEAVY).when(moderate, -MODERATE_WASH).when(rain >= LIGHT_RAIN_MM, LIGHT_RAIN_GAIN).otherwise(gain)
    cleaning = F.when(cleaned, CLEANING_GAIN).otherwise(0.0)
    low = F.when(moderate, F.greatest(MODERATE_FLOOR - cleaning, F.lit(0.0))).otherwise(0.0)
    rule = step_of(F.when(heavy, 0.0).otherwise(1.0), change - cleaning, low, SOILING_MAX, F.lit(None))
    days = days.withColumn("_rule", rule)
    step = F.col("_rule").withField("first", after(F.lit(SOILING_START), F.col("_rule")))
    ledger = follow(days, step, "soiling", ["rain_mm"], order="date", stretch_days=stretch_days)
    day_before = ledger.select("plant_id", F.date_add("date", 1).alias("date"), F.col("soiling").alias("_seen"))
    return ledger.join(day_before, ["plant_id", "date"], "left").select(
        "plant_id", "date", "rain_mm", "soiling", F.coalesce("_seen", F.lit(SOILING_START)).alias("soiling_seen"))
