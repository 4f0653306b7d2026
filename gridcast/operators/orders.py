"""Orders that hold for a span of time: the least cap in force at a row, and sums over the rows of each order.

The whole days of an order are covered by few blocks of days, each a power of two long and aligned to its length.
An order of any length, open-ended ones included, takes at most two blocks of each length, and every day lies in
exactly one of them.  Only on its first and last day is an order compared with single rows.

Orders have order_id, plant_id, starts_at, ends_at (NULL: no end) and cap_mw, and hold from starts_at until before ends_at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days count from 0001-01-01, so that none is negative; 2 to the power of LEVELS days reach beyond the year 9999.
FIRST_DAY = -719_162
LEVELS = 22


def day_number(time: Column) -> Column:
    return F.unix_date(F.to_date(time)) - FIRST_DAY


def _is_midnight(time: Column) -> Column:
    return time == F.to_date(time).cast("timestamp_ntz")


def day_blocks(orders: DataFrame) -> DataFrame:
    """order_id, plant_id, cap_mw, level and block: the blocks of 2 ** level days that make up an order's whole days."""
    start = day_number(F.col("starts_at")) + F.when(_is_midnight(F.col("starts_at")), 0).otherwise(1)
    end = F.coalesce(day_number(F.col("ends_at")), F.lit(1 << LEVELS))
    spans = orders.select("order_id", "plant_id", "cap_mw", start.alias("_start"), end.alias("_end"),
                          F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    size = F.pow(F.lit(2), "level")
    low, high = F.ceil(F.col("_start") / size), F.floor(F.col("_end") / size)
    # A block that is not half of a longer one inside the span stands for itself.
    edges = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    return (spans.where(low < high).withColumn("block", F.explode(F.array_compact(edges)))
            .select("order_id", "plant_id", "cap_mw", "level", "block"))


def in_blocks(days: DataFrame) -> DataFrame:
    """Each row of ``days`` (with ``_day``) once for every block that holds its day."""
    return (days.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
            .withColumn("block", F.floor(F.col("_day") / F.pow(F.lit(2), "level"))))


def edge_hits(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """``rows`` (with ``_day``) paired with the orders in force that began or end within their day: adds order_id and cap_mw."""
    ends = F.array_distinct(F.array_compact(F.array(
        F.when(~_is_midnight(F.col("starts_at")), day_number(F.col("starts_at"))),
        F.when(~_is_midnight(F.col("ends_at")), day_number(F.col("ends_at"))))))
    edges = orders.select("order_id", "plant_id", "cap_mw", "starts_at", "ends_at", F.explode(ends).alias("_day"))
    in_force = (F.col("timestamp") >= F.col("starts_at")) & (F.col("ends_at").isNull() | (F.col("timestamp") < F.col("ends_at")))
    return rows.join(edges, ["plant_id", "_day"]).where(in_force).drop("starts_at", "ends_at")


def with_least_cap(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Add cap_mw_applied, the least cap in force at each row's plant_id and timestamp (NULL: none)."""
    rows = rows.withColumn("_day", day_number(F.col("timestamp")))
    days = in_blocks(rows.select("plant_id", "_day").distinct())
    by_day = (days.join(day_blocks(orders), ["plant_id", "level", "block"])
              .groupBy("plant_id", "_day").agg(F.min("cap_mw").alias("_day_cap")))
    by_time = (edge_hits(rows.select("plant_id", "timestamp", "_day"), orders)
               .groupBy("plant_id", "timestamp").agg(F.min("cap_mw").alias("_edge_cap")))
    return (rows.join(by_day, ["plant_id", "_day"], "left").join(by_time, ["plant_id", "timestamp"], "left")
            .withColumn("cap_mw_applied", F.least("_day_cap", "_edge_cap")).drop("_day", "_day_cap", "_edge_cap"))


def order_totals(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """order_id, covered_rows and lost_mwh of orders with rows; an order loses ``lost`` where its cap is the one applied.

    ``rows`` come from :func:`with_least_cap`.  Sums per block of days serve all orders, so long orders never meet single rows.
    """
    held = rows.where(F.col("cap_mw_applied").isNotNull()).withColumn("_day", day_number(F.col("timestamp")))
    sums = [F.sum("_n").alias("_n"), F.sum("lost").alias("lost")]
    daily = held.groupBy("plant_id", "_day", "cap_mw_applied").agg(F.count("*").alias("_n"), F.sum("lost").alias("lost"))
    blocks = in_blocks(daily).groupBy("plant_id", "level", "block", "cap_mw_applied").agg(*sums)
    columns = ["order_id", "cap_mw", "cap_mw_applied", "_n", "lost"]
    whole = blocks.join(day_blocks(orders), ["plant_id", "level", "block"]).select(*columns)
    edge = edge_hits(held.withColumn("_n", F.lit(1).cast("long")), orders).select(*columns)
    binding = F.when(F.col("cap_mw") == F.col("cap_mw_applied"), F.col("lost"))
    return (whole.unionByName(edge).groupBy("order_id")
            .agg(F.sum("_n").alias("covered_rows"), F.coalesce(F.sum(binding), F.lit(0.0)).alias("lost_mwh")))
