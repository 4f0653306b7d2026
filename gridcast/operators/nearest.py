"""Means over the rows whose input is nearest to a wanted one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators import series as S
from gridcast.session import cut_lineage


def mean_of_nearest(samples: DataFrame, wanted: DataFrame, k: int = 5) -> DataFrame:
    """plant_id, x and ``mean``: the mean value of the ``k`` samples (plant_id, x, value) nearest to each x of ``wanted``.

    Distances are rounded to two places; all samples that tie with the k-th count too, and all samples if a plant has fewer.
    Equal inputs are added up first.  Ranks of the distinct inputs then lead to the k nearest on either side, which
    give the k-th distance, and samples at just that distance are looked up by their hundredth.
    """
    def hundredth(x: Column) -> Column:
        return F.floor(x * 100)

    known = samples.groupBy("plant_id", "x").agg(F.count("*").alias("n"), F.sum("value").alias("total"), F.lit(1.0).alias("rank"))
    points = known.join(wanted.select("plant_id", "x", F.lit(True).alias("wanted")).distinct(), ["plant_id", "x"], "full")
    ranked = cut_lineage(S.running_sum(S.index_series(points, order="x"), ["rank"])
                         .select("plant_id", "x", "n", "total", "wanted", F.col("_cum_rank").cast("long").alias("place")))
    held = ranked.where("n is not null").select("plant_id", F.col("x").alias("at"), "n", "total", "place")
    near = ranked.where("wanted").select("plant_id", "x", F.explode(F.sequence(F.col("place") - (k - 1), F.col("place") + k)).alias("place"))
    away = F.round(F.abs(F.col("x") - F.col("at")), 2)
    found = (near.join(held, ["plant_id", "place"]).groupBy("plant_id", "x")
             .agg(F.array_sort(F.collect_list(F.struct(away.alias("away"), "n", "total"))).alias("near")))
    # Up to 2k entries: go outwards until k samples are reached.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("edge"))
    edge = F.aggregate("near", start, lambda so_far, s: F.when(so_far["n"] >= k, so_far).otherwise(
        F.struct((so_far["n"] + s["n"]).alias("n"), s["away"].alias("edge"))))["edge"]
    found = cut_lineage(found.withColumn("edge", edge))
    inner = (found.select("plant_id", "x", "edge", F.explode("near").alias("s")).where("s.away < edge")
             .select("plant_id", "x", "s.n", "s.total"))
    rims = F.array_distinct(F.flatten(F.array(*[F.sequence(hundredth(F.col("x") + side * F.col("edge")) - 1, hundredth(F.col("x") + side * F.col("edge")) + 1)
                                                for side in (-1, 1)])))
    tied = (found.select("plant_id", "x", "edge", F.explode(rims).alias("hundredth"))
            .join(held.withColumn("hundredth", hundredth(F.col("at"))), ["plant_id", "hundredth"]).where(away == F.col("edge"))
            .select("plant_id", "x", "n", "total"))
    return inner.unionByName(tied).groupBy("plant_id", "x").agg((F.sum("total") / F.sum("n")).alias("mean"))
