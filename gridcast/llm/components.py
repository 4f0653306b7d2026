"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) of every node in ``links`` (a, b).

    Links are turned into stars around ever smaller nodes until nothing changes,
    which takes few rounds even for long chains.  Every round is a grouped
    minimum and a merge join, written to the shared folder; no table passes the driver.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges, seen = cut_lineage(both), None
    while True:
        # Larger neighbours move to the smallest node around.
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("m"))
        large = edges.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # A node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).where("a <> b").distinct())
        stars = cut_lineage(small)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(stars.select("b", "b")).distinct())
        seen = now
        edges = stars.union(stars.select("b", "a"))
