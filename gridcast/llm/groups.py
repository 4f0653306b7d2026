"""Whole groups of rows for tasks that compare the members of a group with each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables in which no group is cut, from batches sorted by the key in their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        if held and held[-1].column(0)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1])])
            held = []
        held.append(batch.slice(cuts[-1] if len(cuts) else 0))
    if held:
        yield pa.Table.from_batches(held)


def deal_groups(rows: DataFrame, group: str, member: str | Column, weight: Column, limit: int) -> DataFrame:
    """``rows`` with ``tile``: tasks' shares of groups, such that any two members of a group meet in one.

    A group whose weights sum up to at most ``limit`` is one tile.  A heavier
    one is dealt into shares of about half of that by the hash of ``member``;
    each two shares make a tile, so its rows are repeated in all tiles of their share.
    """
    heavy = (rows.groupBy(group).agg(F.sum(weight).alias("_weight")).where(F.col("_weight") > limit)
             .select(group, F.ceil(F.col("_weight") * 2 / limit).cast("int").alias("_shares")))
    share = F.pmod(F.xxhash64(member), F.col("_shares")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_shares") - 1), lambda s: s != share)
    tiles = F.transform(others, lambda s: F.xxhash64(group, F.least(s, share), F.greatest(s, share)))
    return (rows.join(heavy, group, "left")
            .withColumn("tile", F.explode(F.when(F.col("_shares").isNull(), F.array(F.xxhash64(group))).otherwise(tiles)))
            .drop("_shares"))
