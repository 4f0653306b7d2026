"""Ordered per-plant series that stay balanced when one plant holds a large share of rows.

A plain ``Window.partitionBy("plant_id").orderBy("timestamp")`` sends every row
of a plant to one task.  When one plant holds a third of a 100 TB table that
task cannot finish.  Instead:

1. :func:`index_series` gives every row its 0-based position ``_idx`` in the
   plant's series.  It sorts with ``repartitionByRange`` (sampled range
   boundaries split a hot plant across many tasks), numbers rows inside each
   sorted partition, and adds per-(plant, partition) offsets from a tiny
   table whose size is bounded by partitions + plants.
2. ``_chunk = _idx div chunk_rows`` cuts each series into bounded pieces.
   :func:`with_halo` copies the last ``before`` rows of a chunk into the next
   one (and the first ``after`` rows into the previous one), so row-frame
   windows such as lags and rolling means are exact inside
   ``Window.partitionBy(plant, _chunk)``.
3. :func:`nearest_non_null` finds the previous and next non-NULL value of a
   column at any distance: inside a chunk with running ``last(ignorenulls)``,
   across chunks through a per-chunk summary carried along the plant.

Series ordered by time need no sorted numbering first.  :func:`with_stretch` cuts them into fixed
stretches of time, so one shuffle by plant and stretch serves every ordered step that keeps the
column, and :func:`index_gaps` and :func:`neighbour_times` add what lies beyond a stretch from a
summary with one row per plant and stretch.

Chunks are short enough for windows to stay in memory, and a plant with many rows
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import cut_lineage

# So many rows, and those copied from the neighbouring chunk, fit the buffer that Spark keeps for a window without sorting them to disk.
DEFAULT_CHUNK_ROWS = 4_000
IDX = "_idx"
CHUNK = "_chunk"
OWN = "_own"
STRETCH = "_stretch"
# Quarter-hourly rows of so many days fit the buffer that Spark keeps for a window without sorting them to disk.
STRETCH_DAYS = 42
# So many wide rows are sorted in a fraction of a task's memory.
ROWS_PER_TASK = 100_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Shuffle about ``rows`` rows by ``keys`` into tasks that sort them in memory.

    Without a number of tasks Spark goes by compressed bytes; well compressed series then end up in tasks that sort on disk.
    """
    return df.repartition(1 + rows // ROWS_PER_TASK, *keys)


def index_series(df: DataFrame, key: str = "plant_id", order: str | list[str] = "timestamp",
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``_idx`` (position in the key's series by ``order``) and ``_chunk``.

    ``(key, *order)`` must be unique.  The result is deterministic: range
    boundaries come from a seeded sample and rows are unique in sort order.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    ranged = df.repartitionByRange(key, *order_cols).sortWithinPartitions(key, *order_cols)
    # Partition ids and in-partition positions are materialized once: both the
    # offsets table and the rows read them, and a checkpoint in the shared folder
    # keeps them stable if an executor is lost.
    tagged = cut_lineage(ranged.withColumns({"_pid": F.spark_partition_id(),
                                             "_mid": F.monotonically_increasing_id()}))
    spans = tagged.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # ``spans`` has at most (partitions + distinct keys) rows, so the series itself is not shuffled for it.
    joined = tagged.join(F.broadcast(spans.select(key, "_pid", "_off", "_m0")), [key, "_pid"])
    idx = (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("long")
    return (joined.withColumn(IDX, idx)
            .withColumn(CHUNK, F.floor(F.col(IDX) / F.lit(chunk_rows)).cast("long"))
            .drop("_pid", "_mid", "_m0", "_off"))


def with_halo(df: DataFrame, before: int = 0, after: int = 0,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Copy boundary rows into neighbouring chunks; ``_own`` marks the original rows.

    A row is copied into every later chunk whose first ``before`` preceding
    rows include it (and every earlier chunk whose ``after`` following rows
    include it), so look-backs longer than a chunk stay exact.
    """
    idx, chunk = F.col(IDX), F.col(CHUNK)
    parts = [df.withColumn(OWN, F.lit(True))]
    for k in range(1, -(-before // chunk_rows) + 1 if before else 1):
        parts.append(df.where(idx >= (chunk + k) * chunk_rows - before)
                     .withColumn(CHUNK, chunk + k).withColumn(OWN, F.lit(False)))
    for k in range(1, -(-after // chunk_rows) + 1 if after else 1):
        parts.append(df.where((chunk >= k) & (idx < (chunk - k + 1) * chunk_rows + after))
                     .withColumn(CHUNK, chunk - k).withColumn(OWN, F.lit(False)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def series_window(key: str = "plant_id", descending: bool = False) -> Window:
    order = F.col(IDX).desc() if descending else F.col(IDX)
    return Window.partitionBy(key, CHUNK).orderBy(order)


def own_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(OWN)).drop(OWN)


def drop_index(df: DataFrame) -> DataFrame:
    return df.drop(IDX, CHUNK, OWN)


def lagged(df: DataFrame, exprs: dict[str, Column], max_lag: int, key: str = "plant_id",
           chunk_rows: int = DEFAULT_CHUNK_ROWS, lead: int = 0) -> DataFrame:
    """Evaluate window ``exprs`` over an indexed series with enough halo rows.

    ``exprs`` are built with :func:`series_window`; they may look back up to
    ``max_lag`` rows and forward up to ``lead`` rows.
    """
    halo = with_halo(df, before=max_lag, after=lead, chunk_rows=chunk_rows)
    return own_rows(spread(halo, df.count(), key, CHUNK).withColumns(exprs))


def nearest_non_null(df: DataFrame, columns: list[str], key: str = "plant_id") -> DataFrame:
    """For each column ``c`` add ``_prev_c`` and ``_next_c``: struct(i, v) of the nearest
    non-NULL value at or before / at or after the row (NULL when there is none)."""
    fwd = series_window(key).rowsBetween(Window.unboundedPreceding, 0)
    bwd = series_window(key, descending=True).rowsBetween(Window.unboundedPreceding, 0)

    def point(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.col(IDX).alias("i"), F.col(c).alias("v")))

    local = df.withColumns({f"_prev_{c}": F.last(point(c), ignorenulls=True).over(fwd) for c in columns})
    local = local.withColumns({f"_next_{c}": F.last(point(c), ignorenulls=True).over(bwd) for c in columns})

    # Per-chunk summary: last and first non-NULL of every column, carried across chunks.
    aggs = []
    for c in columns:
        order = F.when(F.col(c).isNotNull(), F.col(IDX))
        aggs.append(F.max_by(point(c), order).alias(f"_last_{c}"))
        aggs.append(F.min_by(point(c), order).alias(f"_first_{c}"))
    summary = df.groupBy(key, CHUNK).agg(*aggs)
    up = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(key).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        key, CHUNK,
        *[F.last(f"_last_{c}", ignorenulls=True).over(up).alias(f"_cp_{c}") for c in columns],
        *[F.last(f"_first_{c}", ignorenulls=True).over(down).alias(f"_cn_{c}") for c in columns],
    )
    # ``carry`` has one row per (plant, chunk); AQE broadcasts it when its measured size allows.
    out = local.join(carry, [key, CHUNK], "left")
    out = out.withColumns({f"_prev_{c}": F.coalesce(f"_prev_{c}", f"_cp_{c}") for c in columns})
    out = out.withColumns({f"_next_{c}": F.coalesce(f"_next_{c}", f"_cn_{c}") for c in columns})
    return out.drop(*[f"_cp_{c}" for c in columns], *[f"_cn_{c}" for c in columns])


def running_sum(df: DataFrame, columns: list[str], key: str = "plant_id") -> DataFrame:
    """Add ``_cum_c``: running sum of ``c`` (NULL as 0) up to and including the row."""
    w = series_window(key).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumns({f"_cum_{c}": F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(w) for c in columns})
    totals = df.groupBy(key, CHUNK).agg(*[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(f"_t_{c}")
                                         for c in columns])
    up = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(key, CHUNK, *[F.coalesce(F.sum(f"_t_{c}").over(up), F.lit(0.0)).alias(f"_o_{c}")
                                        for c in columns])
    out = local.join(carry, [key, CHUNK], "left")
    out = out.withColumns({f"_cum_{c}": F.col(f"_cum_{c}") + F.col(f"_o_{c}") for c in columns})
    return out.drop(*[f"_o_{c}" for c in columns])


def with_stretch(df: DataFrame, days: int = STRETCH_DAYS) -> DataFrame:
    """Add ``_stretch``, the number of the stretch of ``days`` that holds the row's timestamp; rows without one come first."""
    if STRETCH in df.columns:
        return df
    number = F.floor(F.unix_date(F.to_date("timestamp")) / days).cast("long")
    return df.withColumn(STRETCH, F.coalesce(number, F.lit(-(1 << 40))))


def _stretch_window(key: str, descending: bool = False) -> Window:
    return Window.partitionBy(key, STRETCH).orderBy(F.col("timestamp").desc() if descending else F.col("timestamp"))


def neighbour_times(df: DataFrame, key: str = "plant_id") -> DataFrame:
    """Add ``_prev`` and ``_next``, the timestamps of the rows before and after in the key's series.

    ``(key, timestamp)`` must be unique.  The rows are written once, as several steps read them.
    """
    w = _stretch_window(key)
    local = cut_lineage(with_stretch(df).withColumns({"_prev": F.lag("timestamp").over(w), "_next": F.lead("timestamp").over(w)}))
    along = Window.partitionBy(key).orderBy(STRETCH)
    ends = (local.groupBy(key, STRETCH).agg(F.min("timestamp").alias("_a"), F.max("timestamp").alias("_b"))
            .select(key, STRETCH, F.lag("_b").over(along).alias("_before"), F.lead("_a").over(along).alias("_after")))
    return (local.join(F.broadcast(ends), [key, STRETCH])
            .withColumns({"_prev": F.coalesce("_prev", "_before"), "_next": F.coalesce("_next", "_after")})
            .drop("_before", "_after", STRETCH))


def index_gaps(df: DataFrame, columns: list[str], key: str = "plant_id") -> DataFrame:
    """Add ``_idx`` (position in the key's series) and, where a column ``c`` is NULL, ``_prev_c`` and ``_next_c``:
    struct(i, v) of the nearest non-NULL values around the row.

    ``(key, timestamp)`` must be unique.  Values are searched for inside stretches of time, before the rows are
    written once; those beyond a stretch come from its neighbours' first and last values.
    """
    up = _stretch_window(key)
    down = _stretch_window(key, descending=True).rowsBetween(Window.unboundedPreceding, 0)

    def point(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.col(IDX).alias("i"), F.col(c).alias("v")))

    def around(c: str, window: Window) -> Column:
        at = F.last(F.when(F.col(c).isNotNull(), F.col(IDX)), ignorenulls=True).over(window)
        return F.when(F.col(c).isNull() & at.isNotNull(), F.struct(at.alias("i"), F.last(c, ignorenulls=True).over(window).alias("v")))

    local = with_stretch(df).withColumn(IDX, F.row_number().over(up).cast("long") - 1)
    local = local.withColumns({f"_prev_{c}": around(c, up.rowsBetween(Window.unboundedPreceding, 0)) for c in columns})
    local = local.withColumn("_end", F.lead(F.lit(True)).over(up).isNull())
    local = cut_lineage(local.withColumns({f"_next_{c}": around(c, down) for c in columns}))

    def moved(p: Column, by: str = "_off") -> Column:
        return F.when(p.isNotNull(), F.struct((p["i"] + F.col(by)).alias("i"), p["v"].alias("v")))

    # The last row of a stretch knows the last value at or before it, the first row the first one at or after it.
    start, end = F.col(IDX) == 0, F.col("_end")
    ends = {}
    for c in columns:
        ends |= {f"_last_{c}": F.first(F.when(end, F.coalesce(point(c), f"_prev_{c}")), ignorenulls=True),
                 f"_first_{c}": F.first(F.when(start, F.coalesce(point(c), f"_next_{c}")), ignorenulls=True)}
    summary = local.where(start | end).groupBy(key, STRETCH).agg((F.max(IDX) + 1).alias("_n"), *[v.alias(k) for k, v in ends.items()])
    before = Window.partitionBy(key).orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy(F.col(STRETCH).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    summary = summary.withColumns({k: moved(F.col(k)) for k in ends})
    # One row per plant and stretch, read again by every later pass over the series.
    carry = cut_lineage(summary.select(key, STRETCH, "_off",
                                       *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_cp_{c}") for c in columns],
                                       *[F.last(f"_first_{c}", ignorenulls=True).over(after).alias(f"_cn_{c}") for c in columns]))
    out = local.join(F.broadcast(carry), [key, STRETCH])
    out = out.withColumns({f"_prev_{c}": F.coalesce(moved(F.col(f"_prev_{c}")), f"_cp_{c}") for c in columns}
                          | {f"_next_{c}": F.coalesce(moved(F.col(f"_next_{c}")), f"_cn_{c}") for c in columns})
    return (out.withColumn(IDX, F.col(IDX) + F.col("_off"))
            .drop("_off", "_end", STRETCH, *[f"_cp_{c}" for c in columns], *[f"_cn_{c}" for c in columns]))


def time_buckets(df: DataFrame, ts: str, bucket_seconds: int, halo_seconds: int) -> DataFrame:
    """Cut series into fixed time buckets with a trailing halo for range frames.

    A row at time t belongs to bucket floor(t / bucket) and is copied into the
    next bucket when t lies within ``halo_seconds`` of its end, so a window
    ``(t - d, t]`` with d ≤ ``halo_seconds`` is complete inside
    ``Window.partitionBy(key, "_tb")``.  Requires halo ≤ bucket.
    """
    if halo_seconds > bucket_seconds:
        raise ValueError("halo longer than a bucket")
    epoch = epoch_seconds(F.col(ts))
    b = F.floor(epoch / F.lit(bucket_seconds)).cast("long")
    base = df.withColumns({"_tb": b, OWN: F.lit(True)})
    halo = (df.where(epoch - F.floor(epoch / F.lit(bucket_seconds)) * bucket_seconds
                     > bucket_seconds - halo_seconds)
            .withColumns({"_tb": b + 1, OWN: F.lit(False)}))
    return base.unionByName(halo)


def epoch_seconds(ts: Column) -> Column:
    """Seconds (with fraction) since 1970-01-01 of a wall-clock timestamp.

    Computed on TIMESTAMP_NTZ, so the session time zone never changes it.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz")) / F.lit(1_000_000.0)


def quarter_hour(ts: Column) -> Column:
    """Start of the quarter hour that holds a wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), (F.floor(epoch_seconds(ts) / 900) * 15).cast("int"), F.lit(0))
