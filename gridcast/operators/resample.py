"""Sampling step, grid resampling, telemetry/forecast merge and as-of lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators import series as S
from gridcast.session import cut_lineage
from gridcast.sources.tables import ARRIVAL, latest_per_key
from gridcast.sources.telemetry import NWP_MEASURES, SCADA_COLUMNS

SLOT_SECONDS = 15 * 60
MERGED_COLUMNS = ["timestamp", "plant_id", "plant_type", "installed_capacity_mw", "generation_mw",
                  "availability_flag", "latitude", "longitude", "hub_height_m"] + NWP_MEASURES


def nwp_sequence(nwp: DataFrame) -> DataFrame:
    """Forecast rows, one per plant and time, with the previous and next timestamp of the same plant.

    Rows that still carry their arrival may repeat a key; the latest arrival wins.
    """
    rows = S.with_stretch(nwp.where(F.col("timestamp").isNotNull()))
    if ARRIVAL in nwp.columns:
        keys = ["plant_id", S.STRETCH, "timestamp"]
        rows = latest_per_key(S.spread(rows, nwp.count(), "plant_id", S.STRETCH), keys, ARRIVAL, keys + NWP_MEASURES)
    return S.neighbour_times(rows.select("plant_id", "timestamp", S.STRETCH, *NWP_MEASURES))


def step_from_sequence(seq: DataFrame) -> DataFrame:
    minutes = (S.epoch_seconds(F.col("timestamp")) - S.epoch_seconds(F.col("_prev"))) / 60
    counts = (seq.where(F.col("_prev").isNotNull())
              .select("plant_id", F.floor(minutes).cast("int").alias("step"))
              .groupBy("plant_id", "step").count())
    modal = counts.groupBy("plant_id").agg(
        F.min_by("step", F.struct(-F.col("count"), F.col("step"))).alias("step_minutes"))
    plants = seq.select("plant_id").distinct()
    return (plants.join(modal, "plant_id", "left")
            .select("plant_id", F.coalesce("step_minutes", F.lit(15)).cast("int").alias("step_minutes")))


def sampling_step(nwp: DataFrame) -> DataFrame:
    """Modal step in whole minutes between consecutive distinct timestamps per plant.

    Ties go to the smaller step; plants with fewer than two timestamps get 15.
    """
    times = nwp.select("plant_id", "timestamp").where(F.col("timestamp").isNotNull()).distinct()
    times = times.withColumns({m: F.lit(None).cast("double") for m in NWP_MEASURES})
    return step_from_sequence(nwp_sequence(times))


def upsample_from_sequence(seq: DataFrame, step_minutes: int = 15) -> DataFrame:
    first = seq.groupBy("plant_id").agg(F.min("timestamp").alias("_first"))
    rows = seq.join(F.broadcast(first), "plant_id")
    t = S.epoch_seconds(F.col("timestamp")) - S.epoch_seconds(F.col("_first"))
    nxt = S.epoch_seconds(F.col("_next")) - S.epoch_seconds(F.col("_first"))
    step = step_minutes * 60
    k0 = F.ceil(t / step)
    k1 = F.when(F.col("_next").isNull(), F.floor(t / step)).otherwise(F.ceil(nxt / step) - 1)
    slots = rows.where(k0 <= k1).withColumn("_k", F.explode(F.sequence(k0.cast("long"), k1.cast("long"))))
    ts = F.col("_first") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_k") * step_minutes, F.lit(0))
    return slots.select("plant_id", ts.alias("timestamp"), *NWP_MEASURES)


def nwp_upsample(nwp: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Slots every ``step_minutes`` from each plant's first to last timestamp, copying the latest row at or before.

    Each input row fans out to the slots up to the next input row, so the
    work is one ordered pass plus an ``explode``; no plant-wide window.
    """
    return upsample_from_sequence(nwp_sequence(nwp), step_minutes)


def forecasts_for_merge(nwp: DataFrame) -> DataFrame:
    """Forecast rows to merge: upsampled for plants sampled coarser than 15 minutes, else as given.

    One ordered pass over the forecasts serves both the step inference and the upsampling.
    """
    seq = nwp_sequence(nwp)
    coarse = F.broadcast(cut_lineage(step_from_sequence(seq).where(F.col("step_minutes") > 15).select("plant_id")))
    up = upsample_from_sequence(seq.join(coarse, "plant_id", "left_semi"))
    keep = seq.join(coarse, "plant_id", "left_anti").select("plant_id", "timestamp", *NWP_MEASURES)
    return up.unionByName(keep)


def scada_nwp_merge(scada: DataFrame, nwp: DataFrame, registry: DataFrame, keep_stretch: bool = False) -> DataFrame:
    """Every (plant_id, timestamp) of SCADA or forecasts with the columns of both.

    Both sides must be keyed, or carry the arrival of their rows, of which the latest wins.
    Plant attributes missing on a row (forecast-only rows, NULL telemetry
    fields) are filled from the registry.  Rows of both sides meet in one shuffle by
    plant and stretch of time, so a plant with many rows spreads over many tasks;
    ``keep_stretch`` keeps that column for later ordered steps, which then need no other shuffle.
    """
    measured = [c for c in SCADA_COLUMNS if c not in ("plant_id", "timestamp")]
    arrival = F.col(ARRIVAL) if ARRIVAL in scada.columns else F.lit(0)
    known = F.col("plant_id").isNotNull() & F.col("timestamp").isNotNull()
    left = scada.select("plant_id", "timestamp", F.struct(*measured).alias("_s"), arrival.alias("_order"), (~known).alias("_apart"))
    forecasts = forecasts_for_merge(nwp)
    right = forecasts.select("plant_id", "timestamp", F.struct(*NWP_MEASURES).alias("_f"), F.lit(False).alias("_apart"))
    both = S.with_stretch(left.unionByName(right, allowMissingColumns=True))
    both = S.spread(both, scada.count() + forecasts.count(), "plant_id", S.STRETCH)
    joined = (both.groupBy("plant_id", S.STRETCH, "timestamp", "_apart")
              .agg(F.max_by("_s", "_order").alias("_s"), F.first("_f", ignorenulls=True).alias("_f"))
              .select("plant_id", S.STRETCH, "timestamp", "_s.*", "_f.*"))
    reg = registry.select(
        "plant_id",
        F.lower(F.trim("type")).alias("_r_type"),
        (F.col("capacity_kw") / 1000.0).alias("_r_cap"),
        F.col("latitude").alias("_r_lat"),
        F.col("longitude").alias("_r_lon"),
        F.col("hub_height_m").alias("_r_hub"),
    )
    out = joined.join(F.broadcast(reg), "plant_id", "left").withColumns({
        "plant_type": F.coalesce("plant_type", "_r_type"),
        "installed_capacity_mw": F.coalesce("installed_capacity_mw", "_r_cap"),
        "latitude": F.coalesce("latitude", "_r_lat"),
        "longitude": F.coalesce("longitude", "_r_lon"),
        "hub_height_m": F.coalesce("hub_height_m", "_r_hub"),
    })
    return out.select(*MERGED_COLUMNS, *([S.STRETCH] if keep_stretch else []))


def interpolate_15min(weather: DataFrame, measures: list[str] = NWP_MEASURES, days: int = S.STRETCH_DAYS) -> DataFrame:
    """Per plant 15-minute grid from first to last timestamp, each measure linear in time
    between the nearest non-NULL neighbours, edges held flat.

    ``(plant_id, timestamp)`` must be unique.  Only the given rows are put in order, in stretches of ``days``;
    each then fans out to the slots up to the next one, so the many slots are neither shuffled nor sorted.
    """
    # The rows and the ends of their stretches both read the input; materialize it once.
    base = cut_lineage(S.with_stretch(weather.select("plant_id", "timestamp", *measures).where("timestamp is not null"), days))
    known = {m: F.when(F.col(m).isNotNull(), F.struct(S.epoch_seconds(F.col("timestamp")).alias("t"), F.col(m).alias("v"))) for m in measures}
    stretch = Window.partitionBy("plant_id", S.STRETCH)
    up, down = stretch.orderBy("timestamp"), stretch.orderBy(F.desc("timestamp"))
    so_far, later = up.rowsBetween(Window.unboundedPreceding, 0), down.rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumns({"_end": F.lead("timestamp").over(up)} | {f"_p_{m}": F.last(x, ignorenulls=True).over(so_far) for m, x in known.items()})
    rows = rows.withColumns({f"_n_{m}": F.last(x, ignorenulls=True).over(later) for m, x in known.items()}).drop(*measures)

    # What lies beyond a stretch comes from one row per plant and stretch.
    ends = base.groupBy("plant_id", S.STRETCH).agg(
        F.min("timestamp").alias("_start"), *[F.min(x).alias(f"_first_{m}") for m, x in known.items()], *[F.max(x).alias(f"_last_{m}") for m, x in known.items()])
    plant = Window.partitionBy("plant_id")
    before = plant.orderBy(S.STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    after = plant.orderBy(F.desc(S.STRETCH)).rowsBetween(Window.unboundedPreceding, -1)
    around = ends.select("plant_id", S.STRETCH, F.min("_start").over(plant).alias("_origin"), F.lead("_start").over(plant.orderBy(S.STRETCH)).alias("_following"),
                         *[F.last(f"_last_{m}", ignorenulls=True).over(before).alias(f"_before_{m}") for m in measures],
                         *[F.last(f"_first_{m}", ignorenulls=True).over(after).alias(f"_after_{m}") for m in measures])
    rows = rows.join(around, ["plant_id", S.STRETCH]).withColumns(
        {"_end": F.coalesce("_end", "_following")} | {f"_p_{m}": F.coalesce(f"_p_{m}", f"_before_{m}") for m in measures}
        | {f"_n_{m}": F.coalesce(f"_n_{m}", f"_after_{m}") for m in measures})

    rows = rows.withColumn("_zero", S.epoch_seconds(F.col("_origin")))

    def slot(time: str) -> Column:
        return (S.epoch_seconds(F.col(time)) - F.col("_zero")) / SLOT_SECONDS

    first = F.ceil(slot("timestamp"))
    last = F.when(F.col("_end").isNull(), F.floor(slot("timestamp"))).otherwise(F.ceil(slot("_end")) - 1)
    slots = rows.where(first <= last).withColumn("_k", F.explode(F.sequence(first, last)))
    slots = slots.withColumn("timestamp", F.col("_origin") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_k") * 15, F.lit(0)))
    t = F.col("_zero") + F.col("_k") * SLOT_SECONDS

    def value(m: str) -> Column:
        p, n = F.col(f"_p_{m}"), F.col(f"_n_{m}")
        linear = p["v"] + (n["v"] - p["v"]) * (t - p["t"]) / (n["t"] - p["t"])
        return F.when(p.isNull(), n["v"]).when(n.isNull() | (p["t"] == t), p["v"]).otherwise(linear)

    return slots.select("plant_id", "timestamp", *[value(m).alias(m) for m in measures])


def asof_backward(probes: DataFrame, history: DataFrame, measures: list[str],
                  chunk_rows: int = S.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """For each probe (plant_id, timestamp): the latest history row at or before it,
    else the plant's latest history row (``is_fallback``).

    Probes and history are unioned into one series per plant; the nearest
    history row is a running ``last(ignorenulls)`` over the indexed series, so
    no plant ever sits in one task and nothing is a range join.
    """
    h = history.select("plant_id", "timestamp", *measures).withColumn("_src", F.lit(0))
    p = probes.select("plant_id", "timestamp").distinct().withColumns(
        {m: F.lit(None).cast("double") for m in measures}).withColumn("_src", F.lit(1))
    both = h.unionByName(p)
    idx = S.index_series(both, order=["timestamp", "_src"], chunk_rows=chunk_rows)
    point = F.when(F.col("_src") == 0, F.struct(F.col("timestamp").alias("ts"),
                                                *[F.col(m).alias(m) for m in measures]))
    near = S.nearest_non_null(idx.withColumn("_h", point), ["_h"])
    latest = history.groupBy("plant_id").agg(
        F.max_by(F.struct(F.col("timestamp").alias("ts"), *[F.col(m).alias(m) for m in measures]),
                 "timestamp").alias("_last"))
    hit = near.where(F.col("_src") == 1).select("plant_id", "timestamp", F.col("_prev__h.v").alias("_hit"))
    out = hit.join(latest, "plant_id", "left")
    pick = F.coalesce("_hit", "_last")
    return out.select("plant_id", "timestamp", pick["ts"].alias("weather_time"),
                      F.col("_hit").isNull().alias("is_fallback"),
                      *[pick[m].alias(m) for m in measures])
