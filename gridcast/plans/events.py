"""Operations reports: forecast feed gaps, outages with lost energy, daily grid mix and measured power curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import solar as SF
from gridcast.operators import orders as O
from gridcast.operators import quality as Q
from gridcast.operators import resample as R
from gridcast.operators import series as S
from gridcast.plans import grid as G
from gridcast.plans import telemetry as TEL
from gridcast.plans import weather as WX
from gridcast.session import cut_lineage
from gridcast.sources.telemetry import load_nwp, load_scada


def _plus_minutes(start: Column, minutes: Column) -> Column:
    return start + F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))


def nwp_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and day, forecast slots without rows or with only NULL measures.

    Slots follow the plant's own step from its first row to the last time of any
    plant, so a feed that stopped early keeps showing.
    """
    nwp = load_nwp(spark, root).where(F.col("timestamp").isNotNull())
    steps = R.sampling_step(nwp).select("plant_id", F.greatest("step_minutes", F.lit(1)).alias("step_minutes"))
    last = nwp.agg(F.max("timestamp").alias("_last"))
    plants = (nwp.groupBy("plant_id").agg(F.min("timestamp").alias("_first")).join(steps, "plant_id")
              .withColumn("_one", F.lit(1)).join(last.withColumn("_one", F.lit(1)), "_one").drop("_one"))

    def slot(time: Column) -> Column:
        return F.floor((S.epoch_seconds(time) - S.epoch_seconds(F.col("_first"))) / (60 * F.col("step_minutes")))

    slots = plants.withColumn("_slot", F.explode(F.sequence(F.lit(0).cast("long"), slot(F.col("_last")))))
    known = F.coalesce(*[F.col(c) for c in R.NWP_MEASURES]).isNotNull()
    filled = (nwp.withColumn("_known", known).join(plants, "plant_id").withColumn("_slot", slot(F.col("timestamp")))
              .groupBy("plant_id", "_slot").agg(F.max("_known").alias("_known")))
    start = _plus_minutes(F.col("_first"), F.col("_slot") * F.col("step_minutes"))
    days = (slots.join(filled, ["plant_id", "_slot"], "left").groupBy("plant_id", F.to_date(start).alias("date"), "step_minutes")
            .agg(F.count("*").alias("expected_slots"), F.count_if(F.col("_known").isNull()).alias("missing_slots"),
                 F.count_if(~F.col("_known")).alias("null_slots")))
    hours = (F.col("missing_slots") + F.col("null_slots")) * F.col("step_minutes") / 60
    return days.select("plant_id", "date", "step_minutes", "expected_slots", "missing_slots", "null_slots",
                       hours.alias("gap_hours"), (hours > 0).alias("has_gap"))


def expected_power_slots(spark: SparkSession, root: str) -> DataFrame:
    """Weather-based power of every registry plant on the 15-minute grid."""
    rows = WX.wind_power_columns(WX.registry_rows(R.nwp_upsample(load_nwp(spark, root)), spark, root))
    solar = SF.ghi_baseline_power(F.col("ghi_wm2"), F.col("capacity_mw"))
    power = F.when(F.col("plant_type") == "wind", F.col("power_mw")).when(F.col("plant_type") == "solar", solar)
    return rows.select("plant_id", "timestamp", power.alias("power_mw"))


def energy_loss_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and date, the energy that the weather allowed, what was produced, and what took the rest.

    Quarter hours count where forecast weather and measured output are known.  An outage takes all that was not produced;
    otherwise orders take what lies above their cap, and other causes the rest, which is below zero if
    a plant gave more than expected.
    """
    limits = WX.load_plants(spark, root).select("plant_id", (1.05 * F.col("capacity_mw")).alias("_limit"))
    sound = F.when(F.col("generation_mw").between(0, F.col("_limit")), F.col("generation_mw"))
    slots = (load_scada(spark, root).join(limits, "plant_id").groupBy("plant_id", S.quarter_hour(F.col("timestamp")).alias("timestamp"))
             .agg(F.avg(sound).alias("_measured"), F.coalesce(F.max(F.col("availability_flag") == 0), F.lit(False)).alias("_down"))
             .withColumn("_measured", F.when(F.col("_down"), F.coalesce("_measured", F.lit(0.0))).otherwise(F.col("_measured"))))
    allowed = WX.curtailed(expected_power_slots(spark, root).where("power_mw is not null"), WX.valid_orders(spark, root))
    rows = allowed.join(slots.where("_measured is not null"), ["plant_id", "timestamp"])
    expected, measured, capped, down = (F.col(c) for c in ("power_mw", "_measured", "curtailed_mw", "_down"))

    def energy(power: Column) -> Column:
        return F.sum(power) * 0.25

    return rows.groupBy("plant_id", F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("slots"), energy(expected).alias("expected_mwh"), energy(measured).alias("measured_mwh"),
        energy(F.when(down, expected - measured).otherwise(0.0)).alias("outage_mwh"),
        energy(F.when(down, 0.0).otherwise(expected - capped)).alias("curtailment_mwh"),
        energy(F.when(down, 0.0).otherwise(capped - measured)).alias("other_mwh"))


def outage_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Each outage with its start, end, duration and the energy that the weather would have given.

    Only rows where a plant goes down or comes back are paired up; positions in
    the series give the number of rows between them.
    """
    rows = load_scada(spark, root).select("plant_id", "timestamp", Q.outage_flag(F.col("availability_flag")).alias("_down"))
    idx = S.index_series(rows.where(F.col("timestamp").isNotNull()))
    ends = idx.groupBy("plant_id").agg(F.max("timestamp").alias("_last"), F.max(S.IDX).alias("_last_i"))
    turns = (S.lagged(idx, {"_was": F.lag("_down", 1).over(S.series_window())}, max_lag=1)
             .where(F.col("_down") != F.coalesce("_was", F.lit(False))))
    next_turn = Window.partitionBy("plant_id").orderBy("timestamp")
    runs = (turns.withColumns({"ended_at": F.lead("timestamp").over(next_turn), "_end_i": F.lead(S.IDX).over(next_turn)})
            .where("_down").join(ends, "plant_id"))
    until = F.coalesce("ended_at", "_last")
    events = cut_lineage(runs.select(
        "plant_id", F.col("timestamp").alias("started_at"), "ended_at", until.alias("_until"),
        (F.coalesce("_end_i", F.col("_last_i") + 1) - F.col(S.IDX)).alias("down_rows"),
        ((S.epoch_seconds(until) - S.epoch_seconds(F.col("timestamp"))) / 60).alias("duration_min")))

    days = events.withColumn("_day", F.explode(F.sequence(F.to_date("started_at"), F.to_date("_until"))))
    slots = expected_power_slots(spark, root).withColumn("_day", F.to_date("timestamp"))
    within = (F.col("timestamp") >= F.col("started_at")) & (
        (F.col("timestamp") < F.col("ended_at")) | (F.col("ended_at").isNull() & (F.col("timestamp") <= F.col("_until"))))
    lost = (days.join(slots, ["plant_id", "_day"]).where(within).groupBy("plant_id", "started_at")
            .agg((F.sum("power_mw") * 0.25).alias("_lost")))
    registered = WX.load_plants(spark, root).select("plant_id", F.lit(0.0).alias("_none"))
    return (events.join(lost, ["plant_id", "started_at"], "left").join(registered, "plant_id", "left")
            .select("plant_id", "started_at", "ended_at", "down_rows", "duration_min",
                    F.coalesce("_lost", "_none").alias("lost_mwh")))


def site_time(text: Column) -> Column:
    """Wall-clock time of ``DD-MM-YYYY HH:MM:SS`` or ``DD/MM/YYYY HH:MM``, else NULL."""
    dashed = F.regexp_replace(text, r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}:\d{2}:\d{2})$", "$3-$2-$1 $4")
    slashed = F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})$", "$3-$2-$1 $4:00")
    return F.coalesce(*[F.when(t != text, t).try_cast("timestamp_ntz") for t in (dashed, slashed)])


def grid_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand, its peak, and wind and solar output with their share, from the latest reading of each site time."""
    readings = G.grid_state_extract(spark, root).withColumn("_at", site_time(F.trim("sldc_ts"))).where(F.col("_at").isNotNull())
    fields = F.struct("state_demand_mw", "wind_mw", "solar_mw", "total_generation_mw")
    latest = readings.groupBy("_at").agg(F.max_by(fields, "page_id").alias("r")).select("_at", "r.*")
    demand = F.when(F.col("state_demand_mw") > 0, F.col("state_demand_mw"))
    total = F.when(F.col("total_generation_mw") > 0, F.col("total_generation_mw"))
    green = F.when(total.isNotNull(), F.col("wind_mw") + F.col("solar_mw"))
    first_peak = F.when(demand.isNotNull(), F.struct(demand, -S.epoch_seconds(F.col("_at"))))
    return latest.groupBy(F.to_date("_at").alias("date")).agg(
        F.count("*").alias("readings"), F.avg(demand).alias("mean_demand_mw"), F.max(demand).alias("peak_demand_mw"),
        F.max_by("_at", first_peak).alias("peak_at"), F.avg("wind_mw").alias("mean_wind_mw"),
        F.avg("solar_mw").alias("mean_solar_mw"), F.try_divide(F.sum(green), F.sum(total)).alias("renewable_share"))


def measured_power_curve(spark: SparkSession, root: str, bin_ms: float = 0.5) -> DataFrame:
    """Measured share of capacity per wind plant and speed bin, without outages, anomalies and curtailed times."""
    plants = WX.load_plants(spark, root).where("type = 'wind'").select("plant_id", F.col("hub_height_m").alias("_hub"))
    rows = WX.wind_power_columns(Q.with_flags(TEL.merged(spark, root)).join(plants, "plant_id"), capacity="installed_capacity_mw")
    counted = cut_lineage(rows.where("generation_mw is not null and not isnan(generation_mw) and hub_speed_ms >= 0 "
                                     "and installed_capacity_mw > 0 and not is_outage and not is_anomaly")
                          .select("plant_id", "timestamp", "hub_speed_ms", "fraction",
                                  (F.col("generation_mw") / F.col("installed_capacity_mw")).alias("_share")))
    return (O.with_least_cap(counted, WX.valid_orders(spark, root)).where("cap_mw_applied is null")
            .groupBy("plant_id", (F.floor(F.col("hub_speed_ms") / bin_ms) * bin_ms).alias("bin_ms"))
            .agg(F.count("*").alias("n"), F.avg("hub_speed_ms").alias("mean_speed_ms"), F.avg("_share").alias("mean_share"),
                 F.median("_share").alias("median_share"), F.avg("fraction").alias("expected_share")))


# ----------------------------------------------------------------------------- wind resource

GAS_CONSTANT = 287.05


def fit_weibull(speeds: DataFrame, keys: list[str], rounds: int = 60) -> DataFrame:
    """``keys``, weibull_k and weibull_c: the likeliest shape and scale of each group of positive speeds ``v``.

    The shape is found by Newton's method.  Each round needs three sums per group, so no group is ever in one place.
    Speeds count as shares of the greatest, which keeps their powers small.  Groups of equal speeds have no fit.
    """
    top = speeds.groupBy(*keys).agg(F.max("v").alias("top"), F.min("v").alias("_least"), F.stddev_pop(F.log("v")).alias("_spread"),
                                    F.avg(F.log("v")).alias("_mean")).where("top > _least")
    logs = cut_lineage(speeds.join(top.select(*keys, "top"), keys).select(*keys, F.log(F.col("v") / F.col("top")).alias("_log")))
    fit = cut_lineage(top.select(*keys, "top", (F.col("_mean") - F.log("top")).alias("_mean"), (F.lit(1.28) / F.col("_spread")).alias("k")))
    for _ in range(rounds):
        power = F.exp(F.col("k") * F.col("_log"))
        sums = logs.join(fit, keys).groupBy(*keys, "top", "_mean", "k").agg(
            F.avg(power).alias("_s0"), F.avg(power * F.col("_log")).alias("_s1"), F.avg(power * F.col("_log") * F.col("_log")).alias("_s2"))
        tilt = F.col("_s1") / F.col("_s0")
        slope = F.col("_s2") / F.col("_s0") - tilt * tilt + 1 / (F.col("k") * F.col("k"))
        step = F.greatest(F.col("k") / 2, F.least(F.col("k") * 2, F.col("k") - (tilt - 1 / F.col("k") - F.col("_mean")) / slope))
        scale = F.col("top") * F.pow("_s0", 1 / F.col("k"))
        fit = cut_lineage(sums.select(*keys, "top", "_mean", step.alias("k"), scale.alias("c"), (F.abs(step / F.col("k") - 1)).alias("_moved")))
        if (fit.agg(F.max("_moved")).first()[0] or 0.0) < 1e-9:
            break
        fit = fit.drop("c", "_moved")
    return fit.select(*keys, F.col("k").alias("weibull_k"), F.col("c").alias("weibull_c"))


def wind_resource_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Per wind plant and month: speed at the hub, air density, power density of the wind and its Weibull parameters."""
    weather = load_nwp(spark, root).select("plant_id", "timestamp", "pressure_hpa", "temperature_c")
    rows = cut_lineage(WX.expected_wind_power(spark, root).where("hub_speed_ms >= 0").join(weather, ["plant_id", "timestamp"])
                       .select("plant_id", F.trunc(F.to_date("timestamp"), "month").alias("month"), F.col("hub_speed_ms").alias("v"),
                               (100 * F.col("pressure_hpa") / (GAS_CONSTANT * (F.col("temperature_c") + 273.15))).alias("density")))
    keys = ["plant_id", "month"]
    monthly = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("v").alias("mean_speed_ms"), F.avg("density").alias("air_density"),
                                      F.avg(0.5 * F.col("density") * F.pow("v", 3)).alias("power_density_wm2"))
    return monthly.join(fit_weibull(rows.where("v > 0"), keys), keys, "left")
