"""Operations reports against pandas versions of their definitions, and corrected edge cases."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from gridcast.functions.text import reason_text
from gridcast.operators import resample as R
from gridcast.plans import events as EV
from gridcast.plans import grid as G
from gridcast.plans import weather as WX
from gridcast.sources.telemetry import load_nwp, load_scada
from tests.compare import assert_same_rows


def test_nwp_feed_gaps(spark, small):
    nwp = load_nwp(spark, small).toPandas()
    steps = R.sampling_step(load_nwp(spark, small)).toPandas().set_index("plant_id")["step_minutes"]
    rows, last = [], nwp["timestamp"].max()
    for plant, own in nwp.groupby("plant_id"):
        step = max(1, int(steps[plant]))
        slots = pd.date_range(own["timestamp"].min(), last, freq=f"{step}min")
        known = own[R.NWP_MEASURES].notna().any(axis=1)
        at = pd.cut(own["timestamp"], [*slots, slots[-1] + pd.Timedelta(minutes=step)], right=False, labels=False)
        state = known.groupby(at).max().reindex(range(len(slots)))
        for day, part in state.groupby(slots.date):
            missing, null = int(part.isna().sum()), int(part.eq(False).sum())
            hours = (missing + null) * step / 60
            rows.append((plant, day, step, len(part), missing, null, hours, hours > 0))
    expected = pd.DataFrame(rows, columns=["plant_id", "date", "step_minutes", "expected_slots", "missing_slots", "null_slots",
                                           "gap_hours", "has_gap"])
    assert_same_rows(EV.nwp_feed_gaps(spark, small).toPandas(), expected)


def test_outage_event_log(spark, medium):
    scada = load_scada(spark, medium).toPandas().sort_values(["plant_id", "timestamp"])
    power = EV.expected_power_slots(spark, medium).toPandas()
    registered = set(WX.load_plants(spark, medium).toPandas()["plant_id"])
    rows = []
    for plant, own in scada.groupby("plant_id"):
        own, slots, run = own.reset_index(drop=True), power[power["plant_id"] == plant], []
        for i in range(len(own) + 1):
            if i < len(own) and own["availability_flag"][i] == 0:
                run.append(own["timestamp"][i])
            elif run:
                end = own["timestamp"][i] if i < len(own) else None
                within = (slots["timestamp"] >= run[0]) & (slots["timestamp"] < end if end is not None else slots["timestamp"] <= run[-1])
                lost = slots["power_mw"][within].sum() * 0.25 if plant in registered else None
                rows.append((plant, run[0], end, len(run), ((end or run[-1]) - run[0]).total_seconds() / 60, lost))
                run = []
    expected = pd.DataFrame(rows, columns=["plant_id", "started_at", "ended_at", "down_rows", "duration_min", "lost_mwh"])
    assert len(expected)
    assert_same_rows(EV.outage_event_log(spark, medium).toPandas(), expected)


def test_grid_daily_mix(spark, medium):
    pages = G.grid_state_extract(spark, medium).toPandas()
    pages["at"] = pd.to_datetime(pages["sldc_ts"], format="%d-%m-%Y %H:%M:%S", errors="coerce").fillna(
        pd.to_datetime(pages["sldc_ts"], format="%d/%m/%Y %H:%M", errors="coerce"))
    latest = pages.dropna(subset=["at"]).sort_values("page_id").groupby("at").tail(1).sort_values("at")
    rows = []
    for day, own in latest.groupby(latest["at"].dt.date):
        demand, made = own[own["state_demand_mw"] > 0], own[own["total_generation_mw"] > 0]
        peak = demand.loc[demand["state_demand_mw"].idxmax()] if len(demand) else {"state_demand_mw": None, "at": None}
        rows.append((day, len(own), demand["state_demand_mw"].mean(), peak["state_demand_mw"], peak["at"], own["wind_mw"].mean(),
                     own["solar_mw"].mean(), (made["wind_mw"] + made["solar_mw"]).sum() / made["total_generation_mw"].sum() if len(made) else None))
    expected = pd.DataFrame(rows, columns=["date", "readings", "mean_demand_mw", "peak_demand_mw", "peak_at", "mean_wind_mw",
                                           "mean_solar_mw", "renewable_share"])
    assert_same_rows(EV.grid_daily_mix(spark, medium).toPandas(), expected)


def test_measured_power_curve_laws(spark, medium):
    curve = EV.measured_power_curve(spark, medium).toPandas()
    assert len(curve) and not curve.duplicated(["plant_id", "bin_ms"]).any()
    assert ((curve["mean_speed_ms"] >= curve["bin_ms"]) & (curve["mean_speed_ms"] < curve["bin_ms"] + 0.5)).all()
    assert curve["expected_share"].between(0, 1).all() and curve["mean_share"].between(0, 1.05).all()


def test_clear_sky_without_irradiance_names_the_clouds(spark):
    row = spark.range(1).select(reason_text(F.lit("clear"), F.lit(None).cast("double"), F.lit(4.0), F.lit(None).cast("double"))).first()
    assert row[0] == "Clear sky with cloud cover at 4%"


def test_missing_winds_fall_back_to_the_defaulted_speed(spark, medium):
    rows = WX.weather_normalize(spark, medium)
    assert rows.where("wind_speed_80m is null or wind_speed_120m is null").isEmpty()
