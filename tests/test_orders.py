"""Orders over long and odd spans against every pair of row and order, and the energy balance of plants."""

from __future__ import annotations

import numpy as np
import pandas as pd

from gridcast.operators import orders as O
from gridcast.plans import events as EV
from gridcast.plans import weather as WX
from gridcast.sources.telemetry import load_scada
from tests.compare import assert_same_rows

ORDER = "order_id long, plant_id string, starts_at timestamp_ntz, ends_at timestamp_ntz, cap_mw double"


def test_orders_of_any_length_meet_the_right_rows(spark):
    """Spans of minutes to decades, open ends, midnights, shared caps and days before 1970; made-up rows."""
    rng = np.random.default_rng(5)
    start = pd.Timestamp("1969-12-20")
    spans = [1, 30, 1440, 1440 * 2, 1440 * 33, 1440 * 4000]
    orders = []
    for k in range(120):
        begins = start + pd.Timedelta(minutes=int(rng.integers(0, 50 * 1440)) // (1440 if k % 5 == 0 else 1) * (1440 if k % 5 == 0 else 1))
        length = pd.Timedelta(minutes=int(rng.choice(spans)) * (1 if k % 3 else 2))
        orders.append((k, f"p{k % 3}", begins, None if k % 11 == 0 else begins + length, float(rng.integers(1, 30))))
    rows = [(f"p{p}", start + pd.Timedelta(minutes=90 * k), float(rng.integers(0, 9))) for p in range(4) for k in range(900)]
    table = spark.createDataFrame([(a, b, c.to_pydatetime(), d and d.to_pydatetime(), e) for a, b, c, d, e in orders], ORDER)
    given = spark.createDataFrame([(a, b.to_pydatetime(), c) for a, b, c in rows], "plant_id string, timestamp timestamp_ntz, lost double")

    caps, totals = [], {k: [0, 0.0] for k, *_ in orders}
    for plant, at, lost in rows:
        held = [(k, cap) for k, own, a, b, cap in orders if own == plant and a <= at and (b is None or at < b)]
        least = min((cap for _, cap in held), default=None)
        caps.append((plant, at, least))
        for k, cap in held:
            totals[k][0] += 1
            totals[k][1] += lost if cap == least else 0.0
    capped = O.with_least_cap(given, table)
    assert_same_rows(capped.toPandas(), pd.DataFrame(caps, columns=["plant_id", "timestamp", "cap_mw_applied"]))
    expected = pd.DataFrame([(k, n, lost) for k, (n, lost) in totals.items() if n], columns=["order_id", "covered_rows", "lost_mwh"])
    assert_same_rows(O.order_totals(capped, table).toPandas(), expected)
    assert O.with_least_cap(given, table.limit(0)).where("cap_mw_applied is not null").isEmpty()


def test_energy_balance_of_each_plant_and_day(spark, medium):
    plants = WX.load_plants(spark, medium).toPandas()[["plant_id", "capacity_mw"]]
    scada = load_scada(spark, medium).toPandas().merge(plants, on="plant_id")
    scada["timestamp"] = scada["timestamp"].dt.floor("15min")
    scada["measured"] = scada["generation_mw"].where((scada["generation_mw"] >= 0) & (scada["generation_mw"] <= 1.05 * scada["capacity_mw"]))
    scada["down"] = scada["availability_flag"] == 0
    slots = scada.groupby(["plant_id", "timestamp"]).agg(measured=("measured", "mean"), down=("down", "max")).reset_index()
    slots["measured"] = slots["measured"].where(slots["measured"].notna() | ~slots["down"], 0.0)
    rows = EV.expected_power_slots(spark, medium).toPandas().merge(slots, on=["plant_id", "timestamp"]).dropna(subset=["power_mw", "measured"])
    rows["capped"] = rows["power_mw"]
    for order in WX.valid_orders(spark, medium).toPandas().itertuples():
        held = (rows["plant_id"] == order.plant_id) & (rows["timestamp"] >= order.starts_at) & (
            pd.isna(order.ends_at) | (rows["timestamp"] < order.ends_at))
        rows.loc[held, "capped"] = np.minimum(rows["capped"][held], max(0.0, order.cap_mw))
    rows["date"] = rows["timestamp"].dt.date
    rows["expected_mwh"], rows["measured_mwh"] = rows["power_mw"] / 4, rows["measured"] / 4
    rows["outage_mwh"] = (rows["expected_mwh"] - rows["measured_mwh"]).where(rows["down"], 0.0)
    rows["curtailment_mwh"] = ((rows["power_mw"] - rows["capped"]) / 4).where(~rows["down"], 0.0)
    rows["other_mwh"] = ((rows["capped"] - rows["measured"]) / 4).where(~rows["down"], 0.0)
    energies = ["expected_mwh", "measured_mwh", "outage_mwh", "curtailment_mwh", "other_mwh"]
    groups = rows.groupby(["plant_id", "date"])
    expected = groups[energies].sum().assign(slots=groups.size()).reset_index()
    assert (expected["curtailment_mwh"] > 0).any() and (expected["outage_mwh"] > 0).any()
    assert_same_rows(EV.energy_loss_attribution(spark, medium).toPandas(), expected)
