"""Jobs over long series: bounded tasks, narrow stored rows and trailing means against plain Python versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.operators import quality as Q
from gridcast.operators import series as S
from gridcast.plans import models, telemetry
from gridcast.sources.registry import load_plants
from tests.compare import assert_same_rows


def test_series_are_sorted_in_tasks_of_bounded_size(spark, small, monkeypatch):
    expected = telemetry.plf_rolling(spark, small).toPandas()
    monkeypatch.setattr(S, "ROWS_PER_TASK", 500)
    merged = telemetry.merged(spark, small)
    assert merged.rdd.getNumPartitions() > merged.count() // 500
    rolling = telemetry.plf_rolling(spark, small)
    assert rolling.rdd.getNumPartitions() > len(expected) // 500
    assert_same_rows(rolling.toPandas(), expected)


@pytest.mark.parametrize("days", [1, 42])
def test_gaps_are_filled_across_stretches(spark, days):
    values = [None, 1.0, None, None, 4.0, *[None] * 9, 9.0, None, None]
    rows = pd.DataFrame({"plant_id": "p", "timestamp": pd.date_range("2025-01-01", periods=len(values), freq="8h"), "v": values})
    series = spark.createDataFrame(rows).withColumns({"timestamp": F.col("timestamp").cast("timestamp_ntz"), "v": F.nanvl("v", F.lit(None).cast("double"))})
    found = S.index_gaps(S.with_stretch(series, days), ["v"]).orderBy("timestamp").collect()
    known = [i for i, v in enumerate(values) if v is not None]
    for i, row in enumerate(found):
        assert row["_idx"] == i
        if values[i] is None:
            before, after = [k for k in known if k < i], [k for k in known if k > i]
            assert row["_prev_v"] == ((before[-1], values[before[-1]]) if before else None)
            assert row["_next_v"] == ((after[0], values[after[0]]) if after else None)


def test_rows_for_baselines_hold_only_what_was_asked_for(spark, small):
    rows = models.load_rows(spark, small, "plant_id", "month", "plf_lag_1", lags=[1])
    assert set(rows.columns) == {"timestamp", "plf", "in_training", "plant_id", "month", "plf_lag_1"}
    assert_same_rows(rows.toPandas(), models.model_rows(spark, small).select(*rows.columns).toPandas())


def test_rolling_performance_equals_plain_version(spark, medium, monkeypatch):
    # Shorter frames than the usual ones, so that three weeks of data fill several buckets.
    monkeypatch.setattr(telemetry, "EFFICIENCY_DAYS", 2)
    monkeypatch.setattr(telemetry, "RATIO_DAYS", 5)
    dc = load_plants(spark, medium).toPandas().set_index("plant_id").dc_mw
    audit = Q.clean_split(telemetry.merged(spark, medium)).where("plant_type = 'solar'").select("plant_id", "timestamp", "generation_mw", "ghi_wm2").toPandas()
    expected = []
    for plant, own in audit.sort_values("timestamp").groupby("plant_id"):
        own = own.set_index("timestamp")
        shifted = own[["generation_mw", "ghi_wm2"]].shift(48)

        def ratio(days: int, least: int) -> pd.Series:
            frame = shifted.rolling(f"{days}D", min_periods=1)
            mean, n = frame.mean(), frame.count()
            return (mean.generation_mw / mean.ghi_wm2).where((n.min(axis=1) >= least) & (mean.ghi_wm2.abs() > 1e-9))

        share = (ratio(5, 10) / (dc.get(plant, np.nan) / 1000)).clip(0, 2)
        expected.append(pd.DataFrame({"plant_id": plant, "timestamp": own.index, "efficiency": ratio(2, 4).ffill().fillna(0).to_numpy(),
                                      "performance_ratio": share.ffill().fillna(0).to_numpy()}))
    assert_same_rows(telemetry.rolling_performance(spark, medium).toPandas(), pd.concat(expected))
