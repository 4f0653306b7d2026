"""Retraining after ingest: one training at a time, requests met together, and models that are complete or not there."""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

import pytest
from gridcast.plans import models

DAYS = 2


@pytest.mark.parametrize(("first", "last", "expected"), [
    ("2022-01-01", "2023-12-31", [("2023-08-31", "2023-10-31"), ("2023-09-30", "2023-11-30"), ("2023-10-31", "2023-12-31")]),
    ("2025-07-02", "2025-09-30", [("2025-07-30", "2025-09-30")]),
])
def test_folds_by_calendar_months(spark, first, last, expected):
    rows = spark.createDataFrame([(dt.datetime.fromisoformat(x),) for x in (first, last)], "timestamp timestamp_ntz")
    found = models.fold_table(rows).orderBy("fold").collect()
    assert [(str(r.val_start.date()), str(r.val_end.date())) for r in found] == expected
