"""Each job with a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from gridcast.plans import grid, irradiance, store, telemetry, weather
from gridcast.plans.sql import statements
from tests.compare import assert_same_rows, duck_query

MODULES = [telemetry, store, grid, irradiance, weather]


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(statements()))
@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_job_matches_statement(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    expected = duck_query(folder, statements()[name])
    actual = job(name)(spark, folder).toPandas()
    assert_same_rows(actual, expected)
