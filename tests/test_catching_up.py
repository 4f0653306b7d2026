"""Streams that catch up with a stored table take many of its files in one batch."""

from __future__ import annotations

import os
import tempfile

from gridcast.plans import grid
from gridcast.sources.tables import folder_names
from gridcast.sources.telemetry import load_scada
from gridcast.streaming import grid as grid_stream
from tests.compare import assert_same_rows
from tests.test_streams_and_laws import split_file


def folder_with(root: str, name: str, others: tuple[str, ...] = ()) -> str:
    """A folder of tables in which ``name`` has four files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.symlink(split_file(f"{root}/{name}.parquet", name, 4), f"{folder}/{name}.parquet")
    for other in others:
        os.symlink(f"{root}/{other}.parquet", f"{folder}/{other}.parquet")
    return folder


def test_pages_of_many_files_come_in_one_batch(spark, small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = grid_stream.grid_scrape_stream(spark, folder_with(small, "grid_pages"), work).toPandas()
    expected = grid.latest_per_site_time(grid.grid_state_extract(spark, small)).select(*grid_stream.LATEST_COLUMNS)
    assert_same_rows(found, expected.toPandas())
    assert [n for n in folder_names(spark, f"{work}/state") if n.startswith("batch=")] == ["batch=0"]
