"""Latest dispatch-board revisions from merged blocks of batches."""

from __future__ import annotations

import tempfile

from gridcast.plans import grid
from gridcast.streaming import grid as grid_stream
from tests.compare import assert_same_rows
from tests.test_streams_and_laws import split_file


def test_blocks_lost_in_a_crash_are_made_up_for_until_the_replay(spark, medium, monkeypatch):
    source = split_file(f"{medium}/grid_pages.parquet", "grid_pages", 4)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = grid.latest_per_site_time(grid.grid_state_extract(spark, medium)).select(*grid_stream.LATEST_COLUMNS).toPandas()
    merge = grid_stream.merge_blocks
    # The fourth batch ends before its blocks are written.
    monkeypatch.setattr(grid_stream, "merge_blocks", lambda s, folder, k: None if k == 3 else merge(s, folder, k))
    grid_stream.run_grid_stream(spark, source, work)
    assert len(grid_stream.latest_paths(spark, work)) == 3
    assert_same_rows(grid_stream.latest_revisions(spark, work).select(*grid_stream.LATEST_COLUMNS).toPandas(), expected)

    monkeypatch.undo()
    grid_stream.process_batch(spark.read.parquet(f"{source}/grid_pages-003.parquet"), 3, work)
    assert len(grid_stream.latest_paths(spark, work)) == 1
    assert_same_rows(grid_stream.latest_revisions(spark, work).select(*grid_stream.LATEST_COLUMNS).toPandas(), expected)
