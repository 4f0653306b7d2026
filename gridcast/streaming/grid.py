"""Dispatch-board pages as a stream: extract readings, log fetches, keep the latest revision per site time.

Every micro-batch writes its state, zone and station readings and its log rows
into folders named after the batch id.  A replay overwrites only its own batch, so
it adds nothing twice and a crash loses nothing.  The stream itself keeps no state, however
late a page comes.

The latest revisions are kept in blocks of 2, 4, 8 and more batches.  Each batch that completes a block
merges its two halves, so a row is rewritten once per doubling, and a reader needs only a few blocks instead
of all readings ever stored.  Where a block is missing after a crash, its halves serve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans import grid as G
from gridcast.session import checkpoint_dir, cut_lineage
from gridcast.sources.tables import BATCH_BYTES, file_stream, folder_names, input_version, path_exists, stream_path

LATEST_COLUMNS = ["sldc_ts", "page_id", "scraped_at", "frequency", "state_demand_mw", "total_generation_mw",
                  "wind_mw", "solar_mw"]


def _ok(pages: DataFrame, kind: str) -> DataFrame:
    return pages.where((F.col("kind") == kind) & (F.col("http_status") == 200) & F.col("html").isNotNull())


def process_batch(pages: DataFrame, batch_id: int, work: str) -> None:
    pages = cut_lineage(pages)
    state = G.state_readings(_ok(pages, "state"))
    zones = G.zone_readings(_ok(pages, "zones"))
    stations = G.station_readings(_ok(pages, "stations"))
    log = G.scrape_log(pages, state, zones, stations)
    for name, df in (("state", state), ("zones", zones), ("stations", stations), ("log", log)):
        df.write.mode("overwrite").parquet(f"{work}/{name}/batch={batch_id}")
    merge_blocks(pages.sparkSession, work, batch_id)


def _block_paths(spark: SparkSession, work: str, level: int, block: int) -> list[str]:
    """The fewest complete tables that hold the batches of a block of 2 ** level batches."""
    path = f"{work}/latest/level={level}/block={block}" if level else f"{work}/state/batch={block}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return [path]
    return [p for half in (2 * block, 2 * block + 1) for p in _block_paths(spark, work, level - 1, half)] if level else []


def merge_blocks(spark: SparkSession, work: str, batch_id: int) -> None:
    """Write the latest revisions of every block that ends with ``batch_id``, from its halves."""
    level = 1
    while (batch_id + 1) % 2 ** level == 0:
        block = batch_id >> level
        halves = [p for half in (2 * block, 2 * block + 1) for p in _block_paths(spark, work, level - 1, half)]
        G.latest_per_site_time(spark.read.parquet(*halves)).write.mode("overwrite").parquet(f"{work}/latest/level={level}/block={block}")
        level += 1


def latest_paths(spark: SparkSession, work: str) -> list[str]:
    """The tables that together hold the latest revisions of all batches."""
    n_batches = 1 + max(int(name.removeprefix("batch=")) for name in folder_names(spark, f"{work}/state") if name.startswith("batch="))
    paths, done = [], 0
    for level in reversed(range(n_batches.bit_length())):
        if n_batches >> level & 1:
            paths += _block_paths(spark, work, level, done >> level)
            done += 1 << level
    return paths


def latest_revisions(spark: SparkSession, work: str) -> DataFrame:
    """The newest page's reading for each site time, over all batches so far."""
    return G.latest_per_site_time(spark.read.parquet(*latest_paths(spark, work)))


def run_grid_stream(spark: SparkSession, source_folder: str, work: str,
                    name_glob: str = "grid_pages*.parquet", batch_bytes: int | None = None) -> None:
    q = (file_stream(spark, source_folder, name_glob, batch_bytes).writeStream
         .foreachBatch(lambda df, bid: process_batch(df, bid, work))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def grid_scrape_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the ``grid_pages`` table and return the latest revision per site time."""
    folder = work or f"{checkpoint_dir(spark)}/streams/grid-{input_version(spark, root, ['grid_pages'])}"
    run_grid_stream(spark, stream_path(root, "grid_pages"), folder, name_glob="*.parquet", batch_bytes=BATCH_BYTES)
    return latest_revisions(spark, folder).select(*LATEST_COLUMNS)
