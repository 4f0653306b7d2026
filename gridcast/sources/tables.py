"""Reading the raw tables and common ingest steps (validation, NaN cleaning, arrival order)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Column holding the arrival position of a raw row: (file path, row index in file).
ARRIVAL = "_arrival"


class MissingColumnError(ValueError):
    """Raised when an input lacks a required column."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The table's path as a pattern that fits only itself: streams take a single file only by pattern."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


# A stream that catches up with a stored table takes so many bytes of files a batch: each batch has fixed costs.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, folder: str, name_glob: str, batch_bytes: int | None = None) -> DataFrame:
    """Parquet files in ``folder`` as a stream, oldest first: one a batch, or about ``batch_bytes`` of them."""
    schema = spark.read.option("pathGlobFilter", name_glob).parquet(folder).schema
    limit = ("maxBytesPerTrigger", batch_bytes) if batch_bytes else ("maxFilesPerTrigger", 1)
    return spark.readStream.schema(schema).option("pathGlobFilter", name_glob).option(*limit).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)]


def input_version(spark: SparkSession, root: str, names: list[str]) -> str:
    """A tag of the tables' files (path, size and time) that changes when a file is added or replaced."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(root, n) for n in names]).select("path", "length", "modificationTime"))
    return files.agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()[0].lower()


def read_with_arrival(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet and tag every row with its arrival position.

    Files hold rows in arrival order, so (file path, row index) orders
    corrections after the rows they correct.  Spark exposes both as hidden
    metadata columns, so no driver-side bookkeeping is needed.
    """
    df = spark.read.parquet(path)
    return df.withColumn(ARRIVAL, F.struct(F.col("_metadata.file_path").alias("f"),
                                           F.col("_metadata.row_index").alias("r")))


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} is missing required column(s): {', '.join(missing)}")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast(DoubleType())).otherwise(c)


def add_missing_doubles(df: DataFrame, names: list[str]) -> DataFrame:
    """Add absent optional measures as typed NULL doubles."""
    absent = {n: F.lit(None).cast(DoubleType()) for n in names if n not in df.columns}
    return df.withColumns(absent) if absent else df


def latest_per_key(df: DataFrame, keys: list[str], order: str | Column, columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Runs as an aggregate that collapses repeated keys before the shuffle, so no
    key needs a window; Spark sorts by key for it, as rows are not fixed-width.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    payload = [c for c in columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order_col).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in payload])
