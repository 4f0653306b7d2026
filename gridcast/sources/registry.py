"""Plant registry: the fleet dimension with the defaults physics and forecasting assume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.tables import read_table

# Panel defaults for plants that do not declare them.
DEFAULT_TILT_DEG = 15.0
DEFAULT_AZIMUTH_DEG = 180.0
DC_AC_RATIO = 1.2


def registry_defaults(registry: DataFrame) -> DataFrame:
    """One row per plant with capacity in MW and panel defaults filled."""
    cap_mw = F.col("capacity_kw") / 1000.0
    return registry.select(
        "plant_id",
        F.lower(F.trim("type")).alias("type"),
        "status",
        cap_mw.alias("capacity_mw"),
        F.coalesce("ac_capacity_mw", cap_mw).alias("ac_mw"),
        F.coalesce("dc_capacity_mw", F.lit(DC_AC_RATIO) * cap_mw).alias("dc_mw"),
        F.coalesce("tilt", F.lit(DEFAULT_TILT_DEG)).alias("tilt"),
        F.coalesce("azimuth", F.lit(DEFAULT_AZIMUTH_DEG)).alias("azimuth"),
        "hub_height_m",
        "latitude",
        "longitude",
        "cluster",
        F.col("hover_info.developer").alias("developer"),
    )


def load_registry(spark: SparkSession, root: str) -> DataFrame:
    """Raw registry table ``<root>/plant_registry.parquet``."""
    return read_table(spark, root, "plant_registry")


def load_plants(spark: SparkSession, root: str) -> DataFrame:
    """Registry with defaults applied (see :func:`registry_defaults`)."""
    return registry_defaults(load_registry(spark, root))
