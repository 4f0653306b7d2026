"""SCADA and NWP ingest: validate, type, clean NaN and keep one row per plant and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from gridcast.sources.tables import (ARRIVAL, add_missing_doubles, latest_per_key, nan_to_null,
                                     read_with_arrival, require_columns, table_path)

SCADA_REQUIRED = ["timestamp", "plant_id", "plant_type", "installed_capacity_mw", "generation_mw",
                  "availability_flag", "latitude", "longitude"]
SCADA_COLUMNS = SCADA_REQUIRED + ["hub_height_m"]
SCADA_DOUBLES = ["installed_capacity_mw", "generation_mw", "latitude", "longitude", "hub_height_m"]

NWP_KEYS = ["timestamp", "plant_id"]
NWP_MEASURES = ["ghi_wm2", "cloud_cover_pct", "temperature_c", "wind_speed_ms", "wind_direction_deg",
                "pressure_hpa", "humidity_pct", "wind_speed_80m", "wind_speed_120m"]
NWP_COLUMNS = NWP_KEYS + NWP_MEASURES


def type_scada(raw: DataFrame) -> DataFrame:
    """Validate and type raw SCADA rows (no de-duplication).

    Fails naming any missing required column; the optional hub height is
    added as NULL.  ``plant_type`` is trimmed and lower-cased, NaN measures
    become NULL.  Extra columns such as the arrival tag pass through.
    """
    require_columns(raw, SCADA_REQUIRED, "scada")
    df = add_missing_doubles(raw, ["hub_height_m"])
    typed = {
        "timestamp": F.col("timestamp").cast(TimestampNTZType()),
        "plant_id": F.col("plant_id").cast(StringType()),
        "plant_type": F.lower(F.trim(F.col("plant_type").cast(StringType()))),
        "availability_flag": F.col("availability_flag").cast(IntegerType()),
    }
    typed.update({c: nan_to_null(F.col(c).cast(DoubleType())) for c in SCADA_DOUBLES})
    return df.withColumns(typed)


def dedupe_scada(typed: DataFrame) -> DataFrame:
    """One row per (plant_id, timestamp); the latest arrival wins."""
    return latest_per_key(typed, ["plant_id", "timestamp"], ARRIVAL, SCADA_COLUMNS).select(*SCADA_COLUMNS)


def ingest_scada(raw: DataFrame) -> DataFrame:
    """Keyed SCADA table from raw rows that carry the arrival tag."""
    return dedupe_scada(type_scada(raw))


def arriving_scada(spark: SparkSession, root: str) -> DataFrame:
    """Typed SCADA rows with their arrival; corrections are still beside the rows they correct."""
    return type_scada(read_with_arrival(spark, table_path(root, "scada")))


def load_scada(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/scada.parquet`` and return the keyed, typed SCADA table."""
    return dedupe_scada(arriving_scada(spark, root))


def type_nwp(raw: DataFrame) -> DataFrame:
    """Validate keys, add absent measures as NULL doubles, clean NaN."""
    require_columns(raw, NWP_KEYS, "nwp")
    df = add_missing_doubles(raw, NWP_MEASURES)
    typed = {
        "timestamp": F.col("timestamp").cast(TimestampNTZType()),
        "plant_id": F.col("plant_id").cast(StringType()),
    }
    typed.update({c: nan_to_null(F.col(c).cast(DoubleType())) for c in NWP_MEASURES})
    return df.withColumns(typed)


def ingest_nwp(raw: DataFrame) -> DataFrame:
    """Keyed forecast table: one row per (plant_id, timestamp), latest arrival wins."""
    return latest_per_key(type_nwp(raw), ["plant_id", "timestamp"], ARRIVAL, NWP_COLUMNS).select(*NWP_COLUMNS)


def arriving_nwp(spark: SparkSession, root: str) -> DataFrame:
    """Typed forecast rows with their arrival."""
    return type_nwp(read_with_arrival(spark, table_path(root, "nwp")))


def load_nwp(spark: SparkSession, root: str) -> DataFrame:
    return ingest_nwp(read_with_arrival(spark, table_path(root, "nwp")))
