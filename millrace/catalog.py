"""Input tables: one Parquet dataset per table name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "raw_workorders",
    "raw_notifications",
    "raw_locations",
    "raw_equipment",
    "raw_workcenters",
    "raw_logbook",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
