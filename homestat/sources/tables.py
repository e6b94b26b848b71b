"""Access to the staged input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Staged input tables, one Parquet dataset each.
TABLES = ("extract_files", "sold_records", "listing_records", "rate_observations", "district_areas")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one staged input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
