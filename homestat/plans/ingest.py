"""Combining the monthly extract feeds (the window, the manifest, the scans, the audit)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.functions.parse import is_residential
from homestat.operators.prepare import residential_filter as keep_residential
from homestat.plans import stages
from homestat.sources.manifest import DEFAULT_AS_OF, missing_months
from homestat.sources.manifest import month_window as window_of
from homestat.sources.sinks import dataset_name, write_dataset, write_report
from homestat.sources.tables import read_table


def month_window(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``(rule, month)``: the months the combine, profile and enrich rules read."""
    return window_of(read_table(spark, data_dir, "extract_files"), as_of)


def file_manifest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, rule: str = "combine") -> DataFrame:
    """``(feed, month, file_name, status)``: the one file chosen per feed and window month."""
    return stages.manifest(spark, data_dir, as_of, rule)


def monthly_scan_sold(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows of the chosen sold files aligned by name, with ``source_file``."""
    return stages.sold_scan(spark, data_dir, as_of, "combine")


def monthly_scan_listings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows of the chosen listing files aligned by name, with ``source_file``."""
    return stages.listing_scan(spark, data_dir, as_of, "combine")


def residential_filter(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Scanned sold rows whose property type, ignoring surrounding white space, is Residential."""
    return keep_residential(monthly_scan_sold(spark, data_dir, as_of))


def combine_sold_residential(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The residential sold rows of the window's chosen files, text unchanged."""
    return stages.residential_sold(spark, data_dir, as_of, "combine")


def combine_listings_residential(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The residential listing rows of the window's chosen files, text unchanged."""
    return stages.residential_listings(spark, data_dir, as_of, "combine")


def row_audit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``(feed, file_name, rows, residential_rows)`` per chosen file, in one pass per feed."""
    parts = []
    for feed, scan in (("sold", stages.sold_scan), ("listing", stages.listing_scan)):
        rows = scan(spark, data_dir, as_of, "combine")
        parts.append(
            rows.groupBy(F.col("source_file").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_residential("PropertyType")).alias("residential_rows"))
            .select(F.lit(feed).alias("feed"), "file_name", "rows", "residential_rows")
        )
    return parts[0].unionByName(parts[1])


def run_combine(spark: SparkSession, data_dir: str, output_dir: str, as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """Write the combined residential sold and listing tables (named with their month
    range), the months with no file, and the per-file row audit."""
    window = month_window(spark, data_dir, as_of).where(F.col("rule") == "combine")
    first, last = window.agg(F.min("month"), F.max("month")).first()
    out = {}
    for base, fn in (("sold_residential", combine_sold_residential), ("listings_residential", combine_listings_residential)):
        path = os.path.join(output_dir, dataset_name(base, first, last))
        out[base] = write_dataset(fn(spark, data_dir, as_of), path)
    out["missing_months"] = write_report(missing_months(file_manifest(spark, data_dir, as_of)), os.path.join(output_dir, "missing_months"))
    out["row_audit"] = write_report(row_audit(spark, data_dir, as_of), os.path.join(output_dir, "row_audit"))
    return out
