"""Attaching the monthly average mortgage rate to sales and listings."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators.rates import join_coverage
from homestat.operators.segments import top_rows
from homestat.plans import stages
from homestat.sources.manifest import DEFAULT_AS_OF
from homestat.sources.rates import rate_series_scan as scan_rates
from homestat.sources.sinks import dataset_name, write_dataset, write_report
from homestat.sources.tables import read_table

log = logging.getLogger(__name__)


def rate_series_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(date, rate_30yr_fixed)``: the staged weekly series, typed and renamed by position."""
    return scan_rates(read_table(spark, data_dir, "rate_observations"))


def monthly_rate_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year_month, rate_30yr_fixed)``: the plain mean rate of each calendar month."""
    return stages.monthly_rates(spark, data_dir)


def enrich_sold_with_rates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Residential sold rows of the enrich window with their close month's rate."""
    return stages.enriched_sold(spark, data_dir, as_of)


def enrich_listings_with_rates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Residential listing rows of the enrich window with their contract month's rate."""
    return stages.enriched_listings(spark, data_dir, as_of)


def _rate_preview(rows: DataFrame, date: str, price: str) -> DataFrame:
    order = [F.asc_nulls_last(c) for c in ("ListingKey", date, price)]
    return top_rows(rows, order, 5).select(date, "year_month", price, "rate_30yr_fixed")


def sold_rate_preview(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Five sales with their close month's rate, first by listing key, close date and price."""
    return _rate_preview(enrich_sold_with_rates(spark, data_dir, as_of), "CloseDate", "ClosePrice")


def listing_rate_preview(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Five listings with their contract month's rate, first by listing key, contract date and price."""
    return _rate_preview(enrich_listings_with_rates(spark, data_dir, as_of), "ListingContractDate", "ListPrice")


def rate_join_coverage(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``(table, null_rate_rows, passed)`` for the sold and listing enrichments."""
    return join_coverage(
        {
            "sold": enrich_sold_with_rates(spark, data_dir, as_of),
            "listings": enrich_listings_with_rates(spark, data_dir, as_of),
        }
    )


def run_enrich(spark: SparkSession, data_dir: str, output_dir: str, as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """Write both enriched tables named with their month range and the coverage check.

    A sale or listing without a rate is a warning, not a failure.
    """
    window = stages.manifest(spark, data_dir, as_of, "enrich")
    first, last = window.agg(F.min("month"), F.max("month")).first()
    out = {}
    for base, fn in (("sold_enriched", enrich_sold_with_rates), ("listings_enriched", enrich_listings_with_rates)):
        out[base] = write_dataset(fn(spark, data_dir, as_of), os.path.join(output_dir, dataset_name(base, first, last)))
    coverage = join_coverage(
        {
            "sold": spark.read.parquet(out["sold_enriched"]),
            "listings": spark.read.parquet(out["listings_enriched"]),
        }
    )
    out["rate_join_coverage"] = write_report(coverage, os.path.join(output_dir, "rate_join_coverage"))
    for row in spark.read.option("header", True).csv(out["rate_join_coverage"]).collect():
        if row.passed != "true":
            log.warning("%s: %s rows have no monthly rate", row.table, row.null_rate_rows)
    return out
