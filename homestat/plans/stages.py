"""The stage tables every query builds on: scans, enrichment, features.

Each function is a lazy plan over the staged input tables. The only values that
reach the driver are the chosen file names (one per window month), the layer's
coordinate system and the size of the polygon band table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators.metrics import metric_ready_filter, sale_metrics
from homestat.operators.prepare import coerce_dates, coerce_numeric, residential_filter
from homestat.operators.rates import attach_monthly_rate, monthly_rate_mean
from homestat.operators.spatial import DEFAULT_BAND_HEIGHT, containing_districts, project_points
from homestat.schema import DATE_COLUMNS, FEATURE_NUMERIC, FILL_MARKER_COLUMNS, LISTING_COLUMNS, SOLD_COLUMNS
from homestat.sources.districts import layer_crs, unified_districts
from homestat.sources.extracts import scan_records
from homestat.sources.manifest import chosen_files, file_manifest
from homestat.sources.rates import rate_series_scan
from homestat.sources.tables import read_table

SOLD_OUTPUT_COLUMNS = [c for c in SOLD_COLUMNS if c not in FILL_MARKER_COLUMNS]


def manifest(spark: SparkSession, data_dir: str, as_of=None, rule: str = "combine") -> DataFrame:
    return file_manifest(read_table(spark, data_dir, "extract_files"), as_of, rule)


def sold_scan(spark: SparkSession, data_dir: str, as_of=None, rule: str = "combine") -> DataFrame:
    """Rows of the chosen sold files with ``source_file`` (missing tokens nulled)."""
    names = chosen_files(manifest(spark, data_dir, as_of, rule), "sold")
    return scan_records(read_table(spark, data_dir, "sold_records"), names, SOLD_COLUMNS)


def listing_scan(spark: SparkSession, data_dir: str, as_of=None, rule: str = "combine") -> DataFrame:
    """Rows of the chosen listing files with ``source_file`` (missing tokens nulled)."""
    names = chosen_files(manifest(spark, data_dir, as_of, rule), "listing")
    return scan_records(read_table(spark, data_dir, "listing_records"), names, LISTING_COLUMNS)


def residential_sold(spark: SparkSession, data_dir: str, as_of=None, rule: str = "combine") -> DataFrame:
    """Residential sold rows, every sold column but the lineage and fill markers, text unchanged."""
    return residential_filter(sold_scan(spark, data_dir, as_of, rule)).select(*SOLD_OUTPUT_COLUMNS)


def residential_listings(spark: SparkSession, data_dir: str, as_of=None, rule: str = "combine") -> DataFrame:
    return residential_filter(listing_scan(spark, data_dir, as_of, rule)).select(*LISTING_COLUMNS)


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rate_mean(rate_series_scan(read_table(spark, data_dir, "rate_observations")))


def enriched_sold(spark: SparkSession, data_dir: str, as_of=None, with_source: bool = False) -> DataFrame:
    """Residential sold rows of the enrich window with the close month's average rate.

    ``with_source`` keeps the name of each row's file, first.
    """
    rows = residential_filter(sold_scan(spark, data_dir, as_of, "enrich"))
    rows = rows.select(*["source_file"] * with_source, *SOLD_OUTPUT_COLUMNS)
    return attach_monthly_rate(coerce_dates(rows, ["CloseDate"]), monthly_rates(spark, data_dir), "CloseDate")


def enriched_listings(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Residential listing rows of the enrich window with the contract month's average rate."""
    rows = coerce_dates(residential_listings(spark, data_dir, as_of, "enrich"), ["ListingContractDate"])
    return attach_monthly_rate(rows, monthly_rates(spark, data_dir), "ListingContractDate")


def valid_geo(lat: str = "Latitude", lon: str = "Longitude"):
    """Both coordinates present and non-zero, longitude negative; never null."""
    la, lo = F.col(lat), F.col(lon)
    return F.coalesce(la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0) & (lo < 0), F.lit(False))


def districts_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "district_areas")


def with_districts(df: DataFrame, layer: DataFrame, band_height: float | None = None) -> DataFrame:
    """Add ``districts`` (containing unified districts, lowest position first) to rows with coordinates."""
    crs = layer_crs(layer)
    height = band_height or DEFAULT_BAND_HEIGHT[crs]
    ok = valid_geo()
    pts = df.withColumns(
        {
            "__lon": F.when(ok, F.col("Longitude")),
            "__lat": F.when(ok, F.col("Latitude")),
        }
    )
    pts = project_points(pts, crs, "__lon", "__lat")
    out = containing_districts(pts, unified_districts(layer), height)
    return out.drop("__lon", "__lat", "x", "y")


def assign_district(df: DataFrame, layer: DataFrame, band_height: float | None = None) -> DataFrame:
    """Add ``UnifiedSchoolDistrict``: the containing unified district with the lowest position."""
    out = with_districts(df, layer, band_height)
    return out.withColumn("UnifiedSchoolDistrict", F.get(F.col("districts"), 0)["DistrictName"]).drop("districts")


def typed_features_input(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    rows = enriched_sold(spark, data_dir, as_of)
    return coerce_numeric(coerce_dates(rows, DATE_COLUMNS), FEATURE_NUMERIC)


def features(spark: SparkSession, data_dir: str, as_of=None, districts: bool = True) -> DataFrame:
    """Every enriched sold row with the sale metrics and, unless left out, its unified school district."""
    rows = sale_metrics(typed_features_input(spark, data_dir, as_of))
    return assign_district(rows, districts_layer(spark, data_dir)) if districts else rows


def strict_features(spark: SparkSession, data_dir: str, as_of=None, districts: bool = True) -> DataFrame:
    """Earlier variant: metric-ready rows only, then the same metrics; missing close month is 'NaT'."""
    rows = metric_ready_filter(typed_features_input(spark, data_dir, as_of))
    rows = sale_metrics(rows, missing_month="NaT")
    return assign_district(rows, districts_layer(spark, data_dir)) if districts else rows
