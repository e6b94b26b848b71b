"""Sale metrics, school districts and market-segment summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators.metrics import metric_ready_filter as keep_metric_ready
from homestat.operators.metrics import sale_metrics as add_sale_metrics
from homestat.operators.metrics import summary_ready_filter as keep_summary_ready
from homestat.operators.prepare import coerce_dates, coerce_numeric
from homestat.operators.quantiles import approx_quantile
from homestat.operators.segments import FULL_MEASURES, segment_summary
from homestat.operators.spatial import project_points
from homestat.plans import stages
from homestat.schema import DATE_COLUMNS, FEATURE_NUMERIC, METRIC_COLUMNS, SEGMENT_KEYS
from homestat.sources.districts import district_layer_scan as scan_layer
from homestat.sources.districts import layer_crs
from homestat.sources.districts import unified_districts as keep_unified
from homestat.sources.manifest import DEFAULT_AS_OF
from homestat.sources.sinks import write_dataset, write_report

def sample_order():
    """Fixed order of the metric samples: listing key, then close date, then price (nulls last)."""
    return [F.asc_nulls_last("ListingKey"), F.asc_nulls_last("CloseDate"), F.asc_nulls_last("ClosePrice")]

SAMPLE_COLUMNS = [
    "ListingKey", "PropertyType", "PropertySubType", "CountyOrParish", "CloseDate", "PurchaseContractDate",
    "ListingContractDate", "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", *METRIC_COLUMNS,
    "UnifiedSchoolDistrict",
]
STRICT_SAMPLE_COLUMNS = [
    "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", *METRIC_COLUMNS, "UnifiedSchoolDistrict",
]
NULL_COUNTED_METRICS = [
    "price_ratio", "close_to_original_list_ratio", "price_per_sqft", "listing_to_contract_days", "contract_to_close_days",
]

# Measures of the earlier strict summaries, in output order.
STRICT_MEASURES = {
    "county": [
        ("median_close_price", "median", "ClosePrice"),
        ("average_close_price", "mean", "ClosePrice"),
        ("median_ppsf", "median", "price_per_sqft"),
        ("median_days_on_market", "median", "days_on_market"),
        ("median_price_ratio", "median", "price_ratio"),
    ],
    "property": [
        ("median_close_price", "median", "ClosePrice"),
        ("median_ppsf", "median", "price_per_sqft"),
        ("median_days_on_market", "median", "days_on_market"),
    ],
    "area": [
        ("median_close_price", "median", "ClosePrice"),
        ("median_ppsf", "median", "price_per_sqft"),
        ("median_days_on_market", "median", "days_on_market"),
    ],
    "office_pair": [
        ("median_close_price", "median", "ClosePrice"),
        ("median_price_ratio", "median", "price_ratio"),
        ("median_days_on_market", "median", "days_on_market"),
    ],
    "district": [
        ("median_close_price", "median", "ClosePrice"),
        ("median_ppsf", "median", "price_per_sqft"),
        ("median_days_on_market", "median", "days_on_market"),
    ],
}


# The one column that needs the spatial join.
DISTRICT = "UnifiedSchoolDistrict"


def build_features(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every enriched sold row with price, ratio and timing metrics and its unified district."""
    return stages.features(spark, data_dir, as_of)


def build_features_strict(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Metric-ready rows only, with the same metrics and districts ('NaT' for a missing close month)."""
    return stages.strict_features(spark, data_dir, as_of)


def sale_metrics(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = stages.typed_features_input(spark, data_dir, as_of)
    return add_sale_metrics(rows).select("ListingKey", *METRIC_COLUMNS)


def metric_ready_filter(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return keep_metric_ready(build_features(spark, data_dir, as_of))


def summary_ready_filter(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return keep_summary_ready(build_features(spark, data_dir, as_of))


def valid_geo_points(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = coerce_numeric(stages.enriched_sold(spark, data_dir, as_of), ["Latitude", "Longitude"])
    return rows.select("ListingKey", "Latitude", "Longitude", stages.valid_geo().alias("valid_geo"))


def project_sale_points(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid sale coordinates projected into the district layer's coordinate system."""
    crs = layer_crs(stages.districts_layer(spark, data_dir))
    pts = valid_geo_points(spark, data_dir, as_of).where("valid_geo")
    return project_points(pts, crs).select("ListingKey", "Longitude", "Latitude", "x", "y")


def district_layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_layer(stages.districts_layer(spark, data_dir))


def unified_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_unified(stages.districts_layer(spark, data_dir))


def district_point_matches(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per (valid sale point, containing unified district); unmatched points once with nulls."""
    rows = coerce_numeric(stages.enriched_sold(spark, data_dir, as_of), ["Latitude", "Longitude"])
    rows = rows.where(stages.valid_geo()).select("ListingKey", "Longitude", "Latitude")
    matched = stages.with_districts(rows, stages.districts_layer(spark, data_dir))
    return matched.select("ListingKey", "Longitude", "Latitude", F.explode_outer("districts").alias("d")).select(
        "ListingKey", "Longitude", "Latitude", F.col("d.feature_pos").alias("feature_pos"), F.col("d.DistrictName").alias("DistrictName")
    )


def assign_unified_district(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = coerce_numeric(stages.enriched_sold(spark, data_dir, as_of), ["Latitude", "Longitude"])
    out = stages.assign_district(rows.select("ListingKey", "Latitude", "Longitude"), stages.districts_layer(spark, data_dir))
    return out.select("ListingKey", "Latitude", "Longitude", "UnifiedSchoolDistrict")


def spatial_match_stats_of(features: DataFrame, districts: DataFrame) -> DataFrame:
    """One row: districts loaded, rows with valid coordinates, matched and unmatched rows."""
    loaded = districts.agg(F.count(F.lit(1)).alias("unified_districts_loaded"))
    rows = features.agg(
        F.count_if(stages.valid_geo()).alias("valid_coordinate_rows"),
        F.count_if(F.col("UnifiedSchoolDistrict").isNotNull()).alias("matched_rows"),
        F.count_if(F.col("UnifiedSchoolDistrict").isNull()).alias("unmatched_rows"),
    )
    # Both sides are single-row aggregates; join them on a constant key.
    return loaded.withColumn("__k", F.lit(1)).join(rows.withColumn("__k", F.lit(1)), "__k").select(
        F.col("unified_districts_loaded").cast("long"),
        F.col("valid_coordinate_rows").cast("long"),
        F.col("matched_rows").cast("long"),
        F.col("unmatched_rows").cast("long"),
    )


def spatial_match_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return spatial_match_stats_of(build_features(spark, data_dir, as_of), unified_districts(spark, data_dir))


def metric_null_counts_of(features: DataFrame) -> DataFrame:
    counts = features.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NULL_COUNTED_METRICS])
    pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("missing_count")) for c in NULL_COUNTED_METRICS]
    return counts.select(F.inline(F.array(*pairs)))


def metric_null_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metric_null_counts_of(stages.features(spark, data_dir, as_of, districts=False))


def _needed(keys, measures) -> list[str]:
    """Keys, the counted key and the measure sources: all a summary reads, so column
    pruning reaches the extract scan and the large free-text columns are never read."""
    cols = list(keys) + ["ListingKey"] + [src for _n, _k, src in measures]
    return list(dict.fromkeys(cols))


def summary_rows(spark: SparkSession, data_dir: str, keys, measures=FULL_MEASURES, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = keep_summary_ready(stages.features(spark, data_dir, as_of, districts=DISTRICT in keys))
    return rows.select(*_needed(keys, measures))


def _segment(spark, data_dir, as_of, segment):
    keys = SEGMENT_KEYS[segment]
    return segment_summary(summary_rows(spark, data_dir, keys, FULL_MEASURES, as_of), keys, FULL_MEASURES)


def county_segment_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _segment(spark, data_dir, as_of, "county")


def property_segment_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _segment(spark, data_dir, as_of, "property")


def area_segment_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _segment(spark, data_dir, as_of, "area")


def list_office_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _segment(spark, data_dir, as_of, "list_office")


def buyer_office_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _segment(spark, data_dir, as_of, "buyer_office")


def office_pair_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _segment(spark, data_dir, as_of, "office_pair")


def district_segment_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _segment(spark, data_dir, as_of, "district")


def county_summary_top10(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    summary = county_segment_summary(spark, data_dir, as_of)
    return summary.orderBy(F.desc("transactions"), F.asc_nulls_last("CountyOrParish")).limit(10)


def metric_sample(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = keep_summary_ready(build_features(spark, data_dir, as_of))
    return rows.orderBy(*sample_order()).limit(10).select(*SAMPLE_COLUMNS)


def strict_metric_sample(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = build_features_strict(spark, data_dir, as_of)
    return rows.orderBy(*sample_order()).limit(10).select(*STRICT_SAMPLE_COLUMNS)


def _strict(spark, data_dir, as_of, segment, keep_null_keys=True):
    keys, measures = SEGMENT_KEYS[segment], STRICT_MEASURES[segment]
    rows = stages.strict_features(spark, data_dir, as_of, districts=DISTRICT in keys)
    rows = rows.select(*_needed(keys, measures))
    return segment_summary(rows, keys, measures, keep_null_keys=keep_null_keys)


def strict_county_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _strict(spark, data_dir, as_of, "county", keep_null_keys=False)


def strict_property_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _strict(spark, data_dir, as_of, "property")


def strict_area_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _strict(spark, data_dir, as_of, "area")


def strict_office_pair_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _strict(spark, data_dir, as_of, "office_pair")


def strict_district_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _strict(spark, data_dir, as_of, "district")


# Sketch accuracy of the approximate county medians: rank error at most n / 2000.
COUNTY_MEDIAN_ACCURACY = 2000


def approx_county_medians(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per county: exact ``transactions`` and sketch medians of price and price per square foot.

    The sketches merge map-side in bounded memory, so a hot county costs no more
    than any other.
    """
    rows = keep_summary_ready(stages.features(spark, data_dir, as_of, districts=False))
    return rows.groupBy("CountyOrParish").agg(
        F.count("ListingKey").alias("transactions"),
        approx_quantile("ClosePrice", 0.5, COUNTY_MEDIAN_ACCURACY).alias("approx_median_close_price"),
        approx_quantile("price_per_sqft", 0.5, COUNTY_MEDIAN_ACCURACY).alias("approx_median_ppsf"),
    ).orderBy(F.desc("transactions"))


def run_features(spark: SparkSession, enriched_path: str, data_dir: str, output_dir: str, strict: bool = False) -> dict[str, str]:
    """Write the feature table, its sample, the segment summaries and the match and null reports.

    The enriched table is read from ``enriched_path``; the district layer from ``data_dir``.
    The feature table is written first and every report reads it back, so no report
    recomputes the spatial join.
    """
    enriched = spark.read.parquet(enriched_path)
    rows = coerce_numeric(coerce_dates(enriched, DATE_COLUMNS), FEATURE_NUMERIC)
    layer = stages.districts_layer(spark, data_dir)
    if strict:
        rows = add_sale_metrics(keep_metric_ready(rows), missing_month="NaT")
    else:
        rows = add_sale_metrics(rows)
    out = {"features": write_dataset(stages.assign_district(rows, layer), os.path.join(output_dir, "sold_features"))}
    feats = spark.read.parquet(out["features"])
    if strict:
        out["metric_sample"] = write_report(feats.orderBy(*sample_order()).limit(10).select(*STRICT_SAMPLE_COLUMNS), os.path.join(output_dir, "strict_metric_sample"))
        for seg, measures in STRICT_MEASURES.items():
            summary = segment_summary(feats, SEGMENT_KEYS[seg], measures, keep_null_keys=seg != "county")
            out[f"strict_{seg}_summary"] = write_report(summary, os.path.join(output_dir, f"strict_{seg}_summary"))
    else:
        ready = keep_summary_ready(feats)
        out["metric_sample"] = write_report(ready.orderBy(*sample_order()).limit(10).select(*SAMPLE_COLUMNS), os.path.join(output_dir, "metric_sample"))
        for seg, keys in SEGMENT_KEYS.items():
            out[f"{seg}_summary"] = write_report(segment_summary(ready, keys, FULL_MEASURES), os.path.join(output_dir, f"{seg}_summary"))
        out["metric_null_counts"] = write_report(metric_null_counts_of(feats), os.path.join(output_dir, "metric_null_counts"))
    stats = "strict_spatial_match_stats" if strict else "spatial_match_stats"
    out["spatial_match_stats"] = write_report(spatial_match_stats_of(feats, keep_unified(layer)), os.path.join(output_dir, stats))
    return out
