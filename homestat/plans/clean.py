"""Cleaning the enriched sold table: typing, metadata removal, flags, fills, removal."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.operators import quality
from homestat.operators.prepare import coerce_dates as to_dates
from homestat.operators.prepare import coerce_numeric as to_numbers
from homestat.operators.prepare import drop_columns
from homestat.operators.prepare import fill_unknown as fill_missing
from homestat.plans import stages
from homestat.schema import CLEAN_NUMERIC, DATE_COLUMNS, FILL_UNKNOWN_COLUMNS, METADATA_COLUMNS
from homestat.sources.manifest import DEFAULT_AS_OF
from homestat.sources.sinks import write_dataset, write_report

REMOVED_LABEL = {"invalid_numeric_flag": "invalid_numeric_flag_removed"}


def _enriched(spark, data_dir, as_of):
    return stages.enriched_sold(spark, data_dir, as_of)


def coerce_numeric(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``ListingKey`` and the eleven extract number columns parsed to double."""
    cols = [c for c in CLEAN_NUMERIC if c != "rate_30yr_fixed"]
    return to_numbers(_enriched(spark, data_dir, as_of), cols).select("ListingKey", *cols)


def coerce_dates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``ListingKey`` and the four contract dates parsed to zone-less timestamps."""
    return to_dates(_enriched(spark, data_dir, as_of), DATE_COLUMNS).select("ListingKey", *DATE_COLUMNS)


def drop_metadata_columns(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The enriched table without the agent, office, school, system and compensation columns."""
    return drop_columns(_enriched(spark, data_dir, as_of), METADATA_COLUMNS)


def fill_unknown(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The enriched table with missing county, city, subtype, state and postal code as 'Unknown'."""
    return fill_missing(_enriched(spark, data_dir, as_of), FILL_UNKNOWN_COLUMNS)


def timeline_flags(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = to_dates(_enriched(spark, data_dir, as_of), DATE_COLUMNS)
    return quality.timeline_flags(rows).select(
        "ListingKey", "ListingContractDate", "PurchaseContractDate", "CloseDate", *quality.TIMELINE_FLAGS
    )


def coordinate_flags(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = to_numbers(_enriched(spark, data_dir, as_of), ["Latitude", "Longitude"])
    return quality.coordinate_flags(rows).select("ListingKey", "Latitude", "Longitude", *quality.COORDINATE_FLAGS)


def invalid_numeric_flags(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    cols = ["ClosePrice", "LivingArea", "DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger"]
    rows = to_numbers(_enriched(spark, data_dir, as_of), cols)
    return quality.invalid_numeric_flag(rows).select("ListingKey", *cols, "invalid_numeric_flag")


def flagged_sold(enriched: DataFrame) -> DataFrame:
    """Typed, metadata-free, filled and flagged rows before any removal."""
    rows = to_numbers(to_dates(enriched, DATE_COLUMNS), CLEAN_NUMERIC)
    rows = drop_columns(rows, METADATA_COLUMNS)
    rows = quality.invalid_numeric_flag(quality.coordinate_flags(quality.timeline_flags(rows)))
    return fill_missing(rows, FILL_UNKNOWN_COLUMNS)


def clean(enriched: DataFrame) -> DataFrame:
    """The cleaned table: flagged rows whose numeric rule holds (rows with a missing measure stay)."""
    return quality.drop_flagged(flagged_sold(enriched), "invalid_numeric_flag")


def flag_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``(check, record_count)`` for the eight cleaning flags before removal."""
    return quality.flag_counts(flagged_sold(_enriched(spark, data_dir, as_of)), quality.CLEANING_FLAGS, REMOVED_LABEL)


def clean_sold(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return clean(_enriched(spark, data_dir, as_of))


def cleaning_report_of(enriched: DataFrame) -> DataFrame:
    """``(item, value)``: rows and columns before and after, the dropped columns, the flag counts."""
    flagged = flagged_sold(enriched)
    cleaned_columns = len(flagged.columns)
    dropped = [c for c in METADATA_COLUMNS if c in enriched.columns]
    counts = flagged.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(~F.col("invalid_numeric_flag")).alias("after"),
        *[F.count_if(F.col(f)).alias(f) for f in quality.CLEANING_FLAGS],
    )
    items = [
        ("rows_before_cleaning", F.col("before").cast("string")),
        ("rows_after_cleaning", F.col("after").cast("string")),
        ("columns_before_cleaning", F.lit(str(len(enriched.columns)))),
        ("columns_after_cleaning", F.lit(str(cleaned_columns))),
        ("columns_dropped", F.lit(", ".join(dropped))),
    ] + [(REMOVED_LABEL.get(f, f), F.col(f).cast("string")) for f in quality.CLEANING_FLAGS]
    return counts.select(F.inline(F.array(*[F.struct(F.lit(k).alias("item"), v.alias("value")) for k, v in items])))


def cleaning_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return cleaning_report_of(_enriched(spark, data_dir, as_of))


def type_check_of(cleaned: DataFrame) -> DataFrame:
    """``(column, dtype_after_cleaning)`` for the present date and number columns."""
    rows = []
    for name in DATE_COLUMNS + CLEAN_NUMERIC:
        if name in cleaned.columns:
            dtype = cleaned.schema[name].dataType
            label = "datetime64[ns]" if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)) else (
                "float64" if isinstance(dtype, T.DoubleType) else "object"
            )
            rows.append((name, label))
    return cleaned.sparkSession.createDataFrame(rows, "column string, dtype_after_cleaning string")


def cleaned_type_check(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return type_check_of(clean_sold(spark, data_dir, as_of))


def missing_profile(df: DataFrame, count_name: str, percent_name: str, column_name: str = "column") -> DataFrame:
    """One row per column: null count and percent of rows, from one aggregate pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)])
    pairs = [
        F.struct(F.lit(c).alias(column_name), F.col(f"__m{i}").cast("long").alias(count_name)) for i, c in enumerate(cols)
    ]
    out = agg.select("__rows", F.inline(F.array(*pairs)))
    pct = F.when(F.col("__rows") > 0, F.col(count_name) / F.col("__rows") * 100)
    return out.select(column_name, count_name, pct.alias(percent_name))


def cleaned_missing_profile(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return missing_profile(
        clean_sold(spark, data_dir, as_of), "missing_count_after_cleaning", "missing_percent_after_cleaning"
    )


def run_clean(spark: SparkSession, enriched_path: str, output_dir: str) -> dict[str, str]:
    """Write the cleaned table and its cleaning, type and missing-value reports."""
    enriched = spark.read.parquet(enriched_path)
    out = {"sold_cleaned": write_dataset(clean(enriched), os.path.join(output_dir, "sold_cleaned"))}
    cleaned = spark.read.parquet(out["sold_cleaned"])
    out["cleaning_report"] = write_report(cleaning_report_of(enriched), os.path.join(output_dir, "cleaning_report"))
    out["cleaned_type_check"] = write_report(type_check_of(cleaned), os.path.join(output_dir, "cleaned_type_check"))
    out["cleaned_missing_profile"] = write_report(
        missing_profile(cleaned, "missing_count_after_cleaning", "missing_percent_after_cleaning"),
        os.path.join(output_dir, "cleaned_missing_profile"),
    )
    return out
