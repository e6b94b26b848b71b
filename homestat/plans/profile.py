"""Profiling the sold feed before and after the residential filter.

Every report is one aggregate pass over the profiled rows, whatever the number
of columns: per-column measures are computed side by side and reshaped with
``inline``, never with one job per column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homestat.functions.parse import is_residential, parse_number, parse_timestamp
from homestat.operators.quantiles import wide_quantiles
from homestat.operators.segments import segment_summary, top_rows
from homestat.plans import stages
from homestat.plans.clean import missing_profile
from homestat.schema import CORE_FIELDS, IQR_FIELDS, PROFILED_NUMERIC
from homestat.sources.manifest import DEFAULT_AS_OF
from homestat.sources.sinks import write_dataset, write_report

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DISTRIBUTION_PROBS = [("p01", 0.01), ("p05", 0.05), ("p25", 0.25), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99)]


def profile_input(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All rows the profile reads: the profile window's chosen sold files, every property type."""
    return stages.sold_scan(spark, data_dir, as_of, "profile").select(*stages.SOLD_OUTPUT_COLUMNS)


def profile_sold(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The residential rows of the profile window, columns as the combined table."""
    return stages.residential_sold(spark, data_dir, as_of, "profile")


def type_profile_of(rows: DataFrame) -> DataFrame:
    """``(Column, DataType)``: int64, float64 or object from all non-null values of each column."""
    cols = rows.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(F.col(c).rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(parse_number(c).isNotNull()).alias(f"f{i}"),
        ]
    counts = rows.agg(*aggs)

    def label(i: int):
        n, ints, floats = F.col(f"n{i}"), F.col(f"i{i}"), F.col(f"f{i}")
        return (
            F.when(n == 0, F.lit("float64"))
            .when(ints == n, F.lit("int64"))
            .when(floats == n, F.lit("float64"))
            .otherwise(F.lit("object"))
        )

    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("Column"), label(i).alias("DataType")) for i, c in enumerate(cols)])))


def type_profile(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return type_profile_of(profile_input(spark, data_dir, as_of))


def property_type_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows per raw ``PropertyType`` (null included) and each type's percent of all rows."""
    counts = profile_input(spark, data_dir, as_of).groupBy("PropertyType").agg(F.count(F.lit(1)).alias("RowCount"))
    # The aggregated table has one row per distinct type; the total is a window over it.
    total = F.sum("RowCount").over(Window.partitionBy())
    return counts.select("PropertyType", "RowCount", (F.col("RowCount") / total * 100).alias("Percent")).orderBy(F.desc("RowCount"))


def residential_null_profile_of(residential: DataFrame) -> DataFrame:
    prof = missing_profile(residential, "MissingCount", "MissingPercent", column_name="Column")
    return prof.withColumn("Above90PercentMissing", F.coalesce(F.col("MissingPercent") > 90, F.lit(False))).orderBy(
        F.desc("MissingPercent")
    )


def residential_null_profile(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return residential_null_profile_of(profile_sold(spark, data_dir, as_of))


def high_missing_columns_of(null_profile: DataFrame) -> DataFrame:
    advice = F.when(F.col("Column").isin(CORE_FIELDS), F.lit("Retain core field")).otherwise(F.lit("Consider dropping"))
    return null_profile.where("Above90PercentMissing").withColumn("DropRecommendation", advice)


def high_missing_columns(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return high_missing_columns_of(residential_null_profile(spark, data_dir, as_of))


def numeric_distribution_of(residential: DataFrame, fields=PROFILED_NUMERIC) -> DataFrame:
    """One row per present numeric field: min, max, mean, exact median and percentiles."""
    present = [f for f in fields if f in residential.columns]
    typed = residential.select(*[parse_number(f).alias(f) for f in present])
    outputs = {}
    for f in present:
        outputs[f"{f}|median"] = (f, 0.5)
        for name, p in DISTRIBUTION_PROBS:
            outputs[f"{f}|{name}"] = (f, p)
    quant = wide_quantiles(typed, [], outputs)
    simple = typed.agg(*[F.min(f).alias(f"{f}|min") for f in present], *[F.max(f).alias(f"{f}|max") for f in present], *[F.avg(f).alias(f"{f}|mean") for f in present])
    both = simple.withColumn("__k", F.lit(1)).join(quant.withColumn("__k", F.lit(1)), "__k", "left")
    stats = ["min", "max", "mean", "median"] + [n for n, _p in DISTRIBUTION_PROBS]
    rows = [F.struct(F.lit(f).alias("field"), *[F.col(f"`{f}|{s}`").alias(s) for s in stats]) for f in present]
    return both.select(F.inline(F.array(*rows)))


def numeric_distribution(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return numeric_distribution_of(profile_sold(spark, data_dir, as_of))


def required_numeric_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return numeric_distribution_of(profile_sold(spark, data_dir, as_of), IQR_FIELDS)


def headline_stats_of(all_rows: DataFrame) -> DataFrame:
    res = is_residential("PropertyType")
    price = F.when(res, parse_number("ClosePrice"))
    shares = all_rows.agg(
        (F.try_divide(F.count_if(res), F.count(F.lit(1))) * 100).alias("residential_share_percent"),
        F.avg(price).alias("average_close_price"),
    )
    med = wide_quantiles(all_rows.select(price.alias("ClosePrice")), [], {"median_close_price": ("ClosePrice", 0.5)})
    return shares.withColumn("__k", F.lit(1)).join(med.withColumn("__k", F.lit(1)), "__k", "left").select(
        "residential_share_percent", "average_close_price", "median_close_price"
    )


def headline_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return headline_stats_of(profile_input(spark, data_dir, as_of))


def close_vs_list_share(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = profile_sold(spark, data_dir, as_of).select(
        parse_number("ClosePrice").alias("c"), parse_number("ListPrice").alias("l")
    ).where(F.col("c").isNotNull() & F.col("l").isNotNull() & (F.col("l") > 0))
    return rows.agg(
        (F.avg((F.col("c") > F.col("l")).cast("double")) * 100).alias("sold_above_list_percent"),
        (F.avg((F.col("c") < F.col("l")).cast("double")) * 100).alias("sold_below_list_percent"),
        (F.avg((F.col("c") == F.col("l")).cast("double")) * 100).alias("sold_at_list_percent"),
    )


def date_order_violations(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = profile_sold(spark, data_dir, as_of)
    close, listed = parse_timestamp("CloseDate"), parse_timestamp("ListingContractDate")
    return rows.agg(F.count_if(F.coalesce(close < listed, F.lit(False))).cast("long").alias("close_before_listing_rows"))


def top_counties_by_median_price_of(residential: DataFrame, k: int = 10) -> DataFrame:
    priced = residential.select("CountyOrParish", parse_number("ClosePrice").alias("ClosePriceNumeric"))
    medians = segment_summary(
        priced, ["CountyOrParish"], [("ClosePriceNumeric", "median", "ClosePriceNumeric")],
        keep_null_keys=False, count_column="CountyOrParish",
    ).drop("transactions")
    return top_rows(medians, [F.desc_nulls_last("ClosePriceNumeric"), F.asc("CountyOrParish")], k)


def top_counties_by_median_price(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return top_counties_by_median_price_of(profile_sold(spark, data_dir, as_of))


def run_profile(spark: SparkSession, data_dir: str, output_dir: str, as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """Write the residential table, the seven profile reports and the headline figures."""
    out = {"residential": write_dataset(profile_sold(spark, data_dir, as_of), os.path.join(output_dir, "sold_residential_profiled"))}
    residential = spark.read.parquet(out["residential"])
    nulls = residential_null_profile_of(residential)
    reports = {
        "type_profile": type_profile(spark, data_dir, as_of),
        "property_type_counts": property_type_counts(spark, data_dir, as_of),
        "residential_null_profile": nulls,
        "high_missing_columns": high_missing_columns_of(nulls),
        "numeric_distribution": numeric_distribution_of(residential),
        "required_numeric_summary": numeric_distribution_of(residential, IQR_FIELDS),
        "top_counties_by_median_price": top_counties_by_median_price_of(residential),
        "headline_stats": headline_stats(spark, data_dir, as_of),
        "close_vs_list_share": close_vs_list_share(spark, data_dir, as_of),
        "date_order_violations": date_order_violations(spark, data_dir, as_of),
    }
    for name, df in reports.items():
        out[name] = write_report(df, os.path.join(output_dir, name))
    return out
