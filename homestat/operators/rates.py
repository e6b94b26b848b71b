"""Monthly mortgage rates and their attachment to sales and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homestat.functions.parse import month_key


def monthly_rate_mean(series: DataFrame) -> DataFrame:
    """``(year_month, rate_30yr_fixed)``: plain mean per calendar month; undated rows dropped."""
    return (
        series.where(F.col("date").isNotNull())
        .groupBy(month_key("date").alias("year_month"))
        .agg(F.avg("rate_30yr_fixed").alias("rate_30yr_fixed"))
    )


def attach_monthly_rate(df: DataFrame, monthly: DataFrame, date_col: str) -> DataFrame:
    """Add ``year_month`` of ``date_col`` and the month's rate by a many-to-one left join.

    The monthly table has one row per calendar month, a bound that does not grow
    with the facts, so it is broadcast and the fact rows are never shuffled.
    """
    with_month = df.withColumn("year_month", month_key(date_col))
    return with_month.join(F.broadcast(monthly), "year_month", "left").select(
        *with_month.columns, monthly["rate_30yr_fixed"]
    )


def join_coverage(tables: dict[str, DataFrame], column: str = "rate_30yr_fixed") -> DataFrame:
    """``(table, null_rate_rows, passed)``: rows left without a rate; passes when all are zero."""
    parts = [t.agg(F.count_if(F.col(column).isNull()).cast("long").alias("null_rate_rows")).select(
        F.lit(name).alias("table"), "null_rate_rows") for name, t in tables.items()]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    # One row per table, so a window over the whole result is a single tiny task.
    return combined.withColumn("passed", F.bool_and(F.col("null_rate_rows") == 0).over(Window.partitionBy()))
