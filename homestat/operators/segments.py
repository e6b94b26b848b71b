"""Market-segment summaries: volume, exact medians and means per group of sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.operators.quantiles import quantiles_of_counts, value_counts

# Measures of the full summary, in output order: (name, kind, source column).
FULL_MEASURES = [
    ("median_close_price", "median", "ClosePrice"),
    ("average_close_price", "mean", "ClosePrice"),
    ("median_price_ratio", "median", "price_ratio"),
    ("median_close_to_original_list_ratio", "median", "close_to_original_list_ratio"),
    ("median_ppsf", "median", "price_per_sqft"),
    ("median_days_on_market", "median", "days_on_market"),
    ("median_listing_to_contract_days", "median", "listing_to_contract_days"),
    ("median_contract_to_close_days", "median", "contract_to_close_days"),
]


# Measure that counts a group's rows: 1 where the counted column has a value, else 0.
COUNTED = "__counted"


def segment_summary(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[tuple[str, str, str]] = FULL_MEASURES,
    keep_null_keys: bool = True,
    count_column: str = "ListingKey",
) -> DataFrame:
    """One row per distinct key combination: ``transactions`` then each measure.

    ``transactions`` counts non-null ``count_column`` values, repeated rows each
    time. Null keys form a group unless ``keep_null_keys`` is false. Medians are
    exact (see ``grouped_quantiles``); means skip nulls. Largest groups first.

    Counts, means and medians all come from the same value counts, so the rows are
    read once.
    """
    rows = df if keep_null_keys else df.dropna(subset=list(keys))
    counted = F.when(F.col(count_column).isNotNull(), 1.0).otherwise(0.0)
    counts = value_counts(rows, keys, {COUNTED: counted, **{src: src for _n, _k, src in measures}})

    def total(source: str, value: Column) -> Column:
        return F.sum(F.when(F.col("__m") == source, value))

    value, times = F.col("__v"), F.col("__c")
    totals = counts.groupBy("__g").agg(
        total(COUNTED, value * times).cast("long").alias("transactions"),
        *[(total(src, value * times) / total(src, times)).alias(name) for name, kind, src in measures if kind == "mean"],
    )
    medians = quantiles_of_counts(counts, [0.5]).groupBy("__g").agg(
        *[F.max(F.when(F.col("__m") == src, F.col("__q"))).alias(name) for name, kind, src in measures if kind == "median"]
    )
    return totals.join(medians, "__g", "left").select(
        *[F.col("__g")[k].alias(k) for k in keys],
        "transactions",
        *[F.col(name) for name, _k, _s in measures],
    ).orderBy(F.desc("transactions"))


def top_rows(df: DataFrame, order: Sequence, n: int = 10) -> DataFrame:
    """The first ``n`` rows in an explicit order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)
