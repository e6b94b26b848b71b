"""Derived price, ratio and timing metrics of a sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.functions.arith import floor_days_between, safe_divide
from homestat.functions.parse import month_key


def sale_metrics(df: DataFrame, guarded: bool = True, missing_month: str | None = None) -> DataFrame:
    """Add the seven sale metrics.

    ``price_ratio``, ``close_to_original_list_ratio`` and ``price_per_sqft`` divide
    ``ClosePrice`` by list price, original list price and living area, null unless
    the divisor is positive. ``YrMo`` is the close month (``missing_month`` when the
    close date is absent). Day spans are floored whole days; negatives are kept.
    """

    def div(n: str, d: str) -> Column:
        return safe_divide(n, d) if guarded else F.col(n) / F.col(d)

    return df.withColumns(
        {
            "price_ratio": div("ClosePrice", "ListPrice"),
            "close_to_original_list_ratio": div("ClosePrice", "OriginalListPrice"),
            "price_per_sqft": div("ClosePrice", "LivingArea"),
            "days_on_market": F.col("DaysOnMarket"),
            "YrMo": month_key("CloseDate", missing_month),
            "listing_to_contract_days": floor_days_between("ListingContractDate", "PurchaseContractDate"),
            "contract_to_close_days": floor_days_between("PurchaseContractDate", "CloseDate"),
        }
    )


def metric_ready_filter(df: DataFrame) -> DataFrame:
    """Positive close, list and original list price and area, non-negative days; null fails."""
    cond = (
        (F.col("ClosePrice") > 0)
        & (F.col("ListPrice") > 0)
        & (F.col("OriginalListPrice") > 0)
        & (F.col("LivingArea") > 0)
        & (F.col("DaysOnMarket") >= 0)
    )
    return df.where(F.coalesce(cond, F.lit(False)))


def summary_ready_filter(df: DataFrame) -> DataFrame:
    """All three ratios present and all three day counts present and non-negative."""
    cond = (
        F.col("price_ratio").isNotNull()
        & F.col("close_to_original_list_ratio").isNotNull()
        & F.col("price_per_sqft").isNotNull()
        & (F.col("days_on_market") >= 0)
        & (F.col("listing_to_contract_days") >= 0)
        & (F.col("contract_to_close_days") >= 0)
    )
    return df.where(F.coalesce(cond, F.lit(False)))
