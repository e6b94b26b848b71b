"""Row-level quality flags and their counts.

A comparison with a missing value is false here, so every flag is wrapped in
``coalesce(..., false)``: flags are never null, and ``filter(~flag)`` keeps rows
whose measure is missing instead of silently dropping them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _flag(expr: Column) -> Column:
    return F.coalesce(expr, F.lit(False))


def timeline_flags(df: DataFrame) -> DataFrame:
    """Listing or purchase after close, and purchase before listing; equal dates pass."""
    lst, pur, clo = F.col("ListingContractDate"), F.col("PurchaseContractDate"), F.col("CloseDate")
    return df.withColumns(
        {
            "listing_after_close_flag": _flag(lst > clo),
            "purchase_after_close_flag": _flag(pur > clo),
            "negative_timeline_flag": _flag(pur < lst),
        }
    )


# State bounding box used to call coordinates implausible: (lat_min, lat_max, lon_min, lon_max).
STATE_BBOX = (32.0, 42.5, -125.0, -114.0)


def coordinate_flags(df: DataFrame, bbox: tuple[float, float, float, float] = STATE_BBOX) -> DataFrame:
    """Missing, zero, positive-longitude and out-of-box coordinates; flags overlap."""
    lat, lon = F.col("Latitude"), F.col("Longitude")
    lat_min, lat_max, lon_min, lon_max = bbox
    return df.withColumns(
        {
            "missing_coordinate_flag": lat.isNull() | lon.isNull(),
            "zero_coordinate_flag": _flag(lat == 0) | _flag(lon == 0),
            "positive_longitude_flag": _flag(lon > 0),
            "implausible_coordinate_flag": _flag(lat < lat_min)
            | _flag(lat > lat_max)
            | _flag(lon < lon_min)
            | _flag(lon > lon_max),
        }
    )


def invalid_numeric_rule() -> Column:
    """Non-positive price or area, or negative days on market, bedrooms or bathrooms; never null."""
    return (
        _flag(F.col("ClosePrice") <= 0)
        | _flag(F.col("LivingArea") <= 0)
        | _flag(F.col("DaysOnMarket") < 0)
        | _flag(F.col("BedroomsTotal") < 0)
        | _flag(F.col("BathroomsTotalInteger") < 0)
    )


def invalid_numeric_flag(df: DataFrame, name: str = "invalid_numeric_flag") -> DataFrame:
    """Add the basic numeric rule as flag ``name``."""
    return df.withColumn(name, invalid_numeric_rule())


def combine_flags(df: DataFrame, flags: Sequence[str], name: str) -> DataFrame:
    """Row-wise OR of boolean flag columns."""
    return df.withColumn(name, reduce(or_, [F.col(f) for f in flags]))


def drop_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose (never-null) flag is false."""
    return df.where(~F.col(flag))


TIMELINE_FLAGS = ["listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag"]
COORDINATE_FLAGS = [
    "missing_coordinate_flag",
    "zero_coordinate_flag",
    "positive_longitude_flag",
    "implausible_coordinate_flag",
]
CLEANING_FLAGS = TIMELINE_FLAGS + COORDINATE_FLAGS + ["invalid_numeric_flag"]


def flag_counts(df: DataFrame, flags: Sequence[str], labels: dict[str, str] | None = None) -> DataFrame:
    """``(check, record_count)``: how many rows raise each flag, in one aggregate pass."""
    labels = labels or {}
    counts = df.agg(*[F.count_if(F.col(f)).alias(f) for f in flags])
    pairs = [F.struct(F.lit(labels.get(f, f)).alias("check"), F.col(f).cast("long").alias("record_count")) for f in flags]
    return counts.select(F.inline(F.array(*pairs)))
