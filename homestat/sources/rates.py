"""The weekly 30-year fixed mortgage rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from homestat.functions.parse import parse_date, parse_number


def rate_series_scan(observations: DataFrame) -> DataFrame:
    """``(date, rate_30yr_fixed)`` from a two-column series, renamed by position.

    The first column is an ISO date (null if it is not one); the second is the
    rate in percent, null for '.', empty or any other non-number. Repeated weeks stay.
    """
    if len(observations.columns) != 2:
        raise ValueError(f"rate series must have exactly two columns, got {observations.columns}")
    first, second = observations.columns
    return observations.select(
        parse_date(first).alias("date"),
        parse_number(second).alias("rate_30yr_fixed"),
    )
