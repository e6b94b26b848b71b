"""Guarded arithmetic and coordinate projection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of the Web Mercator projection (EPSG:3857), in metres.
EARTH_RADIUS_M = 6378137.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient when the denominator is positive; null when it is zero, negative or missing."""
    d = _col(denominator)
    return F.when(d > 0, _col(numerator) / d)


def floor_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (-12 hours gives -1); null if either is null."""
    start, end = _col(start), _col(end)
    # Calendar days between zone-less times, so that no day is an hour short or long in summer time.
    days = F.date_diff(end.cast("date"), start.cast("date"))
    unfinished = start + F.make_dt_interval(days) > end
    return (days - unfinished.cast("int")).cast("long")


def web_mercator_x(lon: Column | str) -> Column:
    """Longitude in degrees to Web Mercator x in metres."""
    return F.lit(EARTH_RADIUS_M) * F.radians(_col(lon))


def web_mercator_y(lat: Column | str) -> Column:
    """Latitude in degrees to Web Mercator y in metres."""
    return F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / 2))
