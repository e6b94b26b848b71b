"""Parsing of extract text into typed values.

All expressions are built-in Spark functions, so they run inside whole-stage
codegen, and none depends on the session time zone or ANSI mode: every cast is
a ``try_cast`` behind a pattern check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: $ would also match before a last line feed.

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces, line breaks).
STRIP_PATTERN = r"(?U)^\s+|\s+$"

# An optionally signed decimal number with an optional exponent; no separators or suffixes.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same number with optional surrounding Unicode white space; anchored, so text fails fast.
PADDED_NUMBER_PATTERN = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# An ISO calendar date, optionally with a time of day and up to six fraction digits.
TIMESTAMP_PATTERN = r"^([0-9]{4})-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"

# An ISO calendar date alone.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Years a timestamp may carry; others are treated as junk.
MIN_YEAR, MAX_YEAR = 1677, 2262


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def is_residential(c: Column | str = "PropertyType", value: str = "Residential") -> Column:
    """True when the stripped value equals ``value`` exactly (case-sensitive); never null."""
    return F.coalesce(strip_ws(c) == F.lit(value), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number becomes null, never NaN."""
    s = _col(c).cast("string")
    return F.when(s.rlike(PADDED_NUMBER_PATTERN), strip_ws(s).try_cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """Text to a zone-less timestamp; junk, impossible dates and far years become null."""
    s = _col(c).cast("string")
    year = F.when(s.rlike(TIMESTAMP_PATTERN), F.regexp_extract(s, TIMESTAMP_PATTERN, 1).try_cast("int"))
    return F.when(year.between(MIN_YEAR, MAX_YEAR), F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """Text in ``yyyy-MM-dd`` to a date; anything else becomes null."""
    s = _col(c).cast("string")
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def month_key(ts: Column | str, missing: str | None = None) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``; ``missing`` (default null) when absent."""
    t = _col(ts)
    key = F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))
    return key if missing is None else F.coalesce(key, F.lit(missing))
