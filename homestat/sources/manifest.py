"""Month windows and the file manifest of the extract drop folder.

The folder listing (``extract_files``: one row per file) is small and fixed in
size, so these are tiny plans. Only the chosen file names reach the driver, where
they become an ``IN`` filter that Parquet pushes into the record scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOLD_PREFIX = "CRMLSSold"
LISTING_PREFIX = "CRMLSListing"
FILLED_SUFFIX = "_filled"
EXTENSION = ".csv"
FIRST_MONTH = "202401"
# The month in the name of a chosen file.
FILE_MONTH = "[0-9]{6}"
DEFAULT_AS_OF = "2026-06-15"

# Window rules: 'combine' ends at the last completed month, 'profile' also at the latest
# sold month, 'enrich' also at the latest listing month.
RULES = ("combine", "profile", "enrich")
FEEDS = ("sold", "listing")


class ManifestError(ValueError):
    """Raised when a window is empty or a feed has no usable file."""


def _as_of_literal(as_of: str | dt.date | None):
    return F.to_date(F.lit(str(as_of or DEFAULT_AS_OF)))


def month_token(name_col, prefix: str, drop_suffix: str | None = None):
    """The six-digit month token of a feed file name, or null for any other name."""
    pattern = "^" + prefix + r"(.*)\.csv$"
    inner = F.when(name_col.rlike(pattern), F.regexp_extract(name_col, pattern, 1))
    if drop_suffix:
        inner = F.regexp_replace(inner, f"{drop_suffix}$", "")
    return F.when(inner.rlike(r"^[0-9]{6}$"), inner)


def month_window(extract_files: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Months each rule reads, as ``(rule, month)`` with month ``yyyyMM``.

    From 2024-01 through the last calendar month ending before ``as_of``,
    clamped by the feeds' latest month tokens. An empty window or a feed without
    tokens fails the query with a clear error.
    """
    name = F.col("file_name")
    tokens = extract_files.select(
        month_token(name, SOLD_PREFIX, FILLED_SUFFIX).alias("sold_token"),
        month_token(name, LISTING_PREFIX).alias("listing_token"),
    ).agg(F.max("sold_token").alias("S"), F.max("listing_token").alias("T"))
    last = F.date_format(F.add_months(F.trunc(_as_of_literal(as_of), "month"), -1), "yyyyMM")
    guarded_last = (
        F.when(F.col("S").isNull(), F.raise_error(F.lit("no sold extract file with a month token")))
        .when(F.col("T").isNull(), F.raise_error(F.lit("no listing extract file with a month token")))
        .otherwise(last)
    )
    ends = tokens.select(guarded_last.alias("L"), "S", "T").select(
        F.inline(
            F.array(
                F.struct(F.lit("combine").alias("rule"), F.col("L").alias("end")),
                F.struct(F.lit("profile").alias("rule"), F.least("L", "S").alias("end")),
                F.struct(F.lit("enrich").alias("rule"), F.least("L", "S", "T").alias("end")),
            )
        )
    )
    checked_end = F.when(
        F.col("end") < F.lit(FIRST_MONTH),
        F.raise_error(F.concat(F.lit("empty month window for rule "), F.col("rule"))),
    ).otherwise(F.col("end"))
    start = F.to_date(F.lit(FIRST_MONTH), "yyyyMM")
    return (
        ends.select("rule", checked_end.alias("end"))
        .select("rule", F.explode(F.sequence(start, F.to_date("end", "yyyyMM"), F.expr("interval 1 month"))).alias("m"))
        .select("rule", F.date_format("m", "yyyyMM").alias("month"))
    )


def file_manifest(
    extract_files: DataFrame, as_of: str | dt.date | None = None, rule: str = "combine"
) -> DataFrame:
    """One row per feed and window month: ``(feed, month, file_name, status)``.

    Sold months prefer the exact ``CRMLSSold<m>_filled.csv`` name (status
    ``filled``), else ``CRMLSSold<m>.csv`` (``plain``), else null (``missing``).
    Listing months take ``CRMLSListing<m>.csv`` or are ``missing``. Names match
    exactly, so copies, backups and temporary files are never chosen.
    """
    if rule not in RULES:
        raise ManifestError(f"unknown window rule {rule!r}; expected one of {RULES}")
    months = month_window(extract_files, as_of).where(F.col("rule") == rule).select("month")
    names = extract_files.select(F.col("file_name").alias("present")).distinct()
    candidates = months.select(
        "month",
        F.inline(
            F.array(
                F.struct(
                    F.lit("sold").alias("feed"),
                    F.concat(F.lit(SOLD_PREFIX), "month", F.lit(FILLED_SUFFIX + EXTENSION)).alias("first"),
                    F.concat(F.lit(SOLD_PREFIX), "month", F.lit(EXTENSION)).alias("second"),
                ),
                F.struct(
                    F.lit("listing").alias("feed"),
                    F.lit(None).cast("string").alias("first"),
                    F.concat(F.lit(LISTING_PREFIX), "month", F.lit(EXTENSION)).alias("second"),
                ),
            )
        ),
    )
    first = names.withColumnRenamed("present", "first_present")
    second = names.withColumnRenamed("present", "second_present")
    joined = candidates.join(
        F.broadcast(first), candidates["first"] == first["first_present"], "left"
    ).join(F.broadcast(second), candidates["second"] == second["second_present"], "left")
    return joined.select(
        "feed",
        "month",
        F.coalesce("first_present", "second_present").alias("file_name"),
        F.when(F.col("first_present").isNotNull(), F.lit("filled"))
        .when(F.col("second_present").isNotNull(), F.lit("plain"))
        .otherwise(F.lit("missing"))
        .alias("status"),
    )


def chosen_files(manifest: DataFrame, feed: str) -> list[str]:
    """Names of the chosen files of one feed; raises if the feed has none.

    The manifest has one row per window month, so this small list is the only
    thing collected; it is used as a pushed-down ``IN`` filter on the record scan.
    """
    rows = (
        manifest.where((F.col("feed") == feed) & F.col("file_name").isNotNull())
        .select("file_name")
        .collect()
    )
    names = sorted(r.file_name for r in rows)
    if not names:
        raise ManifestError(f"no {feed} extract file was found for any month of the window")
    return names


def missing_months(manifest: DataFrame) -> DataFrame:
    """The window months of each feed that have no file, for the run report."""
    return manifest.where(F.col("status") == "missing").select("feed", "month")
