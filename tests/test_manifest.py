import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from homestat.sources.manifest import chosen_files, file_manifest, month_window

SCHEMA = "file_name string, size_bytes long, modified_at timestamp_ntz, column_names array<string>"


def _listing(spark, names):
    # A made-up drop-folder listing.
    return spark.createDataFrame([(n, 1, dt.datetime(2025, 1, 1), ["k"]) for n in names], SCHEMA)


def test_window_rules(spark):
    names = [f"CRMLSSold2024{m:02d}.csv" for m in range(1, 13)] + [f"CRMLSListing2024{m:02d}.csv" for m in range(1, 12)]
    names += ["CRMLSSold202501 (1).csv", "CRMLSSold2025_02_backup.csv", "CRMLSListing20250.csv", "CRMLSSold202502.csv.tmp"]
    win = month_window(_listing(spark, names), "2025-01-15")
    ends = {r.rule: r.end for r in win.groupBy("rule").agg(F.max("month").alias("end"), F.min("month").alias("start")).collect()}
    assert ends == {"combine": "202412", "profile": "202412", "enrich": "202411"}
    assert win.where("rule = 'combine'").count() == 12


def test_manifest_prefers_filled_and_reports_missing(spark):
    names = ["CRMLSSold202401.csv", "CRMLSSold202401_filled.csv", "CRMLSSold202403.csv", "CRMLSListing202401.csv",
             "CRMLSListing202403.csv", "crmlssold202402.csv"]
    man = file_manifest(_listing(spark, names), "2024-04-10")
    got = {(r.feed, r.month): (r.file_name, r.status) for r in man.collect()}
    assert got[("sold", "202401")] == ("CRMLSSold202401_filled.csv", "filled")
    assert got[("sold", "202402")] == (None, "missing")
    assert got[("sold", "202403")] == ("CRMLSSold202403.csv", "plain")
    assert got[("listing", "202402")] == (None, "missing")
    assert chosen_files(man, "sold") == ["CRMLSSold202401_filled.csv", "CRMLSSold202403.csv"]


def test_empty_window_is_an_error(spark):
    names = ["CRMLSSold202401.csv", "CRMLSListing202401.csv"]
    with pytest.raises(PySparkException):
        month_window(_listing(spark, names), "2024-01-10").collect()


def test_feed_without_files_is_an_error(spark):
    names = ["CRMLSSold202301.csv", "CRMLSListing202401.csv"]
    with pytest.raises(Exception):
        month_window(_listing(spark, names), "2024-03-10").collect()
