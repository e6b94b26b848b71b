import datetime as dt

from pyspark.sql import functions as F

from homestat.operators import quality
from homestat.operators.metrics import metric_ready_filter, summary_ready_filter


def test_coordinate_flags_golden(spark):
    df = spark.createDataFrame([(32.0, -125.0), (0.0, 0.0), (34.0, 118.0), (None, -130.0)], "Latitude double, Longitude double")
    got = [tuple(r) for r in quality.coordinate_flags(df).select(*quality.COORDINATE_FLAGS).collect()]
    assert got == [
        (False, False, False, False),
        (False, True, False, True),
        (False, False, True, True),
        (True, False, False, True),
    ]


def test_invalid_rule_keeps_missing_measures(spark):
    cols = "ClosePrice double, LivingArea double, DaysOnMarket double, BedroomsTotal double, BathroomsTotalInteger double"
    rows = [(None, 1000.0, 5.0, 2.0, 1.0), (0.0, 1000.0, 5.0, 2.0, 1.0), (10.0, 1000.0, 0.0, 2.0, 1.0), (10.0, 1000.0, 5.0, -1.0, 1.0)]
    df = quality.invalid_numeric_flag(spark.createDataFrame(rows, cols))
    assert [r.invalid_numeric_flag for r in df.collect()] == [False, True, False, True]
    kept = quality.drop_flagged(df, "invalid_numeric_flag")
    assert kept.count() == 2
    assert kept.where(F.col("ClosePrice").isNull()).count() == 1


def test_timeline_flags_equal_dates_pass(spark):
    d = dt.datetime(2024, 5, 1)
    df = spark.createDataFrame(
        [(d, d, d), (d + dt.timedelta(days=1), d, d), (d, d - dt.timedelta(days=1), d), (None, d, d)],
        "ListingContractDate timestamp_ntz, PurchaseContractDate timestamp_ntz, CloseDate timestamp_ntz",
    )
    got = [tuple(r) for r in quality.timeline_flags(df).select(*quality.TIMELINE_FLAGS).collect()]
    assert got == [(False, False, False), (True, False, True), (False, False, True), (False, False, False)]


def test_flag_counts_never_null(spark):
    df = spark.createDataFrame([(True, False), (False, False)], "a boolean, b boolean")
    got = {r.check: r.record_count for r in quality.flag_counts(df, ["a", "b"], {"b": "b_removed"}).collect()}
    assert got == {"a": 1, "b_removed": 0}


def test_metric_and_summary_ready(spark):
    cols = (
        "ClosePrice double, ListPrice double, OriginalListPrice double, LivingArea double, DaysOnMarket double, "
        "price_ratio double, close_to_original_list_ratio double, price_per_sqft double, days_on_market double, "
        "listing_to_contract_days long, contract_to_close_days long"
    )
    row = (0.0, 10.0, 10.0, 100.0, 3.0, 0.0, 0.0, 0.0, 3.0, 1, 2)
    df = spark.createDataFrame([row], cols)
    assert metric_ready_filter(df).count() == 0
    assert summary_ready_filter(df).count() == 1
