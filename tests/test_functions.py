import datetime as dt

from pyspark.sql import functions as F

from homestat.functions import floor_days_between, is_residential, month_key, parse_number, parse_timestamp, safe_divide
from homestat.functions.parse import parse_date


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_number_golden(spark):
    values = ["1e3", "1,200", "$5", "NaN", "12d", " 7 ", "614500.0", "614500", "-3", ".5", "5.", "-", "1f", None, " 42\t"]
    got = _one(spark, values, parse_number)
    assert got == [1000.0, None, None, None, None, 7.0, 614500.0, 614500.0, -3.0, 0.5, 5.0, None, None, None, 42.0]


def test_parse_timestamp_golden(spark):
    values = [
        "2024-01-05", "2024-01-05T10:20:30", "2024-01-05 10:20:30.123456", "03/15/2025", "0000-00-00",
        "2025-02-30", "9999-12-31", "TBD", "N/A", "", None, "1677-01-01", "1676-12-31",
    ]
    got = _one(spark, values, parse_timestamp)
    assert got[0] == dt.datetime(2024, 1, 5)
    assert got[1] == dt.datetime(2024, 1, 5, 10, 20, 30)
    assert got[2] == dt.datetime(2024, 1, 5, 10, 20, 30, 123456)
    assert got[3:11] == [None] * 8
    assert got[11] == dt.datetime(1677, 1, 1)
    assert got[12] is None


def test_floor_days(spark):
    rows = [
        (dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 2, 0)),  # minus 12 hours
        (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),  # plus 2 hours across midnight
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31)),
        (None, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(floor_days_between("a", "b")).collect()] == [-1, 0, 30, None]


def test_days_do_not_depend_on_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [
        (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 11, 2, 45)),  # clocks go forward in between
        (dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 10, 12)),
        (dt.datetime(2024, 11, 2, 12), dt.datetime(2024, 11, 3, 11, 59)),  # clocks go back
        (dt.datetime(2024, 11, 4), dt.datetime(2024, 11, 2, 0, 0, 0, 1)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz").select(floor_days_between("a", "b"))
    try:
        for name in ("UTC", "America/Los_Angeles", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r[0] for r in df.select("*").collect()] == [1, 1, 0, -2], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_safe_divide(spark):
    df = spark.createDataFrame([(10.0, 4.0), (10.0, 0.0), (10.0, -2.0), (10.0, None), (None, 2.0)], "n double, d double")
    assert [r[0] for r in df.select(safe_divide("n", "d")).collect()] == [2.5, None, None, None, None]


def test_residential(spark):
    values = ["Residential", "Residential\t", " Residential ", "residential", "RESIDENTIAL", "ResidentialLease", None]
    assert _one(spark, values, is_residential) == [True, True, True, False, False, False, False]


def test_month_key(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 23, 30),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(month_key("t")).collect()] == ["2024-03", None]
    assert [r[0] for r in df.select(month_key("t", "NaT")).collect()] == ["2024-03", "NaT"]


def test_text_with_a_last_line_feed_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "d string")
    got = rows.select(parse_date("d").isNotNull(), parse_timestamp("d").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
