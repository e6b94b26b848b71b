from homestat.plans import ingest, profile


def test_types_come_from_all_values(spark):
    rows = [("1", "1", "1", None, "2024-01-05"), ("-2", "2.5", "x", None, None), (None, "1e3", "3", None, None)]
    df = spark.createDataFrame(rows, "i string, f string, o string, empty string, d string")
    got = dict(map(tuple, profile.type_profile_of(df).collect()))
    assert got == {"i": "int64", "f": "float64", "o": "object", "empty": "float64", "d": "object"}


def test_only_columns_of_the_feed_are_profiled(spark, small_dir):
    got = [r["Column"] for r in profile.type_profile(spark, small_dir).collect()]
    assert got == ingest.combine_sold_residential(spark, small_dir).columns
    assert not {"source_file", "lonfilled", "latfilled"} & set(got)
