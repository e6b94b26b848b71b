from homestat.plans.drift import SORTING_TASKS, drift_of, number_counts


def test_distance_between_neighbouring_files(spark):
    files = {
        "S202401.csv": ["1", "2", "3", "x"],
        "S202402.csv": ["3", "2", "1", "1", "2", "3"],  # the same shares
        "S202404.csv": ["1", "1", "1", "9"],  # the next file, though a month is missing
        "S202405.csv": ["-5", "-7e3"],
        "S202406.csv": [None, "n/a"],
        "S202407.csv": ["4"],
    }
    rows = [(name, value) for name, values in files.items() for value in values]
    counts = number_counts(spark.createDataFrame(rows, "source_file string, ListPrice string"), "listing", ["ListPrice"])
    got = {r.month: (r.missing_percent, r.distance) for r in drift_of(counts).collect()}
    assert got == {
        "202401": (25.0, None), "202402": (0.0, 0.0), "202404": (0.0, 0.75 - 1 / 3), "202405": (0.0, 1.0),
        "202406": (100.0, None), "202407": (0.0, None),
    }


def test_the_rows_to_sort_are_small_and_counted_in_one_scan(spark):
    rows = spark.range(100).selectExpr("concat('S20240', id % 9 + 1, '.csv') source_file", "cast(id as string) ListPrice")
    counts = number_counts(rows, "listing", ["ListPrice"])
    assert not [name for name, kind in counts.dtypes if kind == "string"]
    drift = drift_of(counts)
    drift.collect()
    plan = drift._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Range (0, 100") == 1
    assert f"{SORTING_TASKS}), REPARTITION_BY_NUM" in plan
