import math
import random

import numpy as np
from pyspark.sql import functions as F

from homestat.operators.quantiles import grouped_quantiles, wide_quantiles
from homestat.operators.segments import segment_summary


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(4000):
        key = "hot" if i % 3 else rng.choice(["a", "b", None])
        rows.append((key, float(rng.randint(0, 80)) if i % 17 else None, rng.random() * 5))
    # Odd rows: an all-null measure group and a one-row group.
    rows += [("empty", None, None), ("one", 5.0, 1.5)]
    return rows


def _brute(rows, probs):
    out = {}
    for key in {r[0] for r in rows}:
        for idx, m in ((1, "x"), (2, "y")):
            vals = sorted(r[idx] for r in rows if r[0] == key and r[idx] is not None)
            if vals:
                for p in probs:
                    out[(key, m, p)] = float(np.quantile(vals, p, method="linear"))
    return out


def test_exact_quantiles_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, x double, y double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    want = _brute(rows, probs)
    got = grouped_quantiles(df, ["k"], {"x": "x", "y": "y"}, probs).collect()
    got = {(r["__g"]["k"], r["__m"], r["__p"]): r["__q"] for r in got}
    assert set(got) == set(want)
    for key, value in want.items():
        assert abs(got[key] - value) < 1e-9, key


def test_extreme_values_leave_the_other_ranks_exact(spark):
    rng = random.Random(5)
    values = [rng.gauss(0, 1) for _ in range(3000)] + [1 + i * 2.0**-52 for i in range(500)]
    values += [float("inf"), float("-inf"), 1e300, -1e300, 5e-324, 0.0, -0.0]
    probs = [0.0, 0.1, 0.5, 0.8, 0.81, 0.999, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["__p"]: r["__q"] for r in grouped_quantiles(df, [], {"v": "v"}, probs).collect()}
    ordered = sorted(values)
    for p in probs:
        at = (len(ordered) - 1) * p
        low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
        want = low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high
        assert got[p] == want, p


def test_an_empty_input_has_no_quantiles(spark):
    df = spark.createDataFrame([], "k string, v double")
    assert grouped_quantiles(df, ["k"], {"v": "v"}, [0.5]).collect() == []


def test_iqr_golden(spark):
    df = spark.createDataFrame([(v,) for v in [100.0, 200.0, 300.0, 400.0, 10000.0, None]], "v double")
    got = wide_quantiles(df, [], {"q1": ("v", 0.25), "q3": ("v", 0.75), "med": ("v", 0.5)}).first()
    assert (got.q1, got.q3, got.med) == (200.0, 400.0, 300.0)


def test_segment_summary_null_key_and_counts(spark):
    rows = [(None, "1", 10.0), (None, "1", 20.0), (None, None, 30.0), ("A", "2", 5.0)]
    df = spark.createDataFrame(rows, "CountyOrParish string, ListingKey string, ClosePrice double")
    measures = [("median_close_price", "median", "ClosePrice"), ("average_close_price", "mean", "ClosePrice")]
    out = segment_summary(df, ["CountyOrParish"], measures).collect()
    assert [(r.CountyOrParish, r.transactions, r.median_close_price, r.average_close_price) for r in out] == [
        (None, 2, 20.0, 20.0),
        ("A", 1, 5.0, 5.0),
    ]


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "v double")
    assert grouped_quantiles(df, [], {"v": "v"}, [0.5]).first()["__q"] == 2.0
    assert grouped_quantiles(df, [], {"v": F.col("v") * 2}, [0.5]).first()["__q"] == 4.0


def _scans(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    return final.count("FileScan")
