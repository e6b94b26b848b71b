import datetime as dt
import random

import numpy as np
import pytest

from homestat.plans.price_index import price_index_of

SALES = "year_month string, CountyOrParish string, PropertySubType string, LivingArea double, ClosePrice double, CloseDate timestamp_ntz"
MONTHS = ["2024-01", "2024-02", "2024-03", "2024-05"]


def _index(spark, rows):
    day = dt.datetime(2024, 1, 9)
    got = price_index_of(spark.createDataFrame([(*r, day) for r in rows], SALES)).collect()
    return {r.year_month: (r.sales, r.price_index) for r in got}


def _sales(seed=3):
    draw = random.Random(seed)
    return [
        (draw.choice(MONTHS), draw.choice(["A", "B", None, "a"]), draw.choice(["Condo", None]), draw.uniform(400, 4000), draw.uniform(1e5, 2e6))
        for _ in range(400)
    ]


def test_index_equals_least_squares_over_all_rows(spark):
    rows = _sales()
    rows += rows[:30]  # repeated rows count each time
    columns = [(k, v) for k in range(3) for v in {r[k] for r in rows}]
    design = np.array([[*(r[k] == v for k, v in columns), np.log(r[3])] for r in rows], float)
    effects = dict(zip(columns, np.linalg.lstsq(design, np.log([r[4] for r in rows]), rcond=None)[0]))
    got = _index(spark, rows)
    for month in MONTHS:
        want = 100 * np.exp(effects[0, month] - effects[0, "2024-01"])
        assert got[month] == (sum(r[0] == month for r in rows), pytest.approx(want, rel=1e-9))
    dearer = _index(spark, [(*r[:4], 7 * r[4]) for r in rows])
    assert {m: i for m, (_, i) in dearer.items()} == pytest.approx({m: i for m, (_, i) in got.items()})


def test_months_that_no_sales_tie_to_the_base_have_no_index(spark):
    apart = [("2024-06", "Z", "Land", 500.0, 2e5), ("2024-06", "Z", "Land", 900.0, 3e5), ("2024-07", "Z", "Land", 900.0, 3e5)]
    got = _index(spark, _sales() + apart)
    assert got["2024-01"][1] == 100 and got["2024-02"][1] > 0
    assert got["2024-06"] == (2, None) and got["2024-07"] == (1, None)


def test_no_base_month_and_no_sales(spark):
    assert _index(spark, [("2024-02", "A", "Condo", 900.0, 3e5), ("2024-02", "A", "Condo", 0.0, 3e5)]) == {"2024-02": (1, None)}
    assert _index(spark, [("2024-02", "A", "Condo", None, 3e5)]) == {}
