import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from homestat.plans.market import gaps_of, latest_reports, market_balance, with_comparables

SALE = "PropertySubType string, Latitude double, Longitude double, CloseDate timestamp_ntz, price_per_sqft double"
LISTING = "id long, PropertySubType string, Latitude double, Longitude double, ListingContractDate timestamp_ntz"


def test_balance_counts_distinct_keys_and_keeps_null_places(spark):
    schema = "CountyOrParish string, year_month string, ListingKey string"
    listings = spark.createDataFrame([("A", "2025-01", "1"), ("A", "2025-01", "1"), (None, None, "2"), ("B", "2025-01", None)], schema)
    sales = spark.createDataFrame([("A", "2025-01", "7"), ("A", "2025-01", "8"), ("A", "2025-02", "7"), (None, None, "9")], schema)
    rates = spark.createDataFrame([("2025-01", 6.5)], "year_month string, rate_30yr_fixed double")
    got = {tuple(r) for r in market_balance(listings, sales, rates).collect()}
    assert got == {
        ("A", "2025-01", 1, 2, 2.0, 6.5),
        ("A", "2025-02", 0, 1, None, None),
        ("B", "2025-01", 0, 0, None, 6.5),
        (None, None, 1, 1, 1.0, None),
    }


def test_the_latest_report_of_a_sale_stays(spark):
    day, later = dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 5, 9)
    rows = [
        ("S202502.csv", "1", day, None, None, 10.0),
        ("S202503.csv", "1", later, None, None, 5.0),  # same contract day, later file
        ("S202503.csv", "1", later, None, None, None),
        ("S202502.csv", "1", dt.datetime(2025, 1, 6), None, None, 7.0),  # another contract
        ("S202502.csv", None, day, None, None, 1.0),
        ("S202502.csv", None, day, None, None, 1.0),
        ("S202502.csv", "2", None, None, None, 2.0),
    ]
    schema = (
        "source_file string, ListingKey string, PurchaseContractDate timestamp_ntz, "
        "ContractStatusChangeDate timestamp_ntz, CloseDate timestamp_ntz, ClosePrice double"
    )
    out = latest_reports(spark.createDataFrame(rows, schema))
    assert "source_file" not in out.columns
    got = sorted((r.ListingKey or "", r.ClosePrice, r.reports) for r in out.collect())
    assert got == [("", 1.0, 1), ("", 1.0, 1), ("1", 5.0, 3), ("1", 7.0, 1), ("2", 2.0, 1)]


def _metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(half))


def test_comparables_match_brute_force(spark):
    rng = random.Random(11)

    def place():
        return 34 + rng.random() * 0.06, -118 - rng.random() * 0.06

    start = dt.datetime(2025, 1, 1)
    sales = [(rng.choice("ab"), *place(), start + dt.timedelta(days=rng.randrange(400), hours=3), rng.random() * 900) for _ in range(900)]
    sales += sales[:200] + [(None, 34.01, -118.01, start, 5.0), ("a", None, -118.0, start, 5.0), ("a", 34.01, -118.01, None, 5.0)]
    listings = [(i, rng.choice("ab"), *place(), start + dt.timedelta(days=rng.randrange(450))) for i in range(60)]
    listings += [(60, *listings[0][1:]), (61, None, 34.01, -118.01, start), (62, "a", 95.0, -118.0, start), (63, "a", 34.01, -118.01, None)]
    want = {}
    for i, kind, lat, lon, listed in listings:
        near = []
        for sold_kind, slat, slon, closed, price in sales:
            if None in (kind, listed, slat, closed) or kind != sold_kind or lat > 90:
                continue
            metres = _metres((lat, lon), (slat, slon))
            if 1 <= (listed.date() - closed.date()).days <= 180 and metres <= 2000:
                near.append((metres, -closed.timestamp(), -price))
        prices = [-n[2] for n in sorted(near)[:10]]
        want[i] = (len(prices), round(statistics.median(prices), 6) if prices else None)
    assert max(n for n, _p in want.values()) == 10
    out = with_comparables(spark.createDataFrame(listings, LISTING), spark.createDataFrame(sales, SALE))
    out = out.select("id", "comparables", F.round("comparable_price_per_sqft", 6).alias("price"))
    assert {r.id: (r.comparables, r.price) for r in out.collect()} == want


def test_price_gaps_match_brute_force(spark):
    rng, start = random.Random(5), dt.datetime(2025, 1, 1)
    sales = []
    for _ in range(500):
        lat, lon = 34 + rng.random() * 0.08, -118 - rng.random() * 0.08
        district = "West" if lon < -118.04 else rng.choice(["East", "Upper"])
        sales.append((district, rng.choice("ab"), lat, lon, start + dt.timedelta(hours=rng.randrange(9600)), rng.uniform(1, 900)))
    sales += sales[:100] + [(None, *sales[0][1:]), ("East", None, *sales[0][2:]), (*sales[0][:4], None, 5.0), (*sales[0][:5], 0.0)]
    want = {}
    valid = [s for s in sales if None not in s and s[5] > 0]
    for a in valid:
        for b in valid:
            if a[0] < b[0] and a[1] == b[1] and abs((a[4].date() - b[4].date()).days) <= 180 and _metres(a[2:4], b[2:4]) <= 2000:
                want.setdefault((a[0], b[0]), []).append(a[5] / b[5])
    assert len(want) == 3
    got = gaps_of(spark.createDataFrame(sales, "UnifiedSchoolDistrict string, " + SALE)).collect()
    assert {(r.district_a, r.district_b): (r.neighbour_pairs, round(r.median_price_ratio, 9)) for r in got} == {
        k: (len(v), round(statistics.median(v), 9)) for k, v in want.items()
    }


def test_price_gaps_compute_the_sales_once(spark):
    sales = spark.range(100).selectExpr(
        "if(id % 2 = 0, 'East', 'West') UnifiedSchoolDistrict", "'a' PropertySubType", "34 + id / 10000 Latitude",
        "-118D Longitude", "timestamp_ntz'2025-01-01 00:00:00' CloseDate", "1D + id price_per_sqft",
    )
    gaps = gaps_of(sales)
    assert [r.neighbour_pairs for r in gaps.collect()] == [2500]
    assert "Range (0, 100" not in gaps._jdf.queryExecution().executedPlan().toString()
