import datetime as dt
import random

from homestat.plans.price_model import estimate_later_sales

SCHEMA = (
    "ListingKey string, CloseDate timestamp_ntz, ClosePrice double, CountyOrParish string, City string, "
    "PropertySubType string, LivingArea double, LotSizeAcres string, BedroomsTotal double, "
    "BathroomsTotalInteger double, YearBuilt string, Latitude double, Longitude double"
)


def test_later_sales_are_estimated_from_earlier_ones(spark):
    rng = random.Random(2)

    def home(key, day, county, area, price):
        return (key, day, price, county, "Town", "House", area, "0.2", 3.0, 2.0, "1990", 34.0, -118.0)

    known, later = dt.datetime(2025, 5, 1), dt.datetime(2026, 1, 1)
    rows = []
    for _ in range(1500):
        county, area = rng.choice(["dear", "cheap"]), rng.uniform(800, 3000)
        rows.append(home("k", known, county, area, area * (900 if county == "dear" else 200) * rng.uniform(0.9, 1.1)))
    asked = [("dear", 2000.0, 1_800_000), ("cheap", 2000.0, 400_000), ("new place", None, None), (None, None, None)]
    rows += [home(str(i), later, county, area, 1.0) for i, (county, area, _want) in enumerate(asked)]
    rows += [home("no date", None, "dear", 1.0, 1.0), home("no price", later, "dear", 1.0, None)]
    got = {r.ListingKey: r.predicted_close_price for r in estimate_later_sales(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"0", "1", "2", "3"}
    assert all(0 < price < 3_000_000 for price in got.values())
    for i, (_county, _area, want) in enumerate(asked[:2]):
        assert abs(got[str(i)] / want - 1) < 0.25
