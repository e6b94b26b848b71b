import datetime as dt

import numpy as np

from homestat.operators import nearby


def town(rng, n, days):
    """Homes within about four kilometres."""
    return {"lat": 34 + rng.random(n) * 0.04, "lon": -118 - rng.random(n) * 0.04, "day": rng.integers(*days, n)}


def test_few_pairs_are_compared_in_a_dense_town(monkeypatch):
    rng, compared, metres = np.random.default_rng(3), [], nearby._metres
    asked, sold = town(rng, 500, (180, 200)), town(rng, 40_000, (0, 200))
    sold |= {"closed": sold["day"], "price": rng.random(40_000), "n": np.ones(40_000, int)}
    monkeypatch.setattr(nearby, "_metres", lambda *places: compared.append(len(places[0])) or metres(*places))
    who, sale, _far = nearby.nearest_sales(asked, sold, 2000.0, 180, 10)
    assert sum(compared) < 500 * 40_000 / 100
    for k in range(0, 500, 25):
        far = metres(asked["lat"][k], asked["lon"][k], sold["lat"], sold["lon"])
        age = asked["day"][k] - sold["day"]
        far[(age < 1) | (age > 180)] = np.inf
        assert sorted(sale[who == k]) == sorted(np.argsort(far)[:10])


def test_blocks_of_a_region_give_the_same_sales(spark):
    rng = np.random.default_rng(4)
    asked, sold = town(rng, 60, (20_000, 20_100)), town(rng, 300, (19_900, 20_100))
    asked = spark.createDataFrame([("a", float(x), float(y), int(d)) for x, y, d in zip(*asked.values())], "kind string, lat double, lon double, day int")
    closed = [dt.datetime(1970, 1, 1) + dt.timedelta(days=int(d)) for d in sold["day"]]
    rows = [("a", float(x), float(y), at, float(k), 1 + k % 3) for k, (x, y, at) in enumerate(zip(sold["lat"], sold["lon"], closed))]
    sold = spark.createDataFrame(rows, "kind string, lat double, lon double, closed timestamp_ntz, price double, n long")
    whole, cut = ({tuple(r)[:4]: r.prices for r in nearby.with_nearest(asked, sold, 2000.0, 180, 10, size).collect()} for size in (1000, 25))
    assert whole == cut and len(whole) == 60
