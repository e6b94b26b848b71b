"""The sales nearest to each listing, among those that closed shortly before it.

In a dense town every listing has thousands of sales in reach, so pairs are never written out.
Listings and sales meet in regions much wider than the search radius. There each listing is
searched in steps: first close by, then twice as far, until enough sales are found. The work
for a listing hardly depends on how densely its town is built.

Regions with very many rows are cut into blocks, so that memory stays bounded, and the finds of
a listing are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_MEAN_RADIUS_M = 6371008.8

# Width of a region in search radii, and its length in search periods.
REGION_RADII, REGION_PERIODS = 16, 2
# Listings, and sales, that one task holds of a region.
BLOCK_ROWS = 500_000
# The first of the search steps is this often halved; pairs that are compared at once.
HALVINGS = 5
PAIRS = 2_000_000

REGION = ["kind", "x", "y", "z", "period"]
QUESTION = ["kind", "lat", "lon", "day"]


def _on_globe(lat: Column, lon: Column) -> list[Column]:
    """The point's place in space, in metres from the earth's centre."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [EARTH_MEAN_RADIUS_M * at for at in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _micros(moment: Column) -> Column:
    """Microseconds since 1970 of a timestamp without zone, whatever the session's zone."""
    seconds = F.unix_date(F.to_date(moment)) * F.lit(86_400).cast("long") + F.hour(moment) * 3600 + F.minute(moment) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), moment) * 1_000_000).cast("long")


def _in_regions(points: DataFrame, metres: float, reach: float, periods: Column) -> DataFrame:
    """Each point in every region within ``reach`` metres of it."""
    size = REGION_RADII * metres
    for name, at in zip("xyz", _on_globe(F.col("lat"), F.col("lon"))):
        points = points.withColumn(name, F.sequence(F.floor((at - reach) / size), F.floor((at + reach) / size)))
    points = points.withColumn("period", periods)
    for name in REGION[1:]:
        points = points.withColumn(name, F.explode(name))
    return points


def _space(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return EARTH_MEAN_RADIUS_M * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _metres(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Great-circle distance by the haversine formula."""
    a, b = np.radians(lat1), np.radians(lat2)
    half = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * EARTH_MEAN_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def _ranges(asked: dict, sold: dict, left: np.ndarray, step: float, days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sales in order of cell and day; for each listing in ``left`` the ranges of them in the 27 cells around it."""
    cells = [np.floor(side["space"] / step).astype(np.int64) for side in (asked, sold)]
    low = np.minimum(cells[0].min(axis=1), cells[1].min(axis=1)) - 1
    wide = np.maximum(cells[0].max(axis=1), cells[1].max(axis=1)) - low + 2
    span = np.int64(sold["day"].max() - sold["day"].min() + 1)
    code = lambda c: ((c[0] - low[0]) * wide[1] + c[1] - low[1]) * wide[2] + c[2] - low[2]
    keys = code(cells[1]) * span + sold["day"] - sold["day"].min()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    around = np.array([(i * wide[1] + j) * wide[2] + k for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    cell = (code(cells[0][:, left])[:, None] + around) * span
    day = (asked["day"][left] - sold["day"].min())[:, None]
    starts = np.searchsorted(keys, cell + np.clip(day - days, 0, span))
    return order, starts, np.maximum(np.searchsorted(keys, cell + np.clip(day, 0, span)), starts)


def nearest_sales(asked: dict, sold: dict, metres: float, days: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(listing, sale, metres) of the ``most`` nearest sales of each listing, nearest first.

    Both sides are arrays by name: ``lat``, ``lon`` and ``day``, for sales also ``closed``, ``price``
    and ``n``, the number of equal sales. Ties go to the later, then the dearer sale.
    """
    for side in (asked, sold):
        side["space"] = _space(side["lat"], side["lon"])
    left, found = np.arange(len(asked["day"])), []
    for step in metres / 2.0 ** np.arange(HALVINGS, -1, -1):
        order, starts, ends = _ranges(asked, sold, left, step, days)
        total = np.cumsum((ends - starts).sum(axis=1))
        served, at = np.zeros(len(left), bool), 0
        while at < len(left):
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + PAIRS, "right")))
            sizes = (ends[at:to] - starts[at:to]).ravel()
            near = np.repeat(starts[at:to].ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            sale, who = order[near], np.repeat(np.arange(at, to), (ends[at:to] - starts[at:to]).sum(axis=1))
            far = _metres(asked["lat"][left[who]], asked["lon"][left[who]], sold["lat"][sale], sold["lon"][sale])
            keep = far <= step
            sale, who, far = sale[keep], who[keep], far[keep]
            rank = np.lexsort((-sold["price"][sale], -sold["closed"][sale], far, who))
            sale, who, far = sale[rank], who[rank], far[rank]
            upto = np.concatenate([[0], np.cumsum(sold["n"][sale])])
            first = np.searchsorted(who, who)
            earlier = upto[:-1] - upto[first]
            counts = np.bincount(who - at, sold["n"][sale], to - at)
            served[at:to] = (counts >= most) | (step == metres)
            copies = np.where(served[who], np.clip(most - earlier, 0, sold["n"][sale]), 0)
            found.append([np.repeat(x, copies) for x in (left[who], sale, far)])
            at = to
        left = left[~served]
        if not len(left):
            break
    return tuple(np.concatenate(x) for x in zip(*found))


def with_nearest(asked: DataFrame, sold: DataFrame, metres: float, days: int, most: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``asked`` with the ``prices`` of its ``most`` nearest sales, nearest first, for every row that has any.

    ``asked`` has distinct rows of ``kind, lat, lon, day``; ``sold`` has ``kind, lat, lon, closed, price, n``,
    where n counts equal sales. A sale counts if it is of the same kind, at most ``metres`` away and closed
    1 to ``days`` days before.
    """
    length = REGION_PERIODS * days
    sold = sold.withColumn("day", F.unix_date(F.to_date("closed"))).withColumn("closed", _micros(F.col("closed")))
    period = lambda after: F.floor((F.col("day") + after) / length)
    asked = _in_regions(asked, metres, 0.0, F.array(period(0)))
    sold = _in_regions(sold, metres, metres, F.sequence(period(1), period(days)))

    blocks = lambda rows, name: rows.groupBy(*REGION).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))
    cut = blocks(asked, "ask_blocks").join(blocks(sold, "sale_blocks"), REGION)
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    one_of = lambda name, *columns: F.pmod(F.xxhash64(*columns), name).cast("int")
    asked = asked.join(cut, REGION).withColumn("ask", one_of("ask_blocks", "lat", "lon", "day")).withColumn("sale", every("sale_blocks"))
    sold = sold.join(cut, REGION).withColumn("sale", one_of("sale_blocks", "lat", "lon", "closed", "price")).withColumn("ask", every("ask_blocks"))

    def search(listings: pa.Table, sales: pa.Table) -> pa.Table:
        if not len(listings) or not len(sales):
            return listings.select(QUESTION).slice(0, 0).append_column("nearest", pa.array([], kind))
        sides = [{c: t[c].to_numpy() for c in names} for t, names in ((listings, QUESTION[1:]), (sales, ["lat", "lon", "day", "closed", "price", "n"]))]
        who, sale, far = nearest_sales(*sides, metres, days, most)
        order = np.argsort(who, kind="stable")
        who, sale, far = who[order], sale[order], far[order]
        has, starts = np.unique(who, return_index=True)
        values = pa.StructArray.from_arrays([far, -sides[1]["closed"][sale], -sides[1]["price"][sale]], ["metres", "later", "dearer"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(who)), pa.int32()), values)
        return listings.select(QUESTION).take(pa.array(has)).append_column("nearest", lists)

    kind = pa.list_(pa.struct([("metres", pa.float64()), ("later", pa.int64()), ("dearer", pa.float64())]))
    tile = [*REGION, "ask", "sale"]
    found = asked.select(*tile, *QUESTION[1:]).groupBy(*tile).cogroup(
        sold.select(*tile, "lat", "lon", "day", "closed", "price", "n").groupBy(*tile)
    ).applyInArrow(search, "kind string, lat double, lon double, day int, nearest array<struct<metres: double, later: long, dearer: double>>")
    merged = found.groupBy(*QUESTION).agg(F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, most).alias("nearest"))
    return merged.select(*QUESTION, F.transform("nearest", lambda s: -s["dearer"]).alias("prices"))
