"""Point-in-polygon join of sale points to district polygons.

Spark has no containment predicate, so the join is expressed with built-in
DataFrame functions:

* Every polygon part becomes a bounding box plus its edge list. Edges are cut
  into horizontal bands (an edge is listed in every band its y-range touches,
  widened by a hair so rounding at band borders cannot lose it).
* Per band, the candidate parts are gathered into one array sorted by layer
  position. This band table is derived from the polygon layer only; its size in
  bytes is checked before it is broadcast. Beyond the limit, bands are cut into cells
  and joined by shuffle, so that a densely built band is spread over many tasks.
* Each point looks up its band and keeps the candidates that contain it: inside
  the part's box, on none of its edges, and crossed an odd number of times by a
  horizontal ray (half-open rule, so vertices are counted once). Parity over all
  rings of a part handles holes; a multipolygon contains a point if any part does.

No row id is needed: the first containing candidate is the lowest layer position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.functions.arith import web_mercator_x, web_mercator_y

# Band heights per layer coordinate system (metres for Web Mercator, degrees for WGS84).
DEFAULT_BAND_HEIGHT = {"EPSG:3857": 500.0, "EPSG:4326": 0.005}
# Bytes of edges above which the band table is joined by shuffle instead of broadcast.
BROADCAST_BYTES = 256 * 2**20
EDGE_BYTES = 4 * 8
# Width of a shuffle cell in band heights.
CELL_BANDS = 20


def project_points(df: DataFrame, crs: str, lon: str = "Longitude", lat: str = "Latitude") -> DataFrame:
    """Add ``x``, ``y`` in the layer's coordinate system; supports EPSG:4326 and EPSG:3857."""
    if crs == "EPSG:4326":
        return df.withColumns({"x": F.col(lon), "y": F.col(lat)})
    if crs == "EPSG:3857":
        return df.withColumns({"x": web_mercator_x(lon), "y": web_mercator_y(lat)})
    raise ValueError(f"unsupported district layer crs {crs!r}; expected EPSG:4326 or EPSG:3857")


def polygon_parts(districts: DataFrame) -> DataFrame:
    """One row per polygon part: ``feature_pos, DistrictName, part, box, edges``."""
    parts = districts.select("feature_pos", "DistrictName", F.posexplode("polygons").alias("part", "rings"))

    def ring_edges(ring: Column) -> Column:
        n = F.size(ring)
        return F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.struct(
                ring[i - 1][0].alias("x1"), ring[i - 1][1].alias("y1"), ring[i][0].alias("x2"), ring[i][1].alias("y2")
            ),
        )

    edges = F.flatten(F.transform(F.filter("rings", lambda r: F.size(r) >= 2), ring_edges))
    parts = parts.select("feature_pos", "DistrictName", "part", edges.alias("edges"))
    xs = F.transform("edges", lambda e: e["x1"])
    ys = F.transform("edges", lambda e: e["y1"])
    return parts.select(
        "feature_pos",
        "DistrictName",
        "part",
        F.array_min(xs).alias("xmin"),
        F.array_max(xs).alias("xmax"),
        F.array_min(ys).alias("ymin"),
        F.array_max(ys).alias("ymax"),
        "edges",
    ).where(F.size("edges") > 0)


def band_table(districts: DataFrame, band_height: float) -> DataFrame:
    """``(band, candidates)``: per horizontal band, the parts crossing it with their band edges."""
    parts = polygon_parts(districts)
    edge_rows = parts.select("feature_pos", "DistrictName", "part", "xmin", "xmax", "ymin", "ymax", F.explode("edges").alias("e"))
    h = F.lit(float(band_height))
    # Widen each edge's y-range by a hair so rounding at a band border cannot lose it.
    pad = F.lit(float(band_height) * 1e-6)
    lo = F.floor((F.least(F.col("e.y1"), F.col("e.y2")) - pad) / h)
    hi = F.floor((F.greatest(F.col("e.y1"), F.col("e.y2")) + pad) / h)
    banded = edge_rows.select("*", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))).alias("band"))
    per_part = banded.groupBy("band", "feature_pos", "DistrictName", "part", "xmin", "xmax", "ymin", "ymax").agg(
        F.collect_list("e").alias("edges")
    )
    return per_part.groupBy("band").agg(
        F.sort_array(
            F.collect_list(
                F.struct("feature_pos", "part", "DistrictName", "xmin", "xmax", "ymin", "ymax", "edges")
            )
        ).alias("candidates")
    )


def _contains(c: Column, px: Column, py: Column) -> Column:
    def on_edge(e: Column) -> Column:
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return (
            (cross == 0)
            & (px >= F.least(e["x1"], e["x2"]))
            & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"]))
            & (py <= F.greatest(e["y1"], e["y2"]))
        )

    def crossing(acc: Column, e: Column) -> Column:
        straddles = (e["y1"] > py) != (e["y2"] > py)
        dy = F.when(straddles, e["y2"] - e["y1"])
        x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / dy
        return acc + F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))

    in_box = (px > c["xmin"]) & (px < c["xmax"]) & (py > c["ymin"]) & (py < c["ymax"])
    odd = F.aggregate(c["edges"], F.lit(0), crossing) % 2 == 1
    return in_box & ~F.exists(c["edges"], on_edge) & odd


def edge_bytes(bands: DataFrame) -> int:
    """Size of a band table's edges, which make up nearly all of it."""
    edges = F.aggregate("candidates", F.lit(0).cast("long"), lambda total, c: total + F.size(c["edges"]))
    return (bands.agg(F.sum(edges)).first()[0] or 0) * EDGE_BYTES


def _cut_into_cells(bands: DataFrame, width: Column) -> DataFrame:
    """``(band, cell, candidates)``: each part is listed in every cell its box touches."""
    parts = bands.select("band", F.explode("candidates").alias("c"))
    first, last = F.floor(F.col("c.xmin") / width), F.floor(F.col("c.xmax") / width)
    celled = parts.select("band", F.explode(F.sequence(first, last)).alias("cell"), "c")
    return celled.groupBy("band", "cell").agg(F.sort_array(F.collect_list("c")).alias("candidates"))


def containing_districts(
    points: DataFrame, districts: DataFrame, band_height: float, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add ``districts``: the containing districts as ``array<struct<feature_pos, DistrictName>>``,
    lowest layer position first; null when ``x``/``y`` are null or no band holds the point."""
    height, width = F.lit(float(band_height)), F.lit(float(band_height) * CELL_BANDS)
    bands = band_table(districts, band_height)
    keyed = points.withColumn("__band", F.floor(F.col("y") / height))
    if edge_bytes(bands) <= broadcast_bytes:
        joined = keyed.join(F.broadcast(bands), F.col("__band") == F.col("band"), "left")
    else:
        same_cell = (F.col("__band") == F.col("band")) & (F.floor(F.col("x") / width) == F.col("cell"))
        joined = keyed.join(_cut_into_cells(bands, width), same_cell, "left")
    px, py = F.col("x"), F.col("y")
    hits = F.filter(F.col("candidates"), lambda c: _contains(c, px, py))
    found = F.array_distinct(F.transform(hits, lambda c: F.struct(c["feature_pos"].alias("feature_pos"), c["DistrictName"].alias("DistrictName"))))
    return joined.select(*points.columns, found.alias("districts"))
