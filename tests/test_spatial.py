import json

from pyspark.sql import functions as F

from homestat.operators.spatial import containing_districts
from homestat.plans.stages import assign_district, with_districts
from homestat.sources.districts import unified_districts


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _layer(spark):
    ring = {"type": "Polygon", "coordinates": [box(-122, 34, -118, 38), box(-121, 35, -120, 36)]}
    overlap = {"type": "Polygon", "coordinates": [box(-119, 37, -116, 40)]}
    islands = {"type": "MultiPolygon", "coordinates": [[box(-124, 40, -123, 41)], [[[-117, 33], [-115, 33], [-116, 35], [-117, 33]]]]}
    everything = {"type": "Polygon", "coordinates": [box(-130, 30, -100, 50)]}
    rows = [
        (0, "Ring", "Unified", json.dumps(ring), "EPSG:4326"),
        (1, "Overlap", "Unified", json.dumps(overlap), "EPSG:4326"),
        (2, "Islands", "Unified", json.dumps(islands), "EPSG:4326"),
        (3, "Everywhere", "Elementary", json.dumps(everything), "EPSG:4326"),
    ]
    return spark.createDataFrame(rows, "feature_pos long, DistrictName string, DistrictType string, geometry string, crs string")


POINTS = [
    (-121.5, 37.0, "Ring"),
    (-120.5, 35.5, None),  # in the hole
    (-122.0, 36.0, None),  # on the outer edge
    (-121.0, 35.5, None),  # on the hole's edge
    (-121.5, 35.0, "Ring"),  # ray runs along a hole edge
    (-118.5, 37.5, "Ring"),  # in two polygons
    (-118.0, 37.5, "Overlap"),  # on one's edge, inside another
    (-123.5, 40.5, "Islands"),
    (-116.0, 34.0, "Islands"),
    (-116.5, 34.0, None),  # on a slanted edge
    (-114.5, 41.0, None),
    (0.0, 36.0, None),  # invalid coordinates
]


def test_golden_points(spark):
    pts = spark.createDataFrame([(i, lon, lat) for i, (lon, lat, _d) in enumerate(POINTS)], "id long, Longitude double, Latitude double")
    for height in (0.005, 0.5, 3.0):
        got = {r.id: r.UnifiedSchoolDistrict for r in assign_district(pts, _layer(spark), height).collect()}
        assert got == {i: d for i, (_x, _y, d) in enumerate(POINTS)}, height


def test_two_containing_districts_give_two_matches(spark):
    pts = spark.createDataFrame([(1, -118.5, 37.5)], "id long, Longitude double, Latitude double")
    got = with_districts(pts, _layer(spark), 0.5).select(F.explode("districts").alias("d")).select("d.DistrictName").collect()
    assert [r[0] for r in got] == ["Ring", "Overlap"]


def test_a_layer_too_large_to_broadcast_gives_the_same_districts(spark):
    pts = spark.createDataFrame([(i, lon, lat) for i, (lon, lat, _d) in enumerate(POINTS[:-1])], "id long, x double, y double")
    for height in (0.05, 3.0):
        out = containing_districts(pts, unified_districts(_layer(spark)), height, broadcast_bytes=0)
        assert "strategy=broadcast" not in out._jdf.queryExecution().optimizedPlan().toString()
        got = {r.id: r.districts[0].DistrictName if r.districts else None for r in out.collect()}
        assert got == {i: d for i, (_x, _y, d) in enumerate(POINTS[:-1])}, height


def test_plan_broadcasts_bands_without_nested_loop(spark):
    pts = spark.createDataFrame([(1, -121.5, 37.0)], "id long, Longitude double, Latitude double")
    plan = assign_district(pts, _layer(spark), 0.5)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "NestedLoop" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
