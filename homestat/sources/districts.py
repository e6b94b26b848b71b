"""The school-district polygon layer.

Each feature's GeoJSON geometry text is parsed with Spark's JSON functions into
``polygons``: a list of polygons, each a list of rings, each a list of ``[x, y]``
vertices. A ``Polygon`` becomes a list of one polygon, so every later step sees
one shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLYGONS_TYPE = "array<array<array<array<double>>>>"


def district_layer_scan(layer: DataFrame) -> DataFrame:
    """One row per feature: position, name, type, crs, geometry type and nested coordinates."""
    gtype = F.get_json_object("geometry", "$.type")
    coords = F.get_json_object("geometry", "$.coordinates")
    as_multi = F.when(gtype == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))).when(
        gtype == "MultiPolygon", coords
    )
    return layer.select(
        "feature_pos",
        "DistrictName",
        "DistrictType",
        "crs",
        gtype.alias("geometry_type"),
        F.from_json(as_multi, POLYGONS_TYPE).alias("polygons"),
    )


def unified_districts(layer: DataFrame, district_type: str = "Unified") -> DataFrame:
    """Features whose ``DistrictType`` equals ``district_type`` exactly (no trimming)."""
    return (
        district_layer_scan(layer)
        .where(F.col("DistrictType") == F.lit(district_type))
        .select("feature_pos", "DistrictName", "polygons")
    )


def layer_crs(layer: DataFrame) -> str:
    """The single coordinate system of a layer (a tiny distinct over a fixed-size layer)."""
    values = [r.crs for r in layer.select("crs").distinct().collect()]
    if len(values) != 1 or values[0] is None:
        raise ValueError(f"district layer must have exactly one crs, found {values}")
    return values[0]
