"""The whole chain as one job: every stage's table and reports, each stage reading the last.

Each stage is written and read back before the next starts, so lineage is cut at
every stage boundary and a lost executor only recomputes work inside one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from homestat.plans import clean, enrich, features, ingest, outliers, profile
from homestat.sources.manifest import DEFAULT_AS_OF


def run_chain(spark: SparkSession, data_dir: str, output_dir: str, as_of: str = DEFAULT_AS_OF) -> dict[str, dict[str, str]]:
    """Combine, profile, enrich, clean, build features (both variants) and remove outliers."""
    out = {
        "combine": ingest.run_combine(spark, data_dir, os.path.join(output_dir, "combine"), as_of),
        "profile": profile.run_profile(spark, data_dir, os.path.join(output_dir, "profile"), as_of),
        "enrich": enrich.run_enrich(spark, data_dir, os.path.join(output_dir, "enrich"), as_of),
    }
    enriched = out["enrich"]["sold_enriched"]
    out["clean"] = clean.run_clean(spark, enriched, os.path.join(output_dir, "clean"))
    # Both variants write the feature table to the same path; the outlier step reads the default one.
    feature_dir = os.path.join(output_dir, "features")
    out["features_strict"] = features.run_features(spark, enriched, data_dir, feature_dir, strict=True)
    out["features"] = features.run_features(spark, enriched, data_dir, feature_dir)
    out["outliers"] = outliers.run_outliers(spark, out["features"]["features"], os.path.join(output_dir, "outliers"))
    return out
