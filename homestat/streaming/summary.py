"""A county segment summary kept current as sold extract files arrive.

After each merge of the ingest stream, the changed months' rows get their sale
metrics and districts (the spatial join runs only on those rows) and replace their
month partitions of a feature table; the county summary is then recomputed from
the feature table and overwritten. The result depends only on which files have
arrived, not on the order or on restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators.metrics import sale_metrics, summary_ready_filter
from homestat.operators.prepare import coerce_dates, coerce_numeric
from homestat.operators.segments import FULL_MEASURES, segment_summary
from homestat.plans.stages import assign_district
from homestat.schema import DATE_COLUMNS, FEATURE_NUMERIC, SEGMENT_KEYS
from homestat.streaming.ingest import current_rows


def refresh_county_summary(spark: SparkSession, target_dir: str, layer: DataFrame, out_dir: str, changed_months: list[str]) -> None:
    """Rebuild the changed months' features, then the county summary."""
    feature_dir = os.path.join(out_dir, "features")
    rows = current_rows(spark, target_dir).where(F.col("__month").isin(changed_months))
    rows = coerce_numeric(coerce_dates(rows, DATE_COLUMNS), FEATURE_NUMERIC)
    feats = assign_district(sale_metrics(rows), layer)
    feats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("__month", "source_file").parquet(feature_dir)
    current = current_rows(spark, target_dir, feature_dir)
    summary = segment_summary(summary_ready_filter(current), SEGMENT_KEYS["county"], FULL_MEASURES)
    summary.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "county_summary"))


def read_county_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "county_summary")).orderBy(F.desc("transactions"))
