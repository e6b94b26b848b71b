"""Estimating a home's close price from its place, type, size and age."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.functions.parse import parse_number
from homestat.plans.outliers import raw_to_analysis_dataset
from homestat.sources.manifest import DEFAULT_AS_OF

# Sales closed from this day on are estimated; the model learns from all earlier ones.
DEFAULT_SPLIT = "2026-01-01"
CATEGORIES = ["CountyOrParish", "City", "PropertySubType"]
NUMBERS = [
    "LivingArea", "LotSizeAcres", "BedroomsTotal", "BathroomsTotalInteger", "YearBuilt", "Latitude", "Longitude",
]
# Stands for a missing number; trees can split it off. No attribute comes near either bound.
MISSING = -1e6
LARGEST = 1e9


def home_attributes(sales: DataFrame) -> DataFrame:
    """Key, date, price and the attributes the model uses, none of them null."""
    # Not `least`, which skips nulls and would make a missing number the largest.
    numbers = [F.coalesce(F.when(parse_number(c) > LARGEST, LARGEST).otherwise(parse_number(c)), F.lit(MISSING)).alias(c) for c in NUMBERS]
    categories = [F.coalesce(c, F.lit("")).alias(c) for c in CATEGORIES]
    return sales.select("ListingKey", "CloseDate", "ClosePrice", *categories, *numbers)


def fit_price_model(homes: DataFrame) -> PipelineModel:
    """A random forest on the logarithm of the price.

    Places and types enter as the mean log price of their sales, so their number is not
    limited; ones not seen in training get the overall mean. Leaves hold at least 20 sales,
    and estimates never leave the range of prices seen.
    """
    indexed, encoded = [f"{c}_index" for c in CATEGORIES], [f"{c}_encoded" for c in CATEGORIES]
    # The encoder marks its output as categories; a calculated column is a plain number to the trees.
    levels = ", ".join(f"{c}_encoded + 0 AS {c}_level" for c in CATEGORIES)
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        TargetEncoder(
            inputCols=indexed, outputCols=encoded, labelCol="log_price", targetType="continuous",
            handleInvalid="keep", smoothing=20.0,
        ),
        SQLTransformer(statement=f"SELECT *, {levels} FROM __THIS__"),
        VectorAssembler(inputCols=[*[f"{c}_level" for c in CATEGORIES], *NUMBERS], outputCol="attributes"),
        RandomForestRegressor(
            featuresCol="attributes", labelCol="log_price", predictionCol="log_estimate",
            numTrees=20, maxDepth=7, minInstancesPerNode=20, featureSubsetStrategy="0.6", seed=1,
        ),
    ]
    return Pipeline(stages=stages).fit(homes.where("ClosePrice > 0").withColumn("log_price", F.ln("ClosePrice")))


def estimate_later_sales(sales: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """``(ListingKey, CloseDate, ClosePrice, predicted_close_price)`` of the sales closed from ``split`` on.

    Sales without a close date or price are left out. There must be an earlier sale to learn from.
    """
    homes = home_attributes(sales.where("CloseDate IS NOT NULL AND ClosePrice IS NOT NULL"))
    later = F.col("CloseDate") >= F.lit(split).cast("timestamp_ntz")
    # Fitting passes over its rows several times.
    known = homes.where(~later).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_price_model(known)
    finally:
        known.unpersist()
    return model.transform(homes.where(later)).select(
        "ListingKey", "CloseDate", "ClosePrice", F.exp("log_estimate").alias("predicted_close_price")
    )


def close_price_model(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Estimated close prices of later sales by a model of the earlier ones."""
    return estimate_later_sales(raw_to_analysis_dataset(spark, data_dir, as_of, districts=False), split)
