"""How the numbers of each monthly file compare with those of the file before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homestat.functions.parse import parse_number
from homestat.operators.quantiles import magnitude
from homestat.plans import stages
from homestat.schema import CLEAN_NUMERIC, LISTING_COLUMNS, SOLD_COLUMNS
from homestat.sources.manifest import DEFAULT_AS_OF, FILE_MONTH

FILE_FIELD = ["feed", "month", "field"]
FEEDS = ["sold", "listing"]
# Tasks that sort the numbers.
SORTING_TASKS = 512


def number_counts(rows: DataFrame, feed: str, fields: Sequence[str]) -> DataFrame:
    """``(feed, month, field, value, count)`` of a scan; what is no number counts as a null value.

    There is a row for nearly every number of the feeds, so the keys are numbers too, which take a
    third of the memory of names: positions in FEEDS and CLEAN_NUMERIC, and the month as ``yyyyMM``.
    """
    numbers = [F.struct(F.lit(CLEAN_NUMERIC.index(f)).alias("field"), parse_number(f).alias("value")) for f in fields]
    month = F.coalesce(F.regexp_extract("source_file", FILE_MONTH, 0).try_cast("int"), F.lit(0)).alias("month")
    long = rows.select(F.lit(FEEDS.index(feed)).alias("feed"), month, F.inline(F.array(*numbers)))
    return long.groupBy(*FILE_FIELD, "value").agg(F.count(F.lit(1)).alias("count"))


def drift_of(counts: DataFrame) -> DataFrame:
    """Missing percentage and distance to the file before, for every file and field of ``counts``.

    The distance is the largest gap between the two files' shares of values up to any number
    (the Kolmogorov-Smirnov statistic): 0 for equal distributions, 1 for ranges apart. It is
    null for the first file, and where either file has no number.

    No task sorts a whole file. Gaps run over the values of one magnitude at a time, and then
    over the magnitudes. They are whole numbers until the last division, so the result is exact.
    """
    in_order = Window.partitionBy("feed", "field").orderBy("month")
    numbers = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
    files = counts.groupBy(*FILE_FIELD).agg(F.sum("count").alias("rows"), F.sum(numbers).alias("now"))
    files = files.withColumns({"before": F.lag("now").over(in_order), "next_month": F.lead("month").over(in_order)})

    # One row per file and field, whatever the number of sales. All readers of the counts share one scan
    # as long as each needs the same columns and rows: so null values stay, with a count of 0, and
    # every file is asked for its rows.
    following = files.where("rows > 0").select(*FILE_FIELD, "next_month")
    counted = counts.select(*FILE_FIELD, "value", numbers.alias("count")).join(F.broadcast(following), FILE_FIELD)
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("month"), F.col("count").alias("own"), none.alias("earlier")),
        F.struct(F.col("next_month").alias("month"), none.alias("own"), F.col("count").alias("earlier")),
    )
    sides = counted.select("feed", "field", "value", magnitude(F.col("value")).alias("magnitude"), F.inline(sides)).where("month is not null")

    # Shuffled, these rows take a twentieth of the memory that sorting them takes. Spark joins partitions
    # by their shuffled size and would give a task too many, but leaves a stated number as it is.
    sides = sides.repartition(SORTING_TASKS, *FILE_FIELD, "magnitude")
    # Equal values of both files are peers in this range, so a gap is never taken between them.
    up_to = Window.partitionBy(*FILE_FIELD, "magnitude").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = sides.select(
        *FILE_FIELD, "magnitude", "own", "earlier",
        F.sum("own").over(up_to).alias("own_up_to"), F.sum("earlier").over(up_to).alias("earlier_up_to"),
    )
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    gap = lambda own, earlier: whole(own) * whole("before") - whole(earlier) * whole("now")
    compared = running.join(F.broadcast(files.where("now > 0 and before > 0").select(*FILE_FIELD, "now", "before")), FILE_FIELD)
    ranges = compared.withColumns({"step": gap("own", "earlier"), "gap": gap("own_up_to", "earlier_up_to")}).groupBy(*FILE_FIELD, "magnitude").agg(
        F.sum("step").alias("step"), F.min("gap").alias("low"), F.max("gap").alias("high")
    )
    lower = Window.partitionBy(*FILE_FIELD).orderBy("magnitude").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("step").over(lower), F.lit(0))
    gaps = ranges.withColumn("gap", F.greatest(F.abs(start + F.col("low")), F.abs(start + F.col("high"))))
    gaps = gaps.groupBy(*FILE_FIELD).agg(F.max("gap").cast("double").alias("gap"))
    name = lambda names, at: F.get(F.array(*[F.lit(n) for n in names]), F.col(at)).alias(at)
    return files.join(gaps, FILE_FIELD, "left").select(
        name(FEEDS, "feed"), F.col("month").cast("string").alias("month"), name(CLEAN_NUMERIC, "field"),
        (100 * (F.col("rows") - F.col("now")) / F.col("rows")).alias("missing_percent"),
        (F.col("gap") / (whole("now") * whole("before")).cast("double")).alias("distance"),
    )


def feed_drift(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every number column of every monthly file against the file before, to catch broken extracts."""
    sold = number_counts(stages.sold_scan(spark, data_dir, as_of), "sold", [c for c in CLEAN_NUMERIC if c in SOLD_COLUMNS])
    listed = number_counts(
        stages.listing_scan(spark, data_dir, as_of), "listing", [c for c in CLEAN_NUMERIC if c in LISTING_COLUMNS]
    )
    return drift_of(sold.unionByName(listed))
