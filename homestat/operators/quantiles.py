"""Exact and approximate grouped quantiles that stay bounded under skew.

Spark's ``percentile`` is exact but keeps every distinct value of a group in one
aggregation buffer, so a hot group (one list office may hold a third of all sales)
would be merged in a single task. ``grouped_quantiles`` finds the wanted ranks by
counting instead, the same way for groups of every size:

1. Rows become ``(group, measure, value) -> count``, combined before the shuffle.
   The shuffle is keyed on the value too, so a hot group lies on all partitions.
2. Counts per magnitude (1,024 buckets for each doubling of the absolute value) show
   which buckets hold the wanted ranks. Extreme values only fill buckets of their own.
3. Those buckets are split into 2^21 equal steps and counted again.
4. A double has 2^52 steps for each doubling, so about 2^21 distinct values at most can
   be left in a step. A running count over them gives the value at each rank.

Interpolation is linear at position ``(n - 1) * p`` of the sorted non-null values,
the same rule as Spark's ``percentile``. Building the plan runs no job. The input is scanned
once; every step reads its value counts from that scan's shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Buckets for each doubling of the absolute value, and steps within a bucket.
BUCKETS_PER_DOUBLING = 1024
STEPS = 2**21
# log2 of a positive double lies between -1074 and 1024, so buckets shifted by this are positive.
LOWEST_EXPONENT = 1075


def _measure_col(spec: Column | str) -> Column:
    return F.col(spec) if isinstance(spec, str) else spec


def value_counts(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column | str]) -> DataFrame:
    """``(__g, __m, __v, __c)``: count of each non-null value per group struct and measure."""
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("__all"))
    pairs = [
        F.struct(F.lit(name).alias("__m"), _measure_col(spec).cast("double").alias("__v"))
        for name, spec in measures.items()
    ]
    long = df.select(group.alias("__g"), F.inline(F.array(*pairs)))
    long = long.where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    return long.groupBy("__g", "__m", "__v").agg(F.count(F.lit(1)).alias("__c"))


def magnitude(value: Column) -> Column:
    """A bucket number that never falls as the value rises; infinities have their own."""
    size = F.abs(value)
    level = F.when(size == float("inf"), F.lit(2 * LOWEST_EXPONENT * BUCKETS_PER_DOUBLING)).otherwise(
        F.floor((F.log2(size) + LOWEST_EXPONENT) * BUCKETS_PER_DOUBLING)
    )
    bucket = F.when(value == 0, F.lit(0)).otherwise(F.signum(value) * level).cast("long")
    # Values are never null here. Saying so keeps joins on the bucket from adding a null filter to
    # one reader of the value counts, which would then be counted once more for it.
    return F.coalesce(bucket, F.lit(0))


def _step(value: Column, low: Column, high: Column) -> Column:
    """The value's step between the lowest and highest value of its bucket."""
    return F.when(high > low, F.floor((value - low) / (high - low) * STEPS)).otherwise(F.lit(0)).cast("long")


def _holding_ranks(counted: DataFrame, within: Sequence[str], order: str, ranks: Column) -> DataFrame:
    """Rows of ``counted`` that hold a wanted rank, with those ranks counted from the row's start."""
    running = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.withColumn("__before", F.sum("__count").over(running) - F.col("__count"))
    start, size = F.col("__before"), F.col("__count")
    held = F.filter(ranks, lambda r: (r["left"] >= start) & (r["left"] < start + size))
    held = F.transform(held, lambda r: F.struct(r["rank"].alias("rank"), (r["left"] - start).alias("left")))
    return placed.withColumn("__ranks", held).where(F.size("__ranks") > 0).drop("__before", "__count")


def quantiles_of_counts(counts: DataFrame, probs: Sequence[float]) -> DataFrame:
    """``(__g, __m, __p, __q)`` from the value counts that ``value_counts`` returns."""
    probs = [float(p) for p in probs]
    group = ["__g", "__m"]
    valued = counts.withColumn("__bucket", magnitude(F.col("__v")))

    def position(p: float) -> Column:
        return (F.col("__n") - 1) * F.lit(p)

    buckets = valued.groupBy(*group, "__bucket").agg(
        F.sum("__c").alias("__count"), F.min("__v").alias("__low"), F.max("__v").alias("__high")
    ).withColumn("__n", F.sum("__count").over(Window.partitionBy(*group)))
    ranks = F.array_distinct(F.array(*[f(position(p)).cast("long") for p in probs for f in (F.floor, F.ceil)]))
    ranks = F.transform(ranks, lambda r: F.struct(r.alias("rank"), r.alias("left")))
    buckets = _holding_ranks(buckets, group, "__bucket", ranks)

    in_bucket = [*group, "__bucket"]
    steps = valued.join(buckets, in_bucket).groupBy(
        *in_bucket, _step(F.col("__v"), F.col("__low"), F.col("__high")).alias("__step")
    ).agg(
        F.sum("__c").alias("__count"), F.min("__v").alias("__from"), F.max("__v").alias("__to"),
        F.first("__n").alias("__n"), F.first("__ranks").alias("__ranks"),
    )
    steps = _holding_ranks(steps, in_bucket, "__step", F.col("__ranks"))

    values = valued.join(steps, in_bucket).where(F.col("__v").between(F.col("__from"), F.col("__to")))
    values = values.withColumnRenamed("__c", "__count")
    values = _holding_ranks(values, [*in_bucket, "__step"], "__v", F.col("__ranks"))

    # At most two ranks for each probability are left of a group.
    found = values.select(*group, "__n", "__v", F.explode("__ranks.rank").alias("__rank")).groupBy(*group).agg(
        F.first("__n").alias("__n"), F.map_from_entries(F.collect_list(F.struct("__rank", "__v"))).alias("__at")
    )

    def quantile(p: float) -> Column:
        at = position(p)
        low, high = F.floor(at).cast("long"), F.ceil(at).cast("long")
        below, above = F.col("__at")[low], F.col("__at")[high]
        # Equal neighbours need no interpolation, which would turn infinities into NaN.
        return F.when(below == above, below).otherwise((high - at) * below + (at - low) * above)

    rows = [F.struct(F.lit(p).alias("__p"), quantile(p).alias("__q")) for p in probs]
    return found.select(*group, F.inline(F.array(*rows)))


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column | str], probs: Sequence[float]
) -> DataFrame:
    """Exact quantiles per group: ``(__g, __m, __p, __q)``.

    ``__g`` is the struct of ``keys`` (null keys form groups of their own), ``__m``
    the measure name, ``__p`` the probability and ``__q`` the quantile. Nulls and NaN
    are skipped; groups whose measure has no other value are absent.
    """
    return quantiles_of_counts(value_counts(df, keys, measures), probs)


def wide_quantiles(
    df: DataFrame, keys: Sequence[str], outputs: Mapping[str, tuple[Column | str, float]]
) -> DataFrame:
    """One row per group struct ``__g`` with one column per ``{name: (measure, prob)}``."""
    measures: dict[str, Column | str] = {}
    spec_of: dict[str, str] = {}
    for name, (spec, _p) in outputs.items():
        key = spec if isinstance(spec, str) else name
        measures.setdefault(key, spec)
        spec_of[name] = key
    long = grouped_quantiles(df, keys, measures, sorted({p for _s, p in outputs.values()}))
    aggs = [
        F.max(F.when((F.col("__m") == spec_of[name]) & (F.col("__p") == float(p)), F.col("__q"))).alias(name)
        for name, (_s, p) in outputs.items()
    ]
    return long.groupBy("__g").agg(*aggs)


def approx_quantile(column: Column | str, prob: float, accuracy: int) -> Column:
    """A mergeable-sketch quantile: rank error at most ``n / accuracy``."""
    return F.percentile_approx(_measure_col(column), float(prob), accuracy)
