"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a word budget. Whole epochs of the source come first; the rest of the budget is
a weighted sample without replacement: every document draws an exponential key scaled by its
quality weight, and documents are taken in key order until their words fill the rest.

The key order of a source is never sorted whole. Words are summed in fixed ranges of the key,
which tells the range where the budget ends; only that range is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the key for each time it doubles. Whatever the weights are, an exponential key falls
#: into any one of them for at most one document in 4,000.
RANGES_PER_DOUBLING = 1024
#: Parts that the rows of each source are dealt into where they meet its plan.
SOURCE_PARTS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight from 0.1 to 1: the share of letters and white space in the text."""
    share = F.try_divide(F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")), F.length(text))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """source, source_size and target for a table of (source, source_size).

    Sources in code-point order, null last, take the weights in turn, and share the total size by
    weight. No target exceeds `most` times its source's size: sources at that ceiling leave
    their excess to the others, by weight. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    every = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = (F.col("total") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("ceiling") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every))
        .withColumn("share", share)
        .withColumn("level", F.first(F.when(F.col("ratio") > F.col("share"), F.col("share")), True).over(every))
        .select(
            "source", "source_size",
            F.least("ceiling", F.coalesce(F.col("weight") * F.col("level"), "ceiling")).alias("target"),
        )
    )


def _key_range(key: Column) -> Column:
    return F.floor(F.log2(key) * RANGES_PER_DOUBLING).cast("int")


def _unused(name: str, docs: DataFrame) -> str:
    """`name`, made longer until no column of `docs` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, quality: Column | None, seed: int, mix_col: str) -> DataFrame:
    """`docs` with one more column, `mix_col`: source, size, key and id of each row."""
    unit = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = letter_share(F.col(text_col)) if quality is None else quality
    return docs.withColumn(
        mix_col,
        F.struct(
            F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            (-F.log(unit) / weight).alias("key"), F.col(id_col).alias("id"),
        ),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    quality: Column | None = None,
    seed: int = 1,
    mix_col: str = "mix",
) -> DataFrame:
    """`docs` with a struct column `mix_col`: size, source_size, target and copies of each row.

    size is the number of words of the text, source_size that of its source and target the words
    that the mix wants from the source (see source_targets). copies says how often the mix takes
    the row: once per whole epoch, and once more if the weighted sample holds it. `quality` is a
    positive weight per row; the default is the share of letters in the text.

    A null source is a source of its own. Null, empty and blank texts have size 0. Rows that
    repeat an id draw one key. The keys come from the id and the seed, so reruns agree. A column
    named `mix_col` is replaced. An empty table gives an empty result.
    """
    measured = _measured(docs, id_col, text_col, source_col, quality, seed, mix_col)
    rows = measured.select(f"{mix_col}.*")
    key_range = _key_range(F.col("key"))
    ranges = rows.groupBy("source", key_range.alias("range")).agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most
    ).withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    targets = targets.withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size"))

    ends = (
        ranges.withColumnRenamed("source", "s")
        .join(targets, F.col("s").eqNullSafe(F.col("source")))
        .where("before <= left and left < before + words")
        .select("s", "range", (F.col("left") - F.col("before")).alias("room"))
    )
    in_order = Window.partitionBy("s").orderBy("key", "id")
    last = (
        rows.withColumn("at", key_range)
        .join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("range")))
        .withColumn("middle", F.sum("size").over(in_order) - F.col("size") / 2)
        .groupBy("s", "range")
        .agg(F.max(F.when(F.col("middle") <= F.col("room"), F.struct("key", "id"))).alias("last"))
    )
    plan_col = _unused("plan", measured)
    plans = targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.struct("source", "source_size", "target", "epochs", "range", "last").alias(plan_col)
    )
    own, plan = (lambda field, of=of: F.col(f"{of}.{field}") for of in (mix_col, plan_col))
    sampled = (_key_range(own("key")) < plan("range")) | (F.struct(own("key"), own("id")) <= plan("last"))
    copies = plan("epochs") + F.coalesce(sampled, F.lit(False)).cast("int")
    # A source may hold a large share of all rows, so its one plan is repeated for each part of them.
    part_col = _unused("part", measured)
    plans = plans.withColumn(part_col, F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
    part = F.pmod(F.xxhash64(own("key"), own("id")), F.lit(SOURCE_PARTS)).cast("int")
    return (
        measured.join(plans, own("source").eqNullSafe(plan("source")) & (part == F.col(part_col)))
        .withColumn(mix_col, F.struct(own("size"), plan("source_size"), plan("target"), copies.alias("copies")))
        .drop(plan_col, part_col)
    )


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The rows of the mix with the columns of `docs`; a row taken twice stands there twice."""
    mix_col = _unused("mix", docs)
    mixed = mix_sources(docs, mix_col=mix_col, **how)
    return mixed.withColumn(mix_col, F.explode(F.array_repeat(F.lit(1), F.col(f"{mix_col}.copies")))).select(*docs.columns)
