"""A monthly price index that compares like with like."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.plans.outliers import raw_to_analysis_dataset
from homestat.sources.manifest import DEFAULT_AS_OF

BASE_MONTH = "2024-01"
EFFECTS = ["year_month", "CountyOrParish", "PropertySubType"]
# Directions in which the equations are this weak, against the strongest one, are undetermined.
UNDETERMINED = 1e-11


def normal_equations(sales: DataFrame) -> DataFrame:
    """The sums that a least-squares fit needs: per effect, per pair of effects of two kinds, and overall.

    One row for each value, or pair of values, that occurs. ``which`` is the grouping id: a bit is
    set for every column of EFFECTS that the row sums over.
    """
    x, y = F.ln("LivingArea"), F.ln("ClosePrice")
    cells = sales.groupBy(*EFFECTS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy")
    )
    month, county, kind = (F.col(c) for c in EFFECTS)
    sets = [[month], [county], [kind], [month, county], [month, kind], [county, kind], []]
    return cells.groupingSets(sets, month, county, kind).agg(
        F.grouping_id().alias("which"), *[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "xy")]
    )


def month_effects(equations: list, base: str = BASE_MONTH) -> list[tuple[str, int, float | None]]:
    """``(month, sales, index)`` by solving the equations; null where they leave the index open."""
    def effects(row) -> list[tuple[str, str | None]]:
        summed = f"{row['which']:0{len(EFFECTS)}b}"
        return [(column, row[column]) for column, bit in zip(EFFECTS, summed, strict=True) if bit == "0"]

    single = [(found[0], row) for row in equations if len(found := effects(row)) == 1]
    place = {effect: i for i, (effect, _) in enumerate(single)}
    matrix, right = np.zeros((len(place) + 1,) * 2), np.zeros(len(place) + 1)  # the slope comes last
    for row in equations:
        at = [place[effect] for effect in effects(row)]
        if len(at) == 2:
            matrix[at, at[::-1]] = row["n"]
        elif at:
            matrix[at, at], matrix[at, -1], matrix[-1, at], right[at] = row["n"], row["x"], row["x"], row["y"]
        elif row["n"]:
            matrix[-1, -1], right[-1] = row["xx"], row["xy"]

    # Equal scales keep rare places from looking undetermined.
    scale = 1 / np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1))
    strength, axes = np.linalg.eigh(matrix * scale * scale[:, None])
    weak = strength <= UNDETERMINED * max(strength.max(), 1)
    solved = axes[:, ~weak] @ ((axes[:, ~weak].T @ (scale * right)) / strength[~weak])

    def index(month: str) -> float | None:
        if (EFFECTS[0], base) not in place:
            return None
        asked = np.zeros(len(scale))
        asked[place[EFFECTS[0], month]] += 1
        asked[place[EFFECTS[0], base]] -= 1
        asked *= scale
        if np.abs(axes[:, weak].T @ asked).max(initial=0) > 1e-6 * np.abs(asked).max():
            return None
        return float(100 * np.exp(solved @ asked))

    return [(month, row["n"], index(month)) for (column, month), row in single if column == EFFECTS[0]]


def price_index_of(sales: DataFrame, base: str = BASE_MONTH) -> DataFrame:
    """``(year_month, sales, price_index)``: prices of like homes, the ``base`` month being 100.

    The logarithm of the price is fitted by least squares as a month's effect, a county's, a
    subtype's, and a slope on the logarithm of the living area. Null categories are categories
    of their own. Rows without a date, a positive price or a positive area are left out. The index
    is null where the sales don't tie a month to the base month.

    Spark sums the equations; the driver gets one number for each pair of categories that occur
    together, which grows with the number of places, types and months, not with the sales.
    """
    usable = sales.where("CloseDate is not null and ClosePrice > 0 and LivingArea > 0")
    months = month_effects(normal_equations(usable).collect(), base)
    return sales.sparkSession.createDataFrame(months, "year_month string, sales long, price_index double")


def price_index(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly index of home prices over the analysis sales, free of changes in what is sold."""
    return price_index_of(raw_to_analysis_dataset(spark, data_dir, as_of, districts=False))
