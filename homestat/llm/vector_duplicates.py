"""Near-duplicate vectors from int8 tile products with rigorous error bounds.

Vectors of one label are dealt into blocks, and every two blocks meet in one task. There the
product of the int8-quantised vectors, plus a bound on what quantisation can have changed for the
two vectors, rules out nearly all pairs; the others are computed in double precision. A task
returns each vector's number of links and enough links to connect what is connected, never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.llm.components import connected_components
from homestat.llm.storage import stored
from homestat.llm.vectors import block_of, matrix, usable

BLOCK_ROWS = 4096


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, the scale of each, and the length of the difference to the unit vector."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    rows = np.rint(unit / scale).astype(np.int8)
    return rows, scale, np.linalg.norm(unit - rows * scale, axis=1, keepdims=True)


def links(one: np.ndarray, two: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of `one` and `two` have a cosine of at least `threshold`, as a boolean matrix."""
    one, two = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (one, two))
    (q1, s1, e1), (q2, s2, e2) = quantised(one), quantised(two)
    # Sums of int8 products are whole numbers that the float type holds exactly.
    kind = "f4" if one.shape[1] * 127**2 < 1 << 24 else "f8"
    out, right = np.zeros((len(one), len(two)), bool), q2.T.astype(kind)
    for at in range(0, len(one), 512):
        part = slice(at, at + 512)
        about = (q1[part].astype(kind) @ right) * s1[part] * s2.T
        # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, with |v| = 1 and |u'| <= 1 + |u - u'|.
        possible = about + e1[part] + (1 + e1[part]) * e2.T + 1e-6 >= threshold
        rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        exact = one[part][rows] @ two[columns].T >= threshold
        out[np.ix_(at + rows, columns)] = exact
    return out


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs that connect the rows and columns of a link matrix as all its links do."""
    rows_left, columns_left, out = linked.any(axis=1), np.ones(linked.shape[1], bool), []
    while rows_left.any():
        rows = np.flatnonzero(rows_left)[:1]
        rows_left[rows] = False
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(axis=0) & columns_left)
            columns_left[columns] = False
            out += zip(rows[linked[np.ix_(rows, columns)].argmax(axis=0)], columns, strict=True)
            found = linked[:, columns]
            new = np.flatnonzero(found.any(axis=1) & rows_left)
            rows_left[new] = False
            out += zip(new, columns[found[new].argmax(axis=1)], strict=True) if len(columns) else []
            rows = new
    return out


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """id, n_links, component_id and kept for every row of `vectors`.

    Two rows are linked if their labels are equal and the cosine of their vectors, in double
    precision, is at least `threshold`. n_links counts the rows linked directly, component_id is
    the smallest id reachable by links, the row's own included, and kept marks the row whose id
    that is. Equal vectors are compared as one, and count as many times as they stand there.

    Rows with a null label or id, and vectors that are null, zero, or hold null or non-finite
    components, are linked with nothing. Vectors of different length are never linked. Rows
    that repeat an id count as rows of their own in n_links. An empty table gives an empty result.
    """
    vector = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    valid = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    prints = F.when(valid, F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(9), "vector", "label").alias("b")))
    rows = rows.withColumn("print", prints)
    distinct = rows.where("print is not null").groupBy("print").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first(F.struct("label", "vector")).alias("own")
    )
    distinct = stored(distinct.select("print", "first", "copies", "own.*", F.size("own.vector").alias("size")))
    blocks = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = (
        distinct.join(blocks, ["label", "size"])
        .withColumn("block", block_of(F.struct("print"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("label", "size", "low", "high", "block", "first", "copies", "vector")
    )

    def tile(part: pd.DataFrame) -> pd.DataFrame:
        left = part[part["block"] == part["low"].iloc[0]]
        same = part["low"].iloc[0] == part["high"].iloc[0]
        right = left if same else part[part["block"] == part["high"].iloc[0]]
        if not len(left) or not len(right):
            return pd.DataFrame({"first": [], "other": [], "n": []})
        linked = links(matrix(left["vector"]), matrix(right["vector"]), threshold)
        if same:
            np.fill_diagonal(linked, False)
        left_ids, right_ids = left["first"].to_numpy(), right["first"].to_numpy()
        counts = [(left_ids, linked @ right["copies"].to_numpy())]
        if not same:
            counts.append((right_ids, left["copies"].to_numpy() @ linked))
        out = [pd.DataFrame({"first": ids, "other": ids, "n": n})[n > 0] for ids, n in counts]
        pairs = np.array(spanning_links(linked), int).reshape(-1, 2)
        return pd.concat([*out, pd.DataFrame({"first": left_ids[pairs[:, 0]], "other": right_ids[pairs[:, 1]], "n": 0})])

    found = stored(dealt.groupBy("label", "size", "low", "high").applyInPandas(tile, "first long, other long, n long"))
    counts = found.groupBy("first").agg(F.sum("n").alias("n")).withColumnRenamed("first", "counted")
    groups = connected_components(found.where("first <> other").select("first", "other"))
    classes = (
        distinct.select("print", "first", "copies")
        .join(counts, F.col("first") == F.col("counted"), "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(
            F.col("print").alias("class"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return rows.join(classes, F.col("print") == F.col("class"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
