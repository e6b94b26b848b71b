"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns vectors into binary codes that keep their angles (principal
components, then iterative quantisation). Codes are split into substrings, each with an index of
its own. Two codes within a Hamming radius must be close in at least one substring, so probing
each index finds every code within the radius. Those are ranked by the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestat.llm.vectors import block_of, matrix, usable

#: Rows that the rotation and the radius are learned from.
SAMPLE_ROWS = 5000
#: Indexed rows and queries in one task.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000
#: Share of a sample's true neighbours that the radius must take in.
WANTED_RECALL = 0.98

_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class BinaryCodes:
    """A learned rotation to codes of one bit per dimension, and the radius to search."""

    def __init__(self, sample: np.ndarray, neighbours: int, rounds: int = 30):
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        _, axes = np.linalg.eigh(centred.T @ centred)
        rotation = np.linalg.qr(np.random.default_rng(2).normal(size=axes.shape))[0]
        projected = centred @ axes
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
            rotation = (left @ right).T
        self.axes = axes @ rotation
        codes, some = self.encode(sample), np.linspace(0, len(sample) - 1, min(len(sample), 400)).astype(int)
        away = []
        for i in some:
            distance = ((sample - sample[i]) ** 2).sum(axis=1)
            distance[i] = np.inf
            near = np.argsort(distance, kind="stable")[: min(neighbours, len(sample) - 1)]
            away.append(_BITS[codes[near] ^ codes[i]].sum(axis=1))
        away = np.concatenate(away)
        self.radius = int(np.quantile(away, WANTED_RECALL)) if len(away) else 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """A row of bytes per vector; each byte is one substring of its code."""
        return np.packbits((vectors - self.mean) @ self.axes > 0, axis=1)


class MultiIndex:
    """Codes with one table per substring, from its value to the rows that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").astype(np.int32)
        self.starts = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from `code` in at most `radius` bits."""
        reach, found = radius // len(code), np.zeros(len(self.codes), bool)
        for k, value in enumerate(code):
            for near in np.flatnonzero(_BITS[np.arange(256, dtype=np.uint8) ^ value] <= reach):
                found[self.rows[self.starts[k, near] : self.starts[k, near + 1], k]] = True
        rows = np.flatnonzero(found)
        return rows[_BITS[self.codes[rows] ^ code].sum(axis=1, dtype=int) <= radius]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """query_id, rank (from 1), id and score of the `k` nearest rows found for every query row.

    Queries are the rows where `is_query` holds, and every other row is a candidate. Nearness is
    the smallest Euclidean distance of the original vectors in double precision, which is the
    score; ties go to the smaller id. The rotation and radius come from at most SAMPLE_ROWS rows.
    A task whose radius holds fewer than `k` rows widens it, so a query gets `k` neighbours, or
    all rows there are. Null and zero vectors, those with null or non-finite components, those
    with a null id and those of another length than the sample's first take no part. Rows that
    repeat an id are candidates of their own, but never of a query with that id.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    found = "query_id long, id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double").withColumnRenamed("id", id_col)
    size = len(sample[0])
    codes = BinaryCodes(matrix(sample[sample.map(len) == size]), k)
    rows = rows.where(F.size("vector") == size)

    counts = rows.agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
        F.greatest(F.ceil(F.count_if("asks") / BLOCK_QUERIES), F.lit(1)).cast("int").alias("query_blocks"),
    ).first()
    blocks, query_blocks = (F.lit(max(n, 1)) for n in counts)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    indexed = rows.select("id", "vector", F.lit(False).alias("asks"), block_of(F.col("id"), blocks).alias("block"), every(query_blocks).alias("queries"))
    asking = rows.where("asks").select("id", "vector", "asks", every(blocks).alias("block"), block_of(F.col("id"), query_blocks).alias("queries"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        asks = part["asks"].to_numpy(bool)
        rows, ids = matrix(part["vector"]), part["id"].to_numpy()
        base, base_ids, out = rows[~asks], ids[~asks], []
        index = MultiIndex(codes.encode(base)) if len(base) else None
        for query, query_id, code in zip(rows[asks], ids[asks], codes.encode(rows[asks]), strict=True):
            radius, near = codes.radius, np.zeros(0, int)
            while index is not None:
                near = index.within(code, radius)
                near = near[base_ids[near] != query_id]
                if len(near) >= k or radius >= 8 * len(code):
                    break
                radius += len(code)
            score = np.sqrt(((base[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((base_ids[near], score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "id": base_ids[near][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    near = indexed.union(asking).groupBy("block", "queries").applyInPandas(search, found)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    near = near.withColumn("rank", rank).where(F.col("rank") <= k)
    return near.select("query_id", "rank", F.col("id").alias(id_col), "score")
