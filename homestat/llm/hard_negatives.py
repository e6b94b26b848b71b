"""Hard negatives: rows of another label that score close to an anchor's positives, but safely below them.

Anchors are clustered by direction. Every task holds some clusters and a block of candidates. For each cluster
it sorts the block once, by the highest score a candidate can have with any member: a candidate's angle to a member is
at least its angle to the centre less that of the member farthest from it. All members walk this one list and
stop as soon as nothing further down can be among their best, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestat.llm.storage import written
from homestat.llm.vectors import block_of, matrix

#: Clusters of anchors, and the anchors drawn to find their centres.
CLUSTERS, SAMPLE = 32, 10_000
#: Anchors and candidates that meet in one task, about.
ANCHORS_A_TASK, CANDIDATES_A_TASK = 16_384, 8_192
#: Candidates scored at a time.
STRIDE = 256


def _directions(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def cluster_centres(vectors: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Unit vectors that the given ones gather around, by k-means on directions."""
    points = _directions(vectors)
    centres = points[np.random.default_rng(7).permutation(len(points))[:clusters]]
    for _ in range(steps):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(np.any(sums, axis=1, keepdims=True), _directions(sums), centres)
    return centres


def score_bounds(centre: np.ndarray, members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate the highest score with a member, for a member of length 1."""
    farthest = np.arccos(np.clip(_directions(members) @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(_directions(candidates) @ centre, -1, 1))
    return np.linalg.norm(candidates, axis=1) * np.cos(np.maximum(angles - farthest, 0))


def best_in_ranges(
    anchor: np.ndarray, ranges: list[tuple[float, float]], keep: int, vectors: np.ndarray, ids: np.ndarray,
    bounds: np.ndarray, allowed: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores the ids and scores of the `keep` best allowed candidates in it.

    Candidates come sorted by falling bound. Higher scores come first, ties by smaller id.
    """
    best = [(np.zeros(0, np.int64), np.zeros(0))] * len(ranges)
    # A little above the bound, for what its arithmetic may round off.
    highest = bounds * np.linalg.norm(anchor)
    highest += 1e-9 * np.abs(highest) + 1e-6
    for at in range(0, len(ids), STRIDE):
        open_ranges = [
            k for k, (low, high) in enumerate(ranges)
            if low <= min(high, highest[at]) and (len(best[k][0]) < keep or best[k][1][-1] <= highest[at])
        ]
        if not open_ranges:
            break
        part = slice(at, at + STRIDE)
        scores = vectors[part] @ anchor
        for k in open_ranges:
            low, high = ranges[k]
            fits = np.flatnonzero(allowed[part] & (scores >= low) & (scores <= high))
            if len(fits):
                found = np.append(best[k][0], ids[part][fits]), np.append(best[k][1], scores[fits])
                order = np.lexsort((found[0], -found[1]))[:keep]
                best[k] = found[0][order], found[1][order]
    return best


def _searched(
    anchors: DataFrame, candidates: DataFrame, groups: int, centres: np.ndarray, keep: int, same_label: bool
) -> DataFrame:
    """anchor_id, aim, id and score: the best candidates of each block for every aim of every anchor.

    `aims` of an anchor are ranges (low, high) that scores must lie in.
    """
    blocks = -(-candidates.count() // CANDIDATES_A_TASK)
    nothing = F.lit(None).cast("array<struct<low:double,high:double>>")
    rows = anchors.select(
        "group", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"), "id", "label", "vector", "cluster", "aims"
    ).union(candidates.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))), block_of(F.col("id"), F.lit(max(blocks, 1))),
        "id", "label", "vector", F.lit(-1), nothing,
    ))

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        other = tile[tile["cluster"] < 0]
        found = [(np.zeros(0, np.int64),) * 4]
        if len(other):
            vectors, ids, labels = matrix(other["vector"]), other["id"].to_numpy(), other["label"].to_numpy()
            for cluster, members in tile[tile["cluster"] >= 0].groupby("cluster"):
                own = matrix(members["vector"])
                bounds = score_bounds(centres[cluster], own, vectors)
                order = np.argsort(-bounds, kind="stable")
                listed = vectors[order], ids[order], bounds[order]
                for vector, name, label, aims in zip(own, members["id"], members["label"], members["aims"], strict=True):
                    allowed = (labels[order] == label) & (listed[1] != name) if same_label else labels[order] != label
                    ranges = [(aim["low"], aim["high"]) for aim in aims]
                    for aim, (best, scores) in enumerate(best_in_ranges(vector, ranges, keep, *listed, allowed)):
                        found.append((np.full(len(best), name), np.full(len(best), aim), best, scores.astype(np.int64)))
        return pd.DataFrame(dict(zip(("anchor_id", "aim", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return rows.groupBy("group", "block").applyInPandas(search, "anchor_id long, aim int, id long, score long")


def _first(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "aim").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _grouped(anchors: DataFrame, centres: np.ndarray) -> tuple[DataFrame, int]:
    """Anchors with their cluster and the group in which they meet candidates, and the number of groups."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cluster=(matrix(batch["vector"]) @ centres.T).argmax(axis=1))

    anchors = written(anchors.mapInPandas(nearest, "id long, label long, vector array<double>, cluster int"))
    sizes, before, places = dict(anchors.groupBy("cluster").count().collect()), 0, []
    for cluster, size in sorted(sizes.items()):
        first, last = before // ANCHORS_A_TASK, (before + size - 1) // ANCHORS_A_TASK
        places += [F.lit(cluster), F.struct(F.lit(first).alias("first"), F.lit(last - first + 1).alias("parts"))]
        before += size
    place = F.create_map(*places)[F.col("cluster")]
    return anchors.withColumn("group", place["first"] + block_of(F.col("id"), place["parts"])), -(-before // ANCHORS_A_TASK)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components are multiplied by `scale` and rounded down; a score is the inner product of what results. The
    `positives` of an anchor are the rows of its label with the highest scores. Its `negatives` for a positive are the
    highest-scoring rows of other labels with between `low_percent` and `high_percent` of the positive's score. Ties
    go to the smaller id.

    Rows with a null id, label, vector or component, or a component that is not finite, take no part. Of rows that repeat an
    id, the one with the smallest label, then vector, counts. Other columns are ignored. Without anchors the result
    is empty. Scores are exact while their parts stay below 2**53; all vectors have one length.
    """
    vector, scaled = F.col(vector_col), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False))).where(
        F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(~bad, F.lit(False))
    )
    row = F.struct(F.col(label_col).cast("long").alias("label"), scaled.alias("vector"), F.col("_anchor").alias("anchor"))
    rows = written(rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*"))
    candidates, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()
    if sample.empty:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    centres = cluster_centres(matrix(sample["vector"]), CLUSTERS)
    anchors, groups = _grouped(anchors, centres)

    def aims(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    all_scores = F.array(aims(F.lit(float("-inf")), F.lit(float("inf"))))
    near = written(_first(_searched(anchors.withColumn("aims", all_scores), candidates, groups, centres, positives, True), positives))
    score = F.col("score")
    ranges = near.withColumn("range", aims(F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100)))
    ranges = ranges.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "range"))).alias("aims"))
    anchors = anchors.join(ranges.select("id", F.col("aims.range").alias("aims")), "id")
    far = _first(_searched(anchors, candidates, groups, centres, negatives, False), negatives)
    near = near.select("anchor_id", (F.col("rank") - 1).alias("aim"), F.col("id").alias("positive_id"), score.alias("positive_score"))
    return far.join(near, ["anchor_id", "aim"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", score.alias("negative_score")
    )
