import math

import numpy as np
from pyspark.sql import functions as F

from homestat.llm import hard_negatives
from homestat.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, aims int"  # last two clash with names inside


def brute_force(rows):
    """Every anchor against all rows, in whole numbers."""
    rows = {i: (v, label) for i, v, label, *_ in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, (v, _) in rows.items()}
    out = []
    for a in (i for i in rows if i % 5 == 0):
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[b], strict=True)), b) for b in rows if b != a)
        for positive, p in [s for s in scored if rows[s[1]][1] == rows[a][1]][:5]:
            fits = [(s, b) for s, b in scored if rows[b][1] != rows[a][1] and -30 * positive <= -100 * s <= -90 * positive]
            out += [(a, p, k + 1, b, -positive, -s) for k, (s, b) in enumerate(fits[:10])]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_A_TASK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS_A_TASK", 20)
    monkeypatch.setattr(hard_negatives, "STRIDE", 7)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + draw.normal(size=6) * 0.6).tolist(), int(draw.integers(0, 3)), "x", 0) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3, "x", 0) for i in range(12)]  # ties
    rows += [(400, None, 1, "x", 0), (405, [0.0] * 6, 1, "x", 0), (410, [None, *[1.0] * 5], 1, "x", 0),
             (415, [float("nan"), *[1.0] * 5], 1, "x", 0), (420, [1.0] * 6, None, "x", 0), (425, [1.0] * 6, 9, "x", 0)]
    df = spark.createDataFrame(rows + rows[:9], SCHEMA)  # repeated rows count once
    got = sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()))
    assert got == brute_force(rows)


def test_no_candidate_scores_above_its_bound():
    draw = np.random.default_rng(2)
    members, candidates = draw.normal(size=(20, 8)) + 1, draw.normal(size=(500, 8))
    centre = hard_negatives.cluster_centres(members, 1)[0]
    bounds = hard_negatives.score_bounds(centre, members, candidates)
    scores = candidates @ hard_negatives._directions(members).T
    assert (scores.max(axis=1) <= bounds + 1e-9).all()


def test_without_anchors_or_rows_the_result_is_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 1, "x", 0)], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []
    assert mine_hard_negatives(one, F.lit(None).cast("boolean")).collect() == []
    assert mine_hard_negatives(one, F.lit(True)).collect() == []
