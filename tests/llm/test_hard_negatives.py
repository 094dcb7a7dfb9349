"""Hard negatives against a scan of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import hard_negatives


def brute_force(rows, every, positives=5, negatives=10, low=30, high=90, scale=256):
    """The same result from all inner products; rows are (vec_id, vector, label)."""
    kept = {}
    for i, v, label in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(x * scale) for x in v])
        kept[i] = min(kept.get(i, row), row)
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a in (i for i in kept if i % every == 0):
        score = sorted((-dot(kept[a][1], v), i) for i, (_, v) in kept.items() if i != a)
        same = [(i, -s) for s, i in score if kept[i][0] == kept[a][0]][:positives]
        others = [(i, -s) for s, i in score if kept[i][0] != kept[a][0]]
        for p, ps in same:
            fits = [(i, s) for i, s in others if low * ps <= 100 * s <= high * ps][:negatives]
            out += [(a, p, r, i, ps, s) for r, (i, s) in enumerate(fits, 1)]
    return sorted(out)


def made_up_vectors(rng, count, width):
    """Vectors around a few centres, of very different lengths, with ties and odd rows."""
    centres = rng.normal(size=(4, width))
    labels = rng.integers(0, 4, count)
    vectors = (centres[labels] + rng.normal(size=(count, width)) * 0.7) * rng.lognormal(size=(count, 1))
    rows = [(int(i), [float(x) for x in v], int(l)) for i, (v, l) in enumerate(zip(vectors, labels))]
    rows += [(count + i, v, l) for i, (_, v, l) in enumerate(rows[:30])]  # equal vectors
    nan, inf = float("nan"), float("inf")
    odd = [None, [nan] * width, [inf] * width, [None] * width, [0.0] * width, [], [1.0]]
    rows += [(2 * count + i, v, 1) for i, v in enumerate(odd)]
    return rows + [rows[0], (5, [9.0] * width, 0), (None, [1.0] * width, 1), (3 * count, [1.0] * width, None)]


@pytest.mark.parametrize("width", [3, 16])
def test_matches_all_products(spark, width):
    rows = made_up_vectors(np.random.default_rng(width), 2500, width)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit(1)).repartition(5)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 100)


def test_ranges_exclude_most_rows():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(1000, 8))
    rows = (rows / np.linalg.norm(rows, axis=1)[:, None] * 1000).astype(np.int64)
    bucket = hard_negatives.Bucket(np.arange(1000), rows, np.linalg.norm(rows, axis=1))
    anchor, least = rows[0], 800_000
    found = bucket.candidates(anchor, float(np.linalg.norm(anchor)), np.argsort(-np.abs(anchor))[:4], least)
    assert set(np.flatnonzero(rows @ anchor >= least)) <= set(found) and len(found) < 300


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(df, F.col("vec_id") % 100 == 0).count() == 0
