"""Exact search against all inner products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import topk_search

VECTORS = "vec_id bigint, embedding array<float>, score string, id string, rank int"


def table(spark, rows):
    """``rows`` with further columns named like those that the search returns."""
    return spark.createDataFrame([(i, v, "a", "b", 1) for i, v in rows], VECTORS)


def all_scores(rows, k):
    """The best ``k`` by Python's own integers; shorter vectors are filled up with zeros."""
    fit = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
           if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, vector in fit:
        if query % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in fit if i != query)[:k]
            found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    return sorted(found)


def vectors(n, width, scale=1.0, seed=1):
    rng = random.Random(seed)
    return [(i, [rng.gauss(0, scale) for _ in range(width)]) for i in range(n)]


SAME = [(i, [0.5, -0.25, 0.125]) for i in range(40)]  # equal scores everywhere
ODD = vectors(20, 4) + [(20, None), (25, [1.0, None, 2.0, 3.0]), (30, [math.nan, 1.0, 1.0, 1.0]), (35, [math.inf] * 4),
                        (40, []), (45, [1.0, 2.0]), (50, [-1.0] * 9), (None, [1.0] * 4), (55, [3000.25] * 4), (55, [2.0] * 4)]


@pytest.mark.parametrize("slices", [1, 2, 7])
@pytest.mark.parametrize("rows", [vectors(300, 6), vectors(60, 16, 3000.0), SAME, ODD, vectors(3, 4), vectors(1, 4)])
def test_search_equals_all_scores(spark, rows, slices):
    df = table(spark, rows).repartition(3)
    got = topk_search.search(df, F.col("vec_id") % 5 == 0, k=5, slices=slices)
    assert sorted(map(tuple, got.collect())) == all_scores(rows, 5)


def test_queries_are_worked_off_in_blocks(spark, monkeypatch):
    rows = vectors(200, 6)
    monkeypatch.setattr(topk_search, "BLOCK_BYTES", 600)
    assert sorted(map(tuple, topk_search.search(table(spark, rows), F.col("vec_id") % 5 == 0).collect())) == all_scores(rows, 5)


def test_no_vectors_and_no_queries(spark):
    empty = table(spark, [])
    assert topk_search.search(empty, F.col("vec_id") % 5 == 0).collect() == []
    assert topk_search.search(table(spark, vectors(9, 3)), F.lit(None).cast("boolean")).collect() == []
