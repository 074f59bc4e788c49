"""Quality rules: fixed limits and gradient-boosted trees over document statistics.

The trees are grown on the driver from a bounded sample of labelled documents and kept as flat
arrays of nodes, so a batch of documents walks all trees with a few array operations.
Chosen statistics are monotone: more of them can only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.samples import class_sample
from tidewater.llm.statistics import COUNTS, FEATURES, document_statistics, feature_matrix
from tidewater.llm.store import saved

FALLING = ["symbol_rate", "shout_rate", "echo_share", "repeat_share", "bare_symbol_share"]


@dataclass
class Trees:
    """Complete binary trees of equal depth: ``feature`` and ``limit`` per inner node, ``value`` per leaf."""

    depth: int
    start: float = 0.0
    feature: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), dtype=np.int64))
    limit: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    value: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.start)
        row = np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
            total += value[node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_trees(x: np.ndarray, y: np.ndarray, falling: list[int], rounds: int = 60, depth: int = 3, rate: float = 0.2,
              bins: int = 64, penalty: float = 1.0, least: float = 1.0) -> Trees:
    """Boost trees for the logistic loss on labels ``y`` (0 or 1); both labels weigh the same.

    A split on a ``falling`` feature is only made if the higher side gets the lower value, and the middle
    of both values bounds everything grown below, so the whole model is monotone in it.
    With fewer than two kinds of label every row gets the same score.
    """
    ones = y == 1
    if ones.all() or not ones.any():
        return Trees(depth, start=10.0 if len(y) == 0 or ones.all() else -10.0)
    weight = np.where(ones, 0.5 / ones.mean(), 0.5 / (1 - ones.mean()))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    inner, leaves = 2 ** depth - 1, 2 ** depth
    total = np.zeros(len(x))
    features, limits, values = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = weight * (ones - p), weight * p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        feature, limit = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for at in range(inner):
            here = node == at
            g, h, b = gradient[here], curve[here], binned[here]
            best = 1e-6
            split = None
            for f, cuts in enumerate(edges):
                if not len(cuts) or not len(g):
                    continue
                gl = np.cumsum(np.bincount(b[:, f], g, len(cuts) + 1))[:-1]
                hl = np.cumsum(np.bincount(b[:, f], h, len(cuts) + 1))[:-1]
                gr, hr = g.sum() - gl, h.sum() - hl
                left = np.clip(gl / (hl + penalty), low[at], high[at])
                right = np.clip(gr / (hr + penalty), low[at], high[at])
                gain = (2 * gl * left - (hl + penalty) * left ** 2 + 2 * gr * right - (hr + penalty) * right ** 2
                        - g.sum() ** 2 / (h.sum() + penalty))
                gain[(hl < least) | (hr < least)] = 0
                if f in falling:
                    gain[left < right] = 0
                k = int(gain.argmax())
                if gain[k] > best:
                    best, split = gain[k], (f, cuts[k], (left[k] + right[k]) / 2)
            for child in (2 * at + 1, 2 * at + 2):
                low[child], high[child] = low[at], high[at]
            if split:
                feature[at], limit[at], middle = split
                if feature[at] in falling:
                    low[2 * at + 1] = high[2 * at + 2] = middle
            node[here] = 2 * at + 1 + (x[here, feature[at]] > limit[at])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, leaves), np.bincount(leaf, curve, leaves)
        value = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        total += value[leaf]
        features.append(feature), limits.append(limit), values.append(value)
    return Trees(depth, 0.0, np.array(features), np.array(limits), np.array(values))


def fails_limits() -> Column:
    """Documents of fewer than 10 words, or with over a fifth of their words in repeated runs of five."""
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def judged(docs: DataFrame, labels: DataFrame, per_class: int = 20_000, keep_from: float = 0.3) -> DataFrame:
    """Apply the limits and the trees to every document.

    The trees learn from ``labels`` (``doc_id``, ``quality`` 0 or 1), about ``per_class`` of each value at most.
    Returns ``doc_id``, the counts of :mod:`~tidewater.llm.statistics`, ``base_failed``, ``score`` and ``kept``:
    within the limits and a score of ``keep_from`` or more. Null, empty and blank texts have
    no words and fail the limits.
    """
    measured = saved(document_statistics(docs), "document-statistics")
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = (measured.join(class_sample(marks, "quality", 2 * per_class), "doc_id")
              .select("features", F.col("quality").cast("int")).toArrow())
    x = feature_matrix(sample.column("features").combine_chunks()) if len(sample) else np.zeros((0, len(FEATURES)))
    trees = fit_trees(x, sample.column("quality").to_numpy(), [FEATURES.index(name) for name in FALLING])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            score = pa.array(trees.score(feature_matrix(part.column("features"))))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ["doc_id", *COUNTS]), score],
                                             ["doc_id", *COUNTS, "score"])

    schema = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", score double"
    return (measured.mapInArrow(batches, schema).withColumn("base_failed", fails_limits())
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= keep_from)))
