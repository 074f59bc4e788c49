"""Quality scores by Bradley-Terry pairwise ranking.

A document's strength is a weighted sum of its text statistics and of its words, which are hashed into a fixed number
of features. The weights make the better document of a preference pair likely to win: logistic loss on the difference of
the two documents' features. All labelled documents take part. A quantile of the strengths sets the threshold, and a
logistic curve through it turns strength into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.samples import fold
from tidewater.llm.statistics import FEATURES, text_statistics
from tidewater.llm.store import saved
from tidewater.llm.words import as_bytes, slabs, small_batches
from tidewater.session import ship_package


WORDS = 512  # hash values of words
STEPS = 4096  # of one unit of strength, for counting strengths


# What is kept of a text: its statistics and, per hash value, the number of its different words (A-Z lower-cased).
MEASURES = np.dtype([("statistics", np.float32, len(FEATURES)), ("words", np.uint16, WORDS)])


def text_measures(texts: list[bytes]) -> np.ndarray:
    """The ``MEASURES`` of every text."""
    found = np.zeros(len(texts), dtype=MEASURES)
    for row, text in zip(found, texts):
        row["statistics"] = text_statistics(text)[1]
        words: set[bytes] = set()
        for slab in slabs(text):
            words.update(slab.lower().split())
        if words:
            hashed = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words)) % WORDS
            row["words"] = np.minimum(np.bincount(hashed, minlength=WORDS), np.iinfo(np.uint16).max)
    return found


def features(measures: np.ndarray) -> np.ndarray:
    """The statistics, and the square root of every hash value's share of the text's different words."""
    words = measures["words"].astype(np.float32)
    return np.hstack([measures["statistics"], np.sqrt(words / np.maximum(words.sum(axis=1, keepdims=True), 1))])


@dataclass
class Ranker:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    slope: float = 1.0
    cut: float = 0.3  # the score of a document at the threshold

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.center) / self.scale, -8, 8)

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        z = self.slope * (self.strength(features) - self.threshold) + np.log(self.cut / (1 - self.cut))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit_weights(won: np.ndarray, beaten: np.ndarray, meets: int = 20, penalty: float = 1e-3, word_penalty: float = 0.1,
                seed: int = 7) -> np.ndarray:
    """Weights that make the rows of ``won`` stronger than those of ``beaten``.

    Every row of the larger side is in ``meets`` pairs, and every row of the other one in as many or more. Columns after
    the statistics are words and have a penalty of their own, as there are many.
    """
    width, size = won.shape[1], meets * max(len(won), len(beaten))
    first = np.random.default_rng(seed).permutation(np.resize(np.arange(len(won)), size))
    second = np.resize(np.arange(len(beaten)), size)
    damping = np.where(np.arange(width) < len(FEATURES), penalty, word_penalty)
    learned = np.zeros(width)

    def gains(weights: np.ndarray) -> np.ndarray:
        return (won @ weights)[first] - (beaten @ weights)[second]

    def slopes(loss: np.ndarray) -> np.ndarray:
        return (np.bincount(first, loss, len(won)) @ won - np.bincount(second, loss, len(beaten)) @ beaten) / size

    for _ in range(20):  # Newton steps on the mean logistic loss, each solved by conjugate gradients
        wins = 1 / (1 + np.exp(-np.clip(gains(learned), -30, 30)))
        curve = wins * (1 - wins)
        left = -slopes(wins - 1) - damping * learned
        step, way, length = np.zeros(width), left, left @ left
        for _ in range(50):
            if length < 1e-12:
                break
            bent = slopes(curve * gains(way)) + damping * way
            share = length / (way @ bent)
            step, left = step + share * way, left - share * bent
            length, before = left @ left, length
            way = left + length / before * way
        learned += step
        if np.abs(step).max() < 1e-4:
            break
    return learned


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The features of the texts in the ``measures`` column of :func:`measured`."""
    return features(np.frombuffer(b"".join(column.to_pylist()), dtype=MEASURES))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``measures`` of every row of ``docs``."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            rows = [row.tobytes() for row in text_measures(as_bytes(part.column("text")))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "measures"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(batches, "doc_id bigint, measures binary")


def learned_ranker(measures: DataFrame, labels: DataFrame, cut: float, per_fit: int) -> Ranker:
    """A ranker learned from all labelled documents outside fold 0, given the result of :func:`measured`.

    The documents are dealt into groups of about ``per_fit``. Each group gives weights, and their mean counts, a group
    as much as it has documents of its rarer label. The scales and the threshold come from all groups together. Without
    documents of both labels all documents get the same score, above ``cut``.
    """
    width = len(FEATURES) + WORDS
    marks = (labels.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
             .filter((fold() != 0) & F.col("quality").isin(0, 1)))
    known = saved(measures.filter(fold() != 0).join(marks, "doc_id"), "quality-known")

    def sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, total = 0, np.zeros((3, width))
        for part in parts:
            x = matrix(part.column("measures")).astype(np.float64)
            good += int(part.column("quality").to_numpy().sum())
            total += np.stack([np.full(width, len(x)), x.sum(axis=0), (x * x).sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array([good]), pa.array([total.tobytes()], pa.binary())], ["good", "total"])

    found = known.mapInArrow(sums, "good bigint, total binary").toArrow().to_pylist()
    good = sum(r["good"] for r in found)
    count, first, second = sum((np.frombuffer(r["total"]).reshape(3, width) for r in found), np.zeros((3, width)))
    size = int(count[0])
    if good in (0, size):
        return Ranker(np.zeros(width), np.ones(width), np.zeros(width), threshold=-1.0, cut=cut)
    center = first / size
    ranker = Ranker(center, np.sqrt(np.maximum(second / size - center ** 2, 0)) + 1e-6, np.zeros(width), cut=cut)

    def fit(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        x, better = ranker.scaled(matrix(group.column("measures"))), group.column("quality").to_numpy() == 1
        rarer = int(min(better.sum(), (~better).sum()))
        weights = fit_weights(x[better], x[~better]) if rarer else np.zeros(width)
        return pa.table({"rarer": [rarer], "weights": pa.array([weights.tobytes()], pa.binary())})

    groups = -(-size // per_fit)
    fits = (known.groupBy(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(groups)))
            .applyInArrow(fit, "rarer bigint, weights binary").toArrow().to_pylist())
    ranker.weights = sum(r["rarer"] * np.frombuffer(r["weights"]) for r in fits) / max(sum(r["rarer"] for r in fits), 1)
    return with_threshold(ranker, known)


def with_threshold(ranker: Ranker, known: DataFrame, lost: float = 0.002) -> Ranker:
    """Set the threshold and the slope from the strengths of all ``known`` documents, counted in narrow steps.

    The threshold is the ``lost`` quantile of the good documents' strengths, moved three quarters of the way to the
    strongest of the others below it: a good document that is rejected is lost, a poor one that passes can
    still be caught later.
    """
    def strengths(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            steps = np.rint(ranker.strength(matrix(part.column("measures"))) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(steps)], ["quality", "step"])

    counts = (known.mapInArrow(strengths, "quality int, step bigint").groupBy("quality", "step").count()
              .orderBy("step").toArrow())
    step, count = (counts.column(c).to_numpy() for c in ("step", "count"))
    better = counts.column("quality").to_numpy() == 1
    up_to = np.cumsum(count[better])
    floor, middle = (step[better][np.searchsorted(up_to, share * (up_to[-1] - 1), side="right")] / STEPS
                     for share in (lost, 0.5))
    below = step[~better][step[~better] < floor * STEPS] / STEPS
    ranker.threshold = float(floor - 0.75 * (floor - below.max()) if len(below) else floor)
    ranker.slope = float(4 / max(middle - ranker.threshold, 1e-6))
    return ranker


def quality_scores(docs: DataFrame, labels: DataFrame, cut: float = 0.3, per_fit: int = 20_000) -> DataFrame:
    """Score every document and say whether it passes.

    All ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents outside fold 0 are learned from, ``per_fit`` documents
    at a time. Returns ``doc_id``, ``held_out`` (fold 0), ``score`` and ``predicted`` (1 if ``score`` reaches
    ``cut``). Scores depend on the text alone; null and empty texts share one score.
    """
    measures = saved(measured(docs), "quality-measures")
    ranker = learned_ranker(measures, labels, cut, per_fit)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores = ranker.score(matrix(part.column("measures")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return measures.mapInArrow(batches, "doc_id bigint, score double").select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def passing(docs: DataFrame, labels: DataFrame, cut: float = 0.3, per_fit: int = 20_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score reaches ``cut``.

    Null and empty texts share one score, and so one fate.
    """
    ranker = learned_ranker(measured(docs.filter(fold() != 0)), labels, cut, per_fit)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            yield part.filter(pa.array(ranker.score(features(text_measures(as_bytes(part.column("text"))))) >= cut))

    return docs.mapInArrow(batches, docs.schema)
