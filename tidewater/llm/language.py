"""Language identification by averaged hashed subword embeddings.

Runs of two to four bytes are hashed into a fixed number of buckets. The mean of their embeddings
goes through a linear softmax; both are trained by stochastic gradient descent on a bounded
sample. Held-back rows of the sample set a temperature that makes the score a probability, and the
score below which a prediction should not be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.samples import class_sample, fold
from tidewater.llm.words import as_bytes, slabs, small_batches
from tidewater.session import ship_package

BUCKETS = 1 << 13
UNKNOWN = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
# Lower case for A-Z; one space for every other ASCII character that is not a letter.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def subword_counts(text: bytes) -> np.ndarray:
    """How often each bucket's subwords occur in the whole text."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for part in slabs(text):
        at = np.frombuffer(b" " + part.translate(_PLAIN) + b" ", dtype=np.uint8).astype(np.uint32)
        run = at
        for size in (2, 3, 4):
            run = run[:-1] * np.uint32(0x01000193) ^ at[size - 1:]
            counts += np.bincount(((run * np.uint32(0x9E3779B1)) >> np.uint32(19)).astype(np.int64), minlength=BUCKETS)
    return counts


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode(errors="ignore"))


def averaged(counts: np.ndarray) -> np.ndarray:
    """Counts per document as weights of a mean, on a scale that suits the learning rate."""
    return (counts * (BUCKETS ** 0.5 / np.maximum(counts.sum(axis=-1, keepdims=True), 1))).astype(np.float32)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # embeddings times output layer: one column per language
    bias: np.ndarray
    temperature: float = 1.0
    trusted: float = 0.0

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language and its probability, per row of ``counts``."""
        p = softmax((averaged(counts) @ self.weights + self.bias) / self.temperature)
        return p.argmax(axis=1), p.max(axis=1)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], size: int = 16,
          epochs: int = 12, batch: int = 64, rate: float = 0.2, precision: float = 0.99, seed: int = 5) -> LanguageModel:
    """Fit the model to documents given as (buckets, counts) and the number of their language.

    Every tenth row is held back. The temperature gives those rows the best likelihood, and ``trusted`` is the
    least score from which ``precision`` of them are right.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, learned = order[::10], np.delete(order, np.s_[::10])
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)

    def dense(which: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(which), BUCKETS), dtype=np.float32)
        for i, row in enumerate(which):
            counts[i, rows[row][0]] = rows[row][1]
        return averaged(counts)

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(learned), batch):
            which = learned[at:at + batch]
            x = dense(which)
            mean = x @ embeddings
            error = softmax(mean @ output + bias)
            error[np.arange(len(which)), labels[which]] -= 1
            error /= len(which)
            back = error @ output.T
            output -= step * mean.T @ error
            bias -= step * error.sum(axis=0)
            embeddings -= step * x.T @ back
        learned = rng.permutation(learned)
    model = LanguageModel(languages, embeddings @ output, bias)
    if len(held):
        z = np.concatenate([dense(held[at:at + 256]) @ model.weights for at in range(0, len(held), 256)]) + bias
        row = np.arange(len(held))
        model.temperature = float(min(np.geomspace(0.1, 10, 41), key=lambda t: -np.log(
            softmax(z / t)[row, labels[held]] + 1e-12).mean()))
        p = softmax(z / model.temperature)
        score, right = p.max(axis=1), p.argmax(axis=1) == labels[held]
        falling = np.argsort(-score, kind="stable")
        good = np.flatnonzero(np.cumsum(right[falling]) >= precision * np.arange(1, len(held) + 1))
        model.trusted = float(score[falling[good[-1]]]) if len(good) else 1.0
    return model


def languages_of(docs: DataFrame, sample: int = 4_000) -> DataFrame:
    """The language of every text.

    Learns from ``text`` and ``lang`` of documents outside fold 0, about ``sample`` of them at most, shared evenly
    among the languages. Returns ``doc_id``, ``held_out`` (fold 0), ``lang_pred``, ``score`` and ``trusted`` (whether the
    score passes the calibrated limit). A text that is null or has no letter is ``und`` with score 0, and
    so is every text if no document has a language.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def features(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            counts = [subword_counts(text) for text in as_bytes(part.column("text"))]
            used = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array([u.astype(np.int32) for u in used], pa.list_(pa.int32())),
                 pa.array([c[u].astype(np.int32) for c, u in zip(counts, used)], pa.list_(pa.int32()))],
                ["lang", "buckets", "counts"])

    labelled = docs.select(F.col("doc_id").cast("bigint"), "text", "lang").filter(
        (fold() != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    taken = class_sample(labelled, "lang", sample).select("lang", "text").mapInArrow(
        features, "lang string, buckets array<int>, counts array<int>").toArrow()
    languages = sorted(set(taken.column("lang").to_pylist()))
    number = {lang: i for i, lang in enumerate(languages)}
    rows = [(b.values.to_numpy(), c.values.to_numpy()) for b, c in zip(taken.column("buckets"), taken.column("counts"))]
    model = train(rows, np.array([number[lang] for lang in taken.column("lang").to_pylist()]), languages) if rows else None

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            for at in range(0, len(part), 256):
                some = part.slice(at, 256)
                texts = as_bytes(some.column("text"))
                known = np.array([model is not None and has_letter(text) for text in texts])
                names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                if known.any():
                    best, score = model.predict(np.stack([subword_counts(t) for t, k in zip(texts, known) if k]))
                    names[known], scores[known] = [model.languages[i] for i in best], score
                trusted = known & (scores >= (model.trusted if model else 0))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(trusted)],
                    ["doc_id", "lang_pred", "score", "trusted"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        batches, "doc_id bigint, lang_pred string, score double, trusted boolean").select(
        "doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score", "trusted")
