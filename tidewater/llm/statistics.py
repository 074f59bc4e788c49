"""Statistics of whole texts for the quality operators, computed once per document."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import as_bytes, small_batches
from tidewater.session import ship_package

SYMBOLS = b"#*$%&|<>"
WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbol_rate", "shout_rate", "capital_share", "digit_share", "stop_rate",
            "line_rate", "echo_share", "distinct_share", "dup_line_share", "repeat_share", "bare_symbol_share"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words which the text holds twice or more, first ones included."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(number) == len(words):
        return 0
    ids = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    runs, size = ids[:starts], len(number)
    for step in range(1, window):
        if size * len(number) >= 1 << 62:  # renumber so that the numbers of runs stay exact
            distinct, runs = np.unique(runs, return_inverse=True)
            size = len(distinct)
        runs = runs * len(number) + ids[step:step + starts]
        size *= len(number)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(len(words) + 1, dtype=np.int64)
    hit = np.zeros(starts, dtype=bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    again[:starts] += hit
    again[window:] -= hit[:len(again) - window]
    return int((np.cumsum(again)[:-1] > 0).sum())


def text_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts and the features of one text, named by ``COUNTS`` and ``FEATURES``.

    A text without words has only zeros.
    """
    words = text.split()
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    seen = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    chars = int(seen.sum() - seen[0x80:0xC0].sum() - seen[list(WHITE)].sum())
    symbols = int(seen[list(SYMBOLS)].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = len(lines) - len(set(lines))
    again = repeated_words(words)
    capitals, letters = int(seen[65:91].sum()), int(seen[65:91].sum() + seen[97:123].sum())
    return ([n, chars, symbols, repeats, again],
            [np.log1p(n), chars / n, min(symbols / n, 4.0), min(int(seen[33] + seen[63]) / n, 4.0),
             capitals / max(letters, 1), int(seen[48:58].sum()) / chars,
             min(int(seen[list(b".,;:")].sum()) / n, 4.0), min(len(lines) / n, 1.0),
             sum(map(eq, words, words[1:])) / n, len(set(words)) / n, repeats / max(len(lines), 1), again / n,
             words.count(b"|") / n])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts and ``features`` (array) of every row of ``docs``; a null text counts as empty."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            rows = [text_statistics(text) for text in as_bytes(part.column("text"))]
            counts = np.array([r[0] for r in rows], dtype=np.int64).reshape(-1, len(COUNTS))
            features = pa.array([r[1] for r in rows], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.T), features],
                                             ["doc_id", *COUNTS, "features"])

    ship_package(docs.sparkSession)
    schema = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", features array<double>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(batches, schema)


def feature_matrix(column: pa.Array) -> np.ndarray:
    """The ``features`` column of an Arrow batch as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
