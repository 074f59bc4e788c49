"""Bounded samples of labelled rows for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int = 5) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``parts``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def class_sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of ``rows``, shared evenly among the values of ``label``; all of a value that has fewer.

    A row is taken if the hash of its ``doc_id`` falls below its value's share. The shares go into the filter, so rows
    are neither sorted nor shuffled, and runs agree. Rows without a label are left out. ``label`` must be a
    column with as few values as a model can have classes.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for value, n in counts for x in (value, size / len(counts) / n)])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.filter(F.col(label).isNotNull() & (draw < shares[F.col(label)]))
