"""Placement of rows across partitions. These change where rows are, not which rows exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """All rows with equal ``key`` in one of ``n`` partitions (hash partitioning)."""
    return df.repartition(n, key)


def pseudo_random(df: DataFrame, n: int, seed: int = 42, order: str = "seq") -> DataFrame:
    """Each row to a pseudo-random partition that depends only on ``order`` and ``seed``.

    Unlike ``rand()``, the target is recomputed identically when a task is retried.
    """
    return df.repartition(n, F.xxhash64(F.col(order), F.lit(seed)))


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions."""
    return df.repartition(n)


def single(df: DataFrame) -> DataFrame:
    """Gather a small final result into one partition.

    ``repartition(1)`` keeps the upstream stage parallel; ``coalesce(1)`` would
    pull the whole upstream computation into one task.
    """
    return df.repartition(1)


def with_partition_index(df: DataFrame, name: str = "part") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())
