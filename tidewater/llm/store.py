"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import scratch_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back.

    The result no longer depends on the plan or the executors that made it, so a lost
    executor costs a re-read instead of a recomputation, and values such as row
    numbers stay what they were when written.
    """
    path = scratch_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
