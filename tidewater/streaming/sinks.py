"""Idempotent micro-batch outputs.

``foreachBatch`` may run a batch again after a restart. Each batch therefore
overwrites its own folder ``<path>/batch_id=<n>``: a replay rewrites the same
files instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_by: str | None = None) -> None:
    w = batch.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.option("basePath", path).parquet(f"{path}/batch_id=*")


def read_latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest row per key from update-mode outputs written by :func:`write_batch`."""
    rows = read_batches(spark, path, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")

