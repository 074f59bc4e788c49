"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import list_folder, path_exists
from tidewater.sources.tables import FEED_DDL, READINGS_DDL, TEXT_LINES_DDL, TOPIC_DDL


def stream_table_files(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files as they land under ``path`` (each file read once, in arrival order)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_readings(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table_files(spark, path, READINGS_DDL, **kw)


def stream_feed(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table_files(spark, path, FEED_DDL, **kw)


def stream_text_lines(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table_files(spark, path, TEXT_LINES_DDL, **kw)


def stream_topic_records(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Recorded topic records as they land, in the layout of a live topic."""
    return stream_table_files(spark, path, TOPIC_DDL, **kw)


def follow_topic(spark: SparkSession, path: str, position: str) -> DataFrame:
    """A recorded topic, followed live: only records that arrive after the first start, with ``run_no``.

    The first start notes the latest offset of every partition under ``position``; later ones find it there and go on
    from their query's checkpoint. ``run_no`` counts the starts. Topic files land anywhere below ``path``, complete.
    A partition that appears later is read from its first record.
    """
    below = {"recursiveFileLookup": "true"}
    latest = f"{position}/latest"
    if not path_exists(spark, f"{latest}/_SUCCESS"):
        (spark.read.schema(TOPIC_DDL).options(**below).parquet(path).groupBy("partition_id")
         .agg(F.max("msg_offset").alias("_latest")).write.mode("overwrite").parquet(latest))
    run_no = 1 + sum(name.startswith("run=") for name in list_folder(spark, position))
    spark.range(0).write.mode("overwrite").parquet(f"{position}/run={run_no}")
    # One row per partition of the topic.
    started = spark.read.schema("partition_id int, _latest bigint").parquet(latest)
    records = spark.readStream.schema(TOPIC_DDL).options(**below).parquet(path)
    return (records.join(F.broadcast(started), "partition_id", "left")
            .where(F.col("_latest").isNull() | (F.col("msg_offset") > F.col("_latest")))
            .drop("_latest").withColumn("run_no", F.lit(run_no)))
