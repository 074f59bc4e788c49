"""Publishing rows to a message topic.

With broker addresses the rows go to Kafka through Spark's Kafka writer (at
least once). Without them the same records are appended, in the topic's
record layout, to a folder that stands for the topic (for replays and tests).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_records(df: DataFrame, value: Column, topic: str, key: Column | None = None) -> DataFrame:
    """``(key, value, topic)`` with binary key and value, as the topic writer expects."""
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.cast("binary").alias("value"), F.lit(topic).alias("topic"))


def publish(records: DataFrame, topic: str, servers: str | None = None, folder: str | None = None) -> None:
    """Publish ``records`` (from :func:`topic_records`) to ``topic``."""
    if servers:
        (records.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    elif folder:
        records.write.mode("append").parquet(folder)
    else:
        raise ValueError("give broker addresses or a folder that stands for the topic")


def publish_stream(records: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                   folder: str | None = None):
    """Start a stream that publishes ``records`` to ``topic``; returns the query."""
    if servers:
        w = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic))
    elif folder:
        w = records.writeStream.format("parquet").option("path", folder)
    else:
        raise ValueError("give broker addresses or a folder that stands for the topic")
    return w.option("checkpointLocation", checkpoint).outputMode("append")


def read_published(spark, folder: str) -> DataFrame:
    """Records published to a folder, with ``value`` as text."""
    return spark.read.parquet(folder).select(F.col("value").cast("string").alias("value"))
