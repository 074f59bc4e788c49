"""Reading the stored tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_DDL = "seq bigint, id string, ts bigint, temperature double, pt timestamp"
FEED_DDL = "seq bigint, value string"
TOPIC_DDL = ("key binary, value binary, topic string, partition_id int, msg_offset bigint, "
             "broker_ts timestamp, ts_type int")
TEXT_LINES_DDL = "seq bigint, value string"
MAP_EDITS_DDL = "seq bigint, id string, op string, entry string, value double"
KV_TABLE_DDL = "id string, temp double"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
