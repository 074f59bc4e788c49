"""Message-topic records: reading a topic and decoding message bodies.

Frames follow the topic reader's layout (``key``, ``value`` as binary,
``topic``, ``partition_id``, ``msg_offset``, ...). A live topic is read with
Spark's Kafka source when its connector is on the class path; a recorded topic
(the same columns stored as a table) is decoded by the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parse import parse_columns


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
               streaming: bool = True) -> DataFrame:
    """Read ``topic`` from a Kafka cluster, renamed to the recorded layout.

    Without a saved position a stream starts at ``starting_offsets`` (the latest
    offset by default); after a restart it resumes from its checkpoint.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select("key", "value", "topic", F.col("partition").alias("partition_id"),
                      F.col("offset").alias("msg_offset"), F.col("timestamp").alias("broker_ts"),
                      F.col("timestampType").alias("ts_type"))


def body_text(value="value"):
    """The body decoded as UTF-8; invalid byte sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def decode_lines(records: DataFrame) -> DataFrame:
    """``(partition_id, msg_offset, value)`` with bodies as text (null bodies stay null)."""
    return records.select("partition_id", "msg_offset", body_text().alias("value"))


def valid_bodies(records: DataFrame) -> DataFrame:
    """``(partition_id, msg_offset, body)`` of the records whose body is valid UTF-8; null bodies are left out."""
    text = F.col("value").cast("string")
    return (records.where(F.col("value").isNotNull() & F.is_valid_utf8(text))
            .select("partition_id", "msg_offset", text.alias("body")))


def decode_readings(records: DataFrame) -> DataFrame:
    """Typed readings ``(partition_id, msg_offset, id, ts, temp)`` from CSV bodies.

    Null bodies, bodies that are not valid UTF-8 and lines that do not parse
    are left out.
    """
    p = parse_columns(valid_bodies(records), "body", keep=("partition_id", "msg_offset"))
    return p.where("ok").select("partition_id", "msg_offset", "id", "ts", F.col("temperature").alias("temp"))
