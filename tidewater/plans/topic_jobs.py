"""Jobs over records of the message topic ``sensor``.

The recorded topic table has the topic reader's columns; the same decoding
applies to a live Kafka stream read with :func:`tidewater.sources.topic.read_topic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import decimal_text
from tidewater.plans.sql_text import decimal_text_sql, parsed_feed_sql
from tidewater.session import scratch_dir
from tidewater.sinks.files import write_parquet
from tidewater.sinks.topic import publish, read_published, topic_records
from tidewater.sources.tables import read_table
from tidewater.sources.topic import decode_lines, decode_readings


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_topic")


def topic_lines_read(spark: SparkSession, folder: str) -> DataFrame:
    """Message bodies of topic ``sensor`` as text, one row per record."""
    return decode_lines(_topic(spark, folder))


def topic_csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a typed table: CSV bodies decoded into readings and written out."""
    typed = decode_readings(_topic(spark, folder))
    out = scratch_dir(spark, "topic_csv_table")
    write_parquet(typed, out)
    return spark.read.parquet(out)


def reading_text(id_col="id", ts_col="ts", temp_col="temp"):
    """``SensorReading{id='…', timestamp=…, temperature=…}``, the readings' text form."""
    return F.concat(F.lit("SensorReading{id='"), F.col(id_col), F.lit("', timestamp="),
                    F.col(ts_col).cast("string"), F.lit(", temperature="), decimal_text(temp_col), F.lit("}"))


def topic_filter_relay(spark: SparkSession, folder: str, wanted: str = "sensor_1",
                       servers: str | None = None, target: str = "sinktest") -> DataFrame:
    """Topic to topic: keep one sensor and publish ``id,temp`` to ``sinktest``."""
    # A body of ``wanted`` starts with the bytes of "wanted,"; tested before decoding.
    prefix = F.lit(f"{wanted},".encode("utf-8"))
    records = _topic(spark, folder).where(F.startswith(F.col("value"), prefix))
    typed = decode_readings(records).where(F.col("id") == F.lit(wanted))
    value = F.concat(F.col("id"), F.lit(","), decimal_text("temp"))
    out = None if servers else scratch_dir(spark, "topic_filter_relay")
    publish(topic_records(typed, value, target), target, servers, out)
    return read_published(spark, out) if out else typed.select(value.alias("value"))


def reading_topic_publish(spark: SparkSession, folder: str, servers: str | None = None,
                          target: str = "sinktest") -> DataFrame:
    """Publish each reading of topic ``sensor`` as its text form to ``sinktest``."""
    typed = decode_readings(_topic(spark, folder))
    out = None if servers else scratch_dir(spark, "reading_topic_publish")
    records = typed.select("partition_id", "msg_offset", reading_text().alias("value"))
    if servers:
        publish(topic_records(records, F.col("value"), target), target, servers)
        return records
    # Kept with the source position, so the published stream can be checked record by record.
    records.withColumn("topic", F.lit(target)).write.mode("append").parquet(out)
    return spark.read.parquet(out).select("partition_id", "msg_offset", "value")


# ------------------------------------------------------------ result SQL

_TOPIC_PARSED = parsed_feed_sql(
    "(SELECT partition_id, msg_offset, TRY(decode(value)) AS body FROM sensor_topic WHERE value IS NOT NULL)",
    value="body", keep="partition_id, msg_offset")

TOPIC_CSV_TABLE_SQL = f"""
SELECT partition_id, msg_offset, id, ts, temperature AS temp FROM ({_TOPIC_PARSED}) WHERE ok
"""

TOPIC_FILTER_RELAY_SQL = f"""
SELECT id || ',' || {decimal_text_sql('temperature')} AS value FROM ({_TOPIC_PARSED}) WHERE ok AND id = 'sensor_1'
"""

READING_TOPIC_PUBLISH_SQL = f"""
SELECT partition_id, msg_offset,
       'SensorReading{{id=''' || id || ''', timestamp=' || CAST(ts AS VARCHAR) || ', temperature='
       || {decimal_text_sql('temperature')} || '}}' AS value
FROM ({_TOPIC_PARSED}) WHERE ok
"""
