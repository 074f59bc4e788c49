"""Restartable streaming jobs.

Every job writes through a checkpoint: Spark's file sink and state store keep
progress, and ``foreachBatch`` outputs are idempotent per batch id
(:mod:`tidewater.streaming.sinks`). Jobs run with ``availableNow`` by default:
they process what has landed and stop, and the next run resumes from the
checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import decimal_text, split_fields
from tidewater.operators import transforms
from tidewater.session import configure, settings
from tidewater.sinks import jdbc, kv, search
from tidewater.sinks.files import csv_stream_writer
from tidewater.sinks.topic import publish, publish_stream, topic_records
from tidewater.sources.readings import valid_readings
from tidewater.sources.text import stream_text_lines
from tidewater.sources.topic import body_text, decode_lines, decode_readings
from tidewater.streaming import carried
from tidewater.streaming.sinks import write_batch
from tidewater.streaming.sources import follow_topic


STATE_PARTITIONS_CONF = "tidewater.streaming.statePartitions"
BYTES_PER_TASK = 16 << 20  # of the compressed files that a batch reads; about a million readings


def state_partitions(spark: SparkSession) -> int:
    """Partitions of a stateful query's state: the setting, else the cluster's default parallelism.

    A query keeps the number it started with in its checkpoint; restarts reuse it.
    """
    conf = spark.conf.get(STATE_PARTITIONS_CONF, None)
    return int(conf) if conf else spark.sparkContext.defaultParallelism


def _start(spark: SparkSession, writer, trigger_once: bool = True) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    # The query plans its reads, shuffles and state with the session settings of its start.
    with settings(spark, {"spark.sql.shuffle.partitions": str(state_partitions(spark)),
                          "spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK)}):
        return writer.start()


# ------------------------------------------------------------ ingestion

def ingest_lines(spark: SparkSession, landing: str, out: str, checkpoint: str) -> StreamingQuery:
    """Append every line of the files landing under ``landing`` to a Parquet table, once."""
    lines = stream_text_lines(spark, landing)
    return _start(spark, lines.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", checkpoint).outputMode("append"))


def feed_parse(spark: SparkSession, feed: DataFrame, readings_out: str, quarantine_out: str,
               checkpoint: str) -> StreamingQuery:
    """Parse a stream of feed lines into a typed table and a quarantine, from one read per batch."""
    from pyspark import StorageLevel

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = transforms.parse_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(transforms.accepted(parsed), batch_id, readings_out)
            write_batch(transforms.rejected(parsed), batch_id, quarantine_out)
        finally:
            parsed.unpersist()

    return _start(spark, feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


def csv_export(spark: SparkSession, feed: DataFrame, wanted: str, out: str, checkpoint: str) -> StreamingQuery:
    """Append one sensor's ``id, temperature`` from a feed stream to headerless CSV files."""
    lines = feed.where(F.col("value").startswith(f"{wanted},"))
    records = transforms.accepted(transforms.parse_lines(lines))
    result = records.where(F.col("id") == F.lit(wanted)).select("id", "temperature")
    return _start(spark, csv_stream_writer(result, out, checkpoint))


def threshold_split(spark: SparkSession, readings: DataFrame, high_out: str, low_out: str,
                    checkpoint: str, threshold: float = 30.0) -> StreamingQuery:
    """Route each batch to a main (``high``) and a side (``low``) output from one read."""
    from pyspark import StorageLevel

    def run(batch: DataFrame, batch_id: int) -> None:
        tagged = transforms.threshold_route(batch, threshold).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            high, low = transforms.split_outputs(tagged)
            write_batch(high, batch_id, high_out)
            write_batch(low, batch_id, low_out)
        finally:
            tagged.unpersist()

    return _start(spark, readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


# ------------------------------------------------------------ built-in stateful aggregates

def word_counts(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running word counts; each batch's updated counts are kept per batch id."""
    words = lines.select(F.explode(split_fields("value", " ")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(spark, counts.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: write_batch(b, i, out)).option("checkpointLocation", checkpoint))


def group_count_avg(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running count and mean per sensor, emitted as updated rows per batch."""
    agg = (valid_readings(readings).groupBy("id")
           .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")))
    return _start(spark, agg.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: write_batch(b, i, out)).option("checkpointLocation", checkpoint))


def key_counts(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running row count per sensor id (all rows with an id count)."""
    agg = readings.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    return _start(spark, agg.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: write_batch(b, i, out)).option("checkpointLocation", checkpoint))


def session_counts(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str,
                   gap: str = "1 minute", delay: str = "2 seconds") -> StreamingQuery:
    """Readings per sensor in gap sessions of event time, emitted when a session closes."""
    configure(spark)
    rows = valid_readings(readings).withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", delay)
    sessions = (rows.groupBy("id", F.session_window("rt", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("cnt"), F.max("ts").alias("last_ts"))
                .select("id", F.unix_seconds(F.col("s.start")).alias("session_start"),
                        F.unix_seconds(F.col("s.end")).alias("session_end"), "cnt"))
    return _start(spark, sessions.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", checkpoint).outputMode("append"))


def coldest_windows_cheap(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str,
                          size: str = "15 seconds", delay: str = "62 seconds") -> StreamingQuery:
    """Coldest reading per sensor and window with one watermark widened by the lateness.

    A single watermark of delay plus allowed lateness keeps windows open long
    enough for late readings; results are emitted as updates, and readings
    behind the watermark are dropped instead of being sent to a late output.
    """
    configure(spark)
    rows = valid_readings(readings).withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", delay)
    coldest = F.min(F.struct("temperature", "seq", "ts")).alias("m")
    agg = (rows.groupBy("id", F.window("rt", size).alias("w")).agg(coldest)
           .select("id", F.unix_seconds(F.col("w.end")).alias("window_end"), "m.seq", "m.ts", "m.temperature"))
    return _start(spark, agg.writeStream.outputMode("update")
                  .foreachBatch(lambda b, i: write_batch(b, i, out)).option("checkpointLocation", checkpoint))


# ------------------------------------------------------------ sinks fed per batch

def latest_upsert(spark: SparkSession, readings: DataFrame, url: str, table: str, checkpoint: str,
                  driver: str | None = None) -> StreamingQuery:
    """Upsert each batch's last-arrived temperature per sensor into a JDBC table."""

    def run(batch: DataFrame, batch_id: int) -> None:
        latest = (valid_readings(batch).groupBy("id")
                  .agg(F.max_by("temperature", "seq").alias("temp")))
        jdbc.upsert(spark, latest, url, table, driver=driver, staging=f"{table}_staging")

    return _start(spark, readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


def latest_hash(spark: SparkSession, feed: DataFrame, name: str, checkpoint: str, client_factory=None,
                table_path: str | None = None) -> StreamingQuery:
    """Keep each sensor's last-arrived temperature from a line feed in hash ``name``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        readings = transforms.accepted(transforms.parse_lines(batch))
        # Named after the stream and its batch, a batch that runs again replaces its first try.
        write = uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint}/{batch_id}").hex
        kv.write_hash(spark, kv.hash_fields(kv.latest_per_key(readings)), name, client_factory, table_path, write)

    return _start(spark, feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


def reading_index(spark: SparkSession, feed: DataFrame, index: str, checkpoint: str, client_factory=None,
                  out: str | None = None) -> StreamingQuery:
    """Send one document per reading of a line feed to a search index in bulk.

    Without a client the documents of each batch are kept under ``out``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        docs = search.reading_documents(transforms.accepted(transforms.parse_lines(batch)))
        if client_factory is None:
            write_batch(docs, batch_id, out)
        else:
            search.index_documents(spark, docs, index, client_factory)

    return _start(spark, feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


# ------------------------------------------------------------ topic to topic

def topic_lines(spark: SparkSession, records: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append the bodies of topic records as text; a restart goes on after the last record read."""
    return _start(spark, decode_lines(records).writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", checkpoint).outputMode("append"))


def topic_follow(spark: SparkSession, topic: str, out: str, checkpoint: str, live: bool = True) -> StreamingQuery:
    """Append the bodies of topic records that arrive after the first start, with the run that read them.

    A ``live`` query runs until it is stopped; the next one goes on after the last record read.
    """
    records = follow_topic(spark, topic, f"{checkpoint}-position")
    lines = records.select("partition_id", "msg_offset", "run_no", body_text().alias("value"))
    return _start(spark, lines.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", checkpoint).outputMode("append"), trigger_once=not live)


def topic_relay(spark: SparkSession, records: DataFrame, wanted: str, target: str, checkpoint: str,
                servers: str | None = None, folder: str | None = None) -> StreamingQuery:
    """Publish one sensor's readings from a topic as ``id,temp`` to another topic."""
    # A body of ``wanted`` starts with the bytes of "wanted,"; tested before decoding.
    candidates = records.where(F.startswith(F.col("value"), F.lit(f"{wanted},".encode())))
    typed = decode_readings(candidates).where(F.col("id") == wanted)
    value = F.concat("id", F.lit(","), decimal_text("temp"))
    return _start(spark, publish_stream(topic_records(typed, value, target), target, checkpoint, servers, folder))


def topic_stats(spark: SparkSession, records: DataFrame, target: str, checkpoint: str, servers: str | None = None,
                folder: str | None = None) -> StreamingQuery:
    """Publish every update of each sensor's count and mean as ``cnt,avg``, keyed by sensor."""
    stats = decode_readings(records).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg"))

    def run(batch: DataFrame, batch_id: int) -> None:
        value = F.concat_ws(",", F.col("cnt").cast("string"), F.col("avg").cast("string"))
        messages = topic_records(batch, value, target, key=F.col("id"))
        if servers:
            publish(messages, target, servers)
        else:
            write_batch(messages, batch_id, folder)

    return _start(spark, stats.writeStream.outputMode("update").foreachBatch(run)
                  .option("checkpointLocation", checkpoint))


# ------------------------------------------------------------ ordered results per key

def _carried(spark: SparkSession, rows: DataFrame, step: carried.Step, carry: str, out: str,
             checkpoint: str) -> StreamingQuery:
    run = carried.carried_batch(step, carry, out, f"{checkpoint}-carry")
    return _start(spark, rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


def jump_alerts(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Consecutive readings of a sensor that differ by 10 degrees or more."""
    return _carried(spark, valid_readings(readings), carried.jump_step(10.0), carried.LAST_READING, out, checkpoint)


def running_max(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """The hottest reading so far, for every reading of a sensor."""
    return _carried(spark, valid_readings(readings), carried.running_max_step, carried.BEST_READING, out, checkpoint)


def top_changes(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str, k: int = 2) -> StreamingQuery:
    """Added and withdrawn ranks of each sensor's ``k`` hottest readings."""
    return _carried(spark, valid_readings(readings), carried.top_step(k), carried.LAST_READING, out, checkpoint)


def changelog(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Added and withdrawn results of each sensor's count and mean."""
    return _carried(spark, valid_readings(readings), carried.changelog_step, carried.TOTALS, out, checkpoint)


def processing_notices(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """A record per reading, and a notice per sensor 5 seconds of arrival time later."""
    rows = readings.where(F.col("id").isNotNull()).select("seq", "id", "pt")
    return _carried(spark, rows, carried.processing_notice_step(5000), carried.PENDING_TIMERS, out, checkpoint)


def word_trace(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Every word occurrence with the number of times the word has been seen."""
    return _carried(spark, lines, carried.word_trace_step, carried.WORD_COUNTS, out, checkpoint)


def count_window_avg(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str, size: int = 10,
                     slide: int = 2) -> StreamingQuery:
    """On every ``slide``-th reading of a sensor, the mean of its last ``size`` readings."""
    return _carried(spark, valid_readings(readings), carried.count_window_step(size, slide),
                    carried.NUMBERED_READINGS, out, checkpoint)


def rising_alerts(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Sensors whose temperature rises without a flat or falling reading within 10 seconds of arrival time."""
    return _carried(spark, valid_readings(readings), carried.rising_step(10_000), carried.LAST_AND_TIMER, out, checkpoint)


# ------------------------------------------------------------ per-reading watermark jobs

def _event_time_job(spark: SparkSession, readings: DataFrame, fn, checkpoint: str) -> StreamingQuery:
    configure(spark)
    rows = valid_readings(readings).select("seq", "id", "ts", "temperature")
    return _start(spark, rows.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint))


def tumble_count_avg(spark: SparkSession, readings: DataFrame, out: str, state: str, checkpoint: str,
                     size: int = 10, delay: int = 2) -> StreamingQuery:
    """Count and mean per sensor and event-time window; late readings dropped; windows emitted once."""
    from tidewater.streaming import event_time
    return _event_time_job(spark, readings, event_time.tumble_count_avg_batch(spark, out, state, size, delay),
                           checkpoint)


def over_rows_count_avg(spark: SparkSession, readings: DataFrame, out: str, state: str, checkpoint: str,
                        preceding: int = 2, delay: int = 2) -> StreamingQuery:
    """Count and mean over each kept reading and the ones before it in event-time order."""
    from tidewater.streaming import event_time
    return _event_time_job(spark, readings, event_time.over_rows_batch(spark, out, state, preceding, delay),
                           checkpoint)


def coldest_with_lateness(spark: SparkSession, feed: DataFrame, out: str, state: str, checkpoint: str,
                          size: int = 15, delay: int = 2, lateness: int = 60) -> StreamingQuery:
    """The whole event-time job over a line feed: parse, watermark, coldest reading per window,
    allowed lateness with re-firing, and a late output for readings past it."""
    from tidewater.streaming import event_time
    readings = transforms.accepted(transforms.parse_lines(feed))
    return _event_time_job(spark, readings,
                           event_time.coldest_lateness_batch(spark, out, state, size, delay, lateness), checkpoint)
