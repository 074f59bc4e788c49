"""Keyed state re-expressed as scans: counters, histories, map edits and timers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import utf16_length
from tidewater.operators.scan import Blocking, previous_values, row_blocks, running


def running_total_count(rows: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """``(seq, total)``: the number of rows seen so far over the whole input."""
    blocking = blocking or row_blocks(rows)
    return running(rows.select("seq"), [], ["seq"], [("total", "count", None)], blocking)


def running_key_count(rows: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """``(seq, id, count)``: 1, 2, 3, ... for the successive rows of each key."""
    blocking = blocking or row_blocks(rows)
    return running(rows.select("seq", "id"), ["id"], ["seq"], [("count", "count", None)], blocking) \
        .select("seq", "id", "count")


def keyed_history(readings: DataFrame, n: int = 3, blocking: Blocking | None = None) -> DataFrame:
    """``(seq, id, history)``: the key's previous ``n`` temperatures, oldest first."""
    blocking = blocking or row_blocks(readings)
    return previous_values(readings.select("seq", "id", "temperature"), ["id"], ["seq"],
                           "temperature", n, blocking, "history").select("seq", "id", "history")


def apply_map_edits(edits: DataFrame) -> DataFrame:
    """Final per-key maps after ``put`` / ``remove`` / ``clear`` edits in ``seq`` order.

    Ops match exactly; other spellings do nothing, as do puts and removes
    without an entry. An entry survives when its last put or remove is a put
    that came after the key's last clear. Output ``(id, entry, value)``.
    Both steps are aggregations, so a key with many edits is combined map-side.
    """
    op = F.col("op")
    last_clear = (edits.where(op == "clear").groupBy("id").agg(F.max("seq").alias("_clear_seq")))
    last_edit = (edits.where(op.isin("put", "remove") & F.col("entry").isNotNull())
                 .groupBy("id", "entry")
                 .agg(F.max_by(F.struct("seq", "op", "value"), "seq").alias("_e")))
    return (last_edit.join(last_clear, on="id", how="left")
            .where((F.col("_e.op") == "put")
                   & (F.col("_clear_seq").isNull() | (F.col("_e.seq") > F.col("_clear_seq"))))
            .select("id", "entry", F.col("_e.value").alias("value")))


def event_time_notices(readings: DataFrame, delay: int = 10) -> DataFrame:
    """``(id, fire_ts)``: one notice per key and distinct ``ts + delay``."""
    return readings.select("id", (F.col("ts") + F.lit(delay)).alias("fire_ts")).distinct()


def processing_time_notices(rows: DataFrame, delay_ms: int = 5000, clock: str = "pt") -> DataFrame:
    """Record rows ``(kind='record', seq, id, id_length)`` and timer rows ``(kind='timer', id, fire_ms)``.

    Timers fire ``delay_ms`` after each row's processing time (epoch ms); equal
    timers of one key fire once.
    """
    ms = F.unix_millis(F.col(clock))
    records = rows.select(F.lit("record").alias("kind"), "seq", "id",
                          utf16_length("id").alias("id_length"), F.lit(None).cast("bigint").alias("fire_ms"))
    timers = (rows.select("id", (ms + F.lit(delay_ms)).alias("fire_ms")).distinct()
              .select(F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias("seq"), "id",
                      F.lit(None).cast("int").alias("id_length"), "fire_ms"))
    return records.unionByName(timers)
