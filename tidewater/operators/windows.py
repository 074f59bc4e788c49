"""Row frames, count windows, tumbling time windows and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import BLOCK, Blocking, previous_values, row_blocks, time_blocks


def _window_start(ts: str, size: int) -> Column:
    """Epoch-aligned start of the half-open ``size``-second window holding ``ts``."""
    return F.col(ts) - F.pmod(F.col(ts), F.lit(size))


def mean_of(values: Column) -> Column:
    """Mean of a non-empty array of doubles, summed in array order."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def over_rows_count_avg(readings: DataFrame, preceding: int = 2, blocking: Blocking | None = None) -> DataFrame:
    """Count and mean over each reading and up to ``preceding`` readings before it.

    Order is event time (``ts``, then ``seq``) per key; blocks cut ``ts`` ranges.
    """
    blocking = blocking or row_blocks(readings, "ts")
    h = previous_values(readings, ["id"], ["ts", "seq"], "temperature", preceding, blocking, "_h")
    frame = F.concat(F.col("_h"), F.array(F.col("temperature")))
    return h.select("seq", "id", "ts", F.size(frame).cast("bigint").alias("cnt"), mean_of(frame).alias("avg_temp"))


def count_window_avg(readings: DataFrame, size: int = 10, slide: int = 2,
                     blocking: Blocking | None = None) -> DataFrame:
    """On every ``slide``-th reading of a key, the mean of its last ``size`` readings.

    Partial windows fire too, so the first output averages ``slide`` readings.
    """
    blocking = blocking or row_blocks(readings)
    h = previous_values(readings, ["id"], ["seq"], "temperature", size - 1, blocking, "_h", number="_k")
    frame = F.concat(F.col("_h"), F.array(F.col("temperature")))
    return (h.where(F.pmod(F.col("_k"), F.lit(slide)) == 0)
            .select("seq", "id", mean_of(frame).alias("avg_temp")))


def tumble_count_avg(readings: DataFrame, size: int = 10) -> DataFrame:
    """``(id, window_end, cnt, avg_temp)`` per key and ``size``-second event-time window."""
    start = _window_start("ts", size)
    return (readings.groupBy("id", (start + size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")))


def tumble_sum(readings: DataFrame, size: int = 15) -> DataFrame:
    """Sum of temperatures per key and window; ``ts`` from the window's first arrival."""
    start = _window_start("ts", size)
    return (readings.groupBy("id", (start + size).alias("window_end"))
            .agg(F.min_by("ts", "seq").alias("ts"), F.sum("temperature").alias("temperature")))


def coldest(seq="seq", ts="ts", temperature="temperature") -> Column:
    """Ordering struct for "the coldest reading, earliest on ties" (use with ``min``)."""
    return F.struct(F.col(temperature).alias("temperature"), F.col(seq).alias("seq"), F.col(ts).alias("ts"))


def tumble_min_reading(readings: DataFrame, size: int = 15) -> DataFrame:
    """The whole coldest reading per key and window; the earlier reading wins ties."""
    start = _window_start("ts", size)
    return (readings.groupBy("id", (start + size).alias("window_end"))
            .agg(F.min(coldest()).alias("m"))
            .select("id", "window_end", "m.seq", "m.ts", "m.temperature"))


def processing_window_count(readings: DataFrame, size: str = "15 seconds", clock: str = "pt") -> DataFrame:
    """``(id, window_start, window_end, cnt)`` per key and processing-time window."""
    return (readings.groupBy("id", F.window(clock, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


def window_apply(readings: DataFrame, fn, schema: str, size: str = "15 seconds", clock: str = "pt") -> DataFrame:
    """Pass all rows of each key's processing-time window to ``fn`` (a pandas function).

    ``fn(key, pdf)`` receives ``key = (id, window_start, window_end)`` and the
    window's rows and returns a pandas frame matching ``schema``. Each group is
    materialised in one Python worker, so this is meant for functions that need
    the whole window; counts, sums and extremes should use built-in aggregates.
    """
    w = readings.withColumn("_w", F.window(clock, size))
    grouped = w.select("id", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                       *[c for c in readings.columns if c != "id"])
    return grouped.groupBy("id", "window_start", "window_end").applyInPandas(fn, schema)


def sessions(readings: DataFrame, gap: int, time: str = "ts", blocking: Blocking | None = None) -> DataFrame:
    """``(id, session_start, session_end, cnt)`` for gap sessions in event time.

    A session ends when the next reading is more than ``gap`` seconds later; a
    gap of exactly ``gap`` stays in the session. ``session_end`` is the last
    time plus ``gap`` (exclusive). Readings are counted per key and second first. Every block of time then gives
    its own sessions. Those between its first and its last one are complete; only these two can
    go on in other blocks, so a key's history is spread over tasks and two rows per block are merged in order.
    """
    blocking = blocking or time_blocks(readings, time)
    seconds = readings.groupBy("id", blocking.block().alias(BLOCK), F.col(time).alias("_from")).agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_to", F.col("_from"))
    found = _joined_by_gap(seconds, ["id", BLOCK], gap)
    block = Window.partitionBy("id", BLOCK)
    inner = (F.col("_from") > F.min("_from").over(block)) & (F.col("_from") < F.max("_from").over(block))
    # A complete session is a group of its own; the others of a key are joined with each other.
    return (_joined_by_gap(found.withColumn("_own", F.when(inner, F.col("_from"))), ["id", "_own"], gap)
            .select("id", F.col("_from").alias("session_start"), (F.col("_to") + gap).alias("session_end"),
                    F.col("_n").alias("cnt")))


def _joined_by_gap(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Spans ``(_from, _to, _n)`` of the same ``keys``, joined where the next one starts at most ``gap`` after the last."""
    by_time = Window.partitionBy(*keys).orderBy("_from")
    before = F.lag("_to").over(by_time)
    opened = spans.withColumn("_opens", F.when(before.isNull() | (F.col("_from") - before > gap), F.col("_from")))
    return (opened.withColumn("_start", F.max("_opens").over(by_time)).groupBy(*keys, "_start")
            .agg(F.max("_to").alias("_to"), F.sum("_n").alias("_n")).withColumnRenamed("_start", "_from"))
