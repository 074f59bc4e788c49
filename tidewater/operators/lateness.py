"""Event-time watermarks and the on-time / late / too-late split.

The watermark a reading sees is the largest event time of all readings that
arrived before it (any key), minus the allowed disorder. It is a running
maximum over the whole input in arrival order; :mod:`tidewater.operators.scan`
computes it block by block so it never needs a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Blocking, row_blocks, running
from tidewater.operators.windows import coldest

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_watermark_column(readings: DataFrame, delay: int = 2, time: str = "ts", order: str = "seq",
                          blocking: Blocking | None = None, name: str = "wm") -> DataFrame:
    """Add ``wm``: largest ``time`` among earlier arrivals minus ``delay`` (null first)."""
    blocking = blocking or row_blocks(readings, order)
    r = running(readings, [], [order], [("_prev_max", "max", time)], blocking, inclusive=False)
    return r.withColumn(name, F.col("_prev_max") - F.lit(delay)).drop("_prev_max")


def ascending_check(readings: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """``(seq, id, ts, prev_max, backwards)``: flag readings older than one seen before."""
    blocking = blocking or row_blocks(readings)
    r = running(readings.select("seq", "id", "ts"), [], ["seq"], [("prev_max", "max", "ts")],
                blocking, inclusive=False)
    return r.select("seq", "id", "ts", "prev_max",
                    F.coalesce(F.col("ts") < F.col("prev_max"), F.lit(False)).alias("backwards"))


def classify(readings: DataFrame, size: int, delay: int, lateness: int, time: str = "ts",
             blocking: Blocking | None = None) -> DataFrame:
    """Add ``wm``, ``window_end`` and ``class`` for tumbling windows of ``size`` seconds.

    On time: no watermark yet or ``wm < end``. Late: ``end <= wm < end + lateness``.
    Too late: the rest.
    """
    return window_classes(with_watermark_column(readings, delay, time, blocking=blocking), size, lateness, time)


def window_classes(readings: DataFrame, size: int, lateness: int, time: str = "ts") -> DataFrame:
    """Add ``window_end`` and ``class`` to readings that have a watermark ``wm``."""
    end = F.col(time) - F.pmod(F.col(time), F.lit(size)) + F.lit(size)
    wm = F.col("wm")
    cls = (F.when(wm.isNull() | (wm < F.col("window_end")), ON_TIME)
           .when(wm < F.col("window_end") + F.lit(lateness), LATE)
           .otherwise(TOO_LATE))
    return readings.withColumn("window_end", end).withColumn("class", cls)


def too_late(readings: DataFrame, size: int = 15, delay: int = 2, lateness: int = 60,
             blocking: Blocking | None = None) -> DataFrame:
    """Readings too late even for the allowed lateness: ``(seq, id, ts, temperature, window_end)``."""
    c = classify(readings, size, delay, lateness, blocking=blocking)
    return c.where(F.col("class") == TOO_LATE).select("seq", "id", "ts", "temperature", "window_end")


def coldest_firings(classified: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """Firings of coldest-reading windows with allowed lateness.

    Input: the output of :func:`classify`. A window with on-time readings fires
    once (``fire_no`` 0) over them; then every late reading fires the window
    again (``fire_no`` 1, 2, ... in arrival order) over the on-time readings and
    the late readings up to it. Too-late readings never join.
    Output: ``(id, window_end, fire_no, seq, ts, temperature)`` of the coldest
    reading of each firing, earliest on ties.
    """
    on_time = (classified.where(F.col("class") == ON_TIME)
               .groupBy("id", "window_end").agg(F.min(coldest()).alias("_m")))
    late = classified.where(F.col("class") == LATE).select("seq", "id", "ts", "temperature", "window_end")
    blocking = blocking or row_blocks(late)
    late = running(late, ["id", "window_end"], ["seq"],
                   [("fire_no", "count", None), ("_late_min", "min", coldest())], blocking)
    refired = (late.join(on_time, on=["id", "window_end"], how="left")
               .select("id", "window_end", F.col("fire_no").cast("int").alias("fire_no"),
                       F.least("_m", "_late_min").alias("_m")))
    first = on_time.select("id", "window_end", F.lit(0).alias("fire_no"), "_m")
    return (first.unionByName(refired)
            .select("id", "window_end", "fire_no", F.col("_m.seq").alias("seq"),
                    F.col("_m.ts").alias("ts"), F.col("_m.temperature").alias("temperature")))
