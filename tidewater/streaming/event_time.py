"""Event-time stream jobs with a per-reading watermark, run in ``foreachBatch``.

Spark's built-in watermark is set once per micro-batch from the previous
batch, so whether a reading counts as late would depend on where the batches
are cut. These jobs classify every reading against the watermark it would see
in arrival order: the largest event time of all earlier readings minus the
delay. Each batch computes that with an ordered scan plus the carry from
earlier batches, updates its window state, and writes:

* its output rows to ``<out>/batch_id=<n>`` (overwritten on replay), and
* its new state to ``<state>/batch_id=<n>``.

A batch reads the newest state written by an earlier batch, so a replayed
batch recomputes the same result. ``flush`` closes what is still open once
the input has ended.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.lateness import LATE, ON_TIME, TOO_LATE
from tidewater.operators.scan import previous_values, row_blocks, running
from tidewater.operators.windows import coldest
from tidewater.session import delete_folder, list_folder, path_exists, shuffles_for
from tidewater.streaming.sinks import write_batch

PROGRESS = "progress"
_WRITTEN: dict[str, list[str]] = {}  # state folders that this process made, oldest first


# ------------------------------------------------------------ versioned state

def state_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a completely written state under ``path``."""
    return sorted(int(name.split("=", 1)[1]) for name in list_folder(spark, path)
                  if name.startswith("batch_id=") and path_exists(spark, f"{path}/{name}/{PROGRESS}/_SUCCESS"))


class BatchState:
    """State tables of one batch: ``<path>/batch_id=<n>/<table>``."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int | None):
        self.spark, self.path, self.batch_id = spark, path, batch_id

    @classmethod
    def before(cls, spark: SparkSession, path: str, batch_id: int) -> "BatchState":
        # Batches run one after another, so the state of batch_id - 1 is normally
        # there; the folder is listed only when it is not (the first batch).
        if batch_id > 0 and path_exists(spark, f"{path}/batch_id={batch_id - 1}/{PROGRESS}/_SUCCESS"):
            return cls(spark, path, batch_id - 1)
        older = [v for v in state_versions(spark, path) if v < batch_id]
        return cls(spark, path, older[-1] if older else None)

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> "BatchState":
        versions = state_versions(spark, path)
        return cls(spark, path, versions[-1] if versions else None)

    def table(self, name: str, schema: str) -> DataFrame:
        if self.batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/batch_id={self.batch_id}/{name}")

    def max_ts(self):
        if self.batch_id is None:
            return None
        return self.table(PROGRESS, "max_ts bigint").first()["max_ts"]

    @staticmethod
    def write(spark: SparkSession, path: str, batch_id: int, tables: dict[str, DataFrame], max_ts) -> None:
        base = f"{path}/batch_id={batch_id}"
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        # Written last: its _SUCCESS marks the state as complete.
        spark.createDataFrame([(max_ts,)], "max_ts bigint").coalesce(1) \
            .write.mode("overwrite").parquet(f"{base}/{PROGRESS}")
        # A replay needs the state of the batch before. Older ones that this process wrote can go.
        written = _WRITTEN.setdefault(path, [])
        if base not in written:
            written.append(base)
        while len(written) > 2:
            delete_folder(spark, written.pop(0))


def latest(batch: DataFrame, carry_max):
    """The largest ``ts`` of this batch and all earlier ones, or None."""
    return max((v for v in (batch.agg(F.max("ts")).first()[0], carry_max) if v is not None), default=None)


def with_arrival_watermark(batch: DataFrame, carry_max, delay: int) -> DataFrame:
    """Add ``wm``: largest ``ts`` of all earlier readings (this batch and before) minus ``delay``."""
    r = running(batch, [], ["seq"], [("_pm", "max", "ts")], row_blocks(batch), inclusive=False)
    prev = F.greatest(F.col("_pm"), F.lit(carry_max).cast("bigint")) if carry_max is not None else F.col("_pm")
    return r.withColumn("wm", prev - F.lit(delay)).drop("_pm")


def _window_end(size: int):
    return F.col("ts") - F.pmod(F.col("ts"), F.lit(size)) + F.lit(size)


def _run_batch(batch: DataFrame, fn):
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with shuffles_for(batch.sparkSession, batch.count()):
            fn(batch)
    finally:
        batch.unpersist()


def _session(batch: DataFrame) -> SparkSession:
    """The stream's own session: it carries the settings the query started with."""
    return batch.sparkSession


# ------------------------------------------------------------ tumbling count and mean

OPEN_WINDOWS = "id string, window_end bigint, cnt bigint, total double"


def tumble_count_avg_batch(spark: SparkSession, out: str, state: str, size: int = 10, delay: int = 2):
    """``foreachBatch`` function: count and mean per key and window, each window emitted once.

    Readings with ``wm >= window end`` are dropped; a window is emitted when the
    watermark after a batch reaches its end.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = _session(batch)
        before = BatchState.before(spark, state, batch_id)
        carry = before.max_ts()
        rows = with_arrival_watermark(batch, carry, delay).withColumn("window_end", _window_end(size))
        kept = rows.where(F.col("wm").isNull() | (F.col("wm") < F.col("window_end")))
        fresh = kept.groupBy("id", "window_end").agg(F.count(F.lit(1)).alias("cnt"),
                                                      F.sum("temperature").alias("total"))
        windows = (before.table("windows", OPEN_WINDOWS).unionByName(fresh)
                   .groupBy("id", "window_end").agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total")))
        new_max = latest(batch, carry)
        wm_after = None if new_max is None else new_max - delay
        closed = F.lit(False) if wm_after is None else F.col("window_end") <= F.lit(wm_after)
        windows = windows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(windows.where(closed).select("id", "window_end", "cnt",
                                                     (F.col("total") / F.col("cnt")).alias("avg_temp")),
                        batch_id, out)
            BatchState.write(spark, state, batch_id, {"windows": windows.where(~closed)}, new_max)
        finally:
            windows.unpersist()

    def run(batch: DataFrame, batch_id: int) -> None:
        _run_batch(batch, lambda b: process(b, batch_id))

    return run


def tumble_count_avg_flush(spark: SparkSession, out: str, state: str) -> None:
    """At input end, emit every window that is still open."""
    newest = BatchState.newest(spark, state)
    if newest.batch_id is None:
        return
    open_ = newest.table("windows", OPEN_WINDOWS)
    write_batch(open_.select("id", "window_end", "cnt", (F.col("total") / F.col("cnt")).alias("avg_temp")),
                newest.batch_id + 1, out)
    BatchState.write(spark, state, newest.batch_id + 1, {"windows": open_.limit(0)}, newest.max_ts())


# ------------------------------------------------------------ rows frame in event-time order

PENDING = "seq bigint, id string, ts bigint, temperature double"
TAIL = "seq bigint, id string, ts bigint, temperature double"


def _frames(spark: SparkSession, tail: DataFrame, ready: DataFrame, preceding: int) -> tuple[DataFrame, DataFrame]:
    """Count and mean over each ready reading and the ``preceding`` readings before it."""
    both = tail.withColumn("_ready", F.lit(False)).unionByName(ready.withColumn("_ready", F.lit(True)))
    h = previous_values(both, ["id"], ["ts", "seq"], "temperature", preceding, row_blocks(both, "ts"), "_h")
    frame = F.concat(F.col("_h"), F.array(F.col("temperature")))
    emitted = h.where("_ready").select(
        "seq", "id", "ts", F.size(frame).cast("bigint").alias("cnt"),
        (F.aggregate(frame, F.lit(0.0), lambda a, x: a + x) / F.size(frame)).alias("avg_temp"))
    from pyspark.sql import Window
    last = Window.partitionBy("id").orderBy(F.col("ts").desc(), F.col("seq").desc())
    new_tail = (both.withColumn("_r", F.row_number().over(last)).where(F.col("_r") <= preceding)
                .select("seq", "id", "ts", "temperature"))
    return emitted, new_tail


def over_rows_batch(spark: SparkSession, out: str, state: str, preceding: int = 2, delay: int = 2):
    """``foreachBatch`` function: count and mean over rows in event-time order, dropping late readings.

    A reading is dropped when ``ts < wm``. Kept readings wait in state until the
    watermark reaches their time, since a later reading may still sort before
    them; the last ``preceding`` emitted readings per key stay as the tail.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = _session(batch)
        before = BatchState.before(spark, state, batch_id)
        carry = before.max_ts()
        rows = with_arrival_watermark(batch, carry, delay)
        kept = rows.where(F.col("wm").isNull() | (F.col("ts") >= F.col("wm"))).select("seq", "id", "ts", "temperature")
        pending = before.table("pending", PENDING).unionByName(kept)
        new_max = latest(batch, carry)
        wm_after = None if new_max is None else new_max - delay
        ready_cond = F.lit(False) if wm_after is None else F.col("ts") <= F.lit(wm_after)
        pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            emitted, new_tail = _frames(spark, before.table("tail", TAIL), pending.where(ready_cond), preceding)
            write_batch(emitted, batch_id, out)
            BatchState.write(spark, state, batch_id,
                             {"pending": pending.where(~ready_cond), "tail": new_tail}, new_max)
        finally:
            pending.unpersist()

    def run(batch: DataFrame, batch_id: int) -> None:
        _run_batch(batch, lambda b: process(b, batch_id))

    return run


def over_rows_flush(spark: SparkSession, out: str, state: str, preceding: int = 2) -> None:
    """At input end, emit the readings still waiting for the watermark."""
    newest = BatchState.newest(spark, state)
    if newest.batch_id is None:
        return
    emitted, new_tail = _frames(spark, newest.table("tail", TAIL), newest.table("pending", PENDING), preceding)
    bid = newest.batch_id + 1
    write_batch(emitted, bid, out)
    BatchState.write(spark, state, bid, {"pending": newest.table("pending", PENDING).limit(0),
                                         "tail": new_tail}, newest.max_ts())


# ------------------------------------------------------------ coldest reading with allowed lateness

_READING = "struct<temperature:double,seq:bigint,ts:bigint>"
WINDOW_STATE = f"id string, window_end bigint, on_m {_READING}, m {_READING}, n_late bigint, fired boolean"
FIRING_COLUMNS = ["output", "id", "window_end", "fire_no", "seq", "ts", "temperature"]


def _firing(df: DataFrame, output: str, m: str, fire_no) -> DataFrame:
    return df.select(F.lit(output).alias("output"), "id", "window_end", fire_no.cast("int").alias("fire_no"),
                     F.col(f"{m}.seq").alias("seq"), F.col(f"{m}.ts").alias("ts"),
                     F.col(f"{m}.temperature").alias("temperature"))


def coldest_lateness_batch(spark: SparkSession, out: str, state: str, size: int = 15, delay: int = 2,
                           lateness: int = 60):
    """``foreachBatch`` function: coldest reading per key and window with allowed lateness.

    A window with on-time readings fires (``fire_no`` 0) once the watermark
    reaches its end; each late reading fires it again over everything joined so
    far. Firings go to ``<out>/windows`` and too-late readings to ``<out>/late``. Window state is dropped
    once the watermark passes the end plus the lateness.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = _session(batch)
        before = BatchState.before(spark, state, batch_id)
        carry = before.max_ts()
        rows = with_arrival_watermark(batch, carry, delay).withColumn("window_end", _window_end(size))
        wm, end = F.col("wm"), F.col("window_end")
        rows = rows.withColumn("class", F.when(wm.isNull() | (wm < end), ON_TIME)
                               .when(wm < end + F.lit(lateness), LATE).otherwise(TOO_LATE))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new_max = latest(batch, carry)
            wm_after = None if new_max is None else new_max - delay
            on_time = (rows.where(F.col("class") == ON_TIME).groupBy("id", "window_end")
                       .agg(F.min(coldest()).alias("batch_on_m")))
            late_rows = rows.where(F.col("class") == LATE).select("seq", "id", "ts", "temperature", "window_end")
            late_run = running(late_rows, ["id", "window_end"], ["seq"],
                               [("k", "count", None), ("late_m", "min", coldest())], row_blocks(late_rows))
            late_tot = late_rows.groupBy("id", "window_end").agg(F.count(F.lit(1)).alias("n_new"),
                                                                  F.min(coldest()).alias("late_min"))
            prev = before.table("windows", WINDOW_STATE)
            merged = (prev.join(on_time, ["id", "window_end"], "full_outer")
                      .join(late_tot, ["id", "window_end"], "full_outer"))
            due = F.lit(False) if wm_after is None else F.col("window_end") <= F.lit(wm_after)
            merged = (merged.withColumn("on_total", F.least(F.col("on_m"), F.col("batch_on_m")))
                      .withColumn("base_m", F.least(F.col("m"), F.col("batch_on_m")))
                      .withColumn("fire0", ~F.coalesce(F.col("fired"), F.lit(False))
                                  & F.col("on_total").isNotNull() & due))
            merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
            first = _firing(merged.where("fire0"), "window", "on_total", F.lit(0))
            refired = (late_run.join(merged.select("id", "window_end", "base_m", "n_late"), ["id", "window_end"], "left")
                       .withColumn("m_k", F.least(F.col("base_m"), F.col("late_m")))
                       .withColumn("no", F.coalesce(F.col("n_late"), F.lit(0)) + F.col("k")))
            refired = _firing(refired, "window", "m_k", F.col("no"))
            too_late = rows.where(F.col("class") == TOO_LATE).select(
                F.lit("late").alias("output"), "id", "window_end", F.lit(None).cast("int").alias("fire_no"),
                "seq", "ts", "temperature")
            write_batch(first.unionByName(refired), batch_id, f"{out}/windows")
            write_batch(too_late, batch_id, f"{out}/late")
            keep = F.lit(True) if wm_after is None else F.col("window_end") + F.lit(lateness) > F.lit(wm_after)
            new_state = merged.where(keep).select(
                "id", "window_end", F.col("on_total").alias("on_m"), F.least("base_m", "late_min").alias("m"),
                (F.coalesce(F.col("n_late"), F.lit(0)) + F.coalesce(F.col("n_new"), F.lit(0))).alias("n_late"),
                (F.coalesce(F.col("fired"), F.lit(False)) | F.col("fire0")).alias("fired"))
            BatchState.write(spark, state, batch_id, {"windows": new_state}, new_max)
            merged.unpersist()
        finally:
            rows.unpersist()

    def run(batch: DataFrame, batch_id: int) -> None:
        _run_batch(batch, lambda b: process(b, batch_id))

    return run


def coldest_lateness_flush(spark: SparkSession, out: str, state: str) -> None:
    """At input end, fire every window with on-time readings that has not fired yet."""
    newest = BatchState.newest(spark, state)
    if newest.batch_id is None:
        return
    windows = newest.table("windows", WINDOW_STATE)
    pending = windows.where(~F.col("fired") & F.col("on_m").isNotNull())
    bid = newest.batch_id + 1
    write_batch(_firing(pending, "window", "on_m", F.lit(0)), bid, f"{out}/windows")
    BatchState.write(spark, state, bid, {"windows": windows.withColumn("fired", F.lit(True))}, newest.max_ts())
