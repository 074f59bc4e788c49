"""Ordered per-key results on a stream: the batch operators plus a small carry per key.

Every micro-batch runs the same blocked scan as the batch job, so a hot key is spread over
tasks, and what a key needs from earlier batches (its last readings, a count, a best
reading) comes from a carry table with a few rows per key. A batch reads the carry
that the batch before it wrote and overwrites its own outputs, so replays and restarts
change nothing. The source must deliver rows in ``seq`` order across batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import aggregates, alerts
from tidewater.operators.scan import previous_values, row_blocks, running
from tidewater.operators.stateful import processing_time_notices
from tidewater.operators.windows import mean_of
from tidewater.session import saved, shuffles_for
from tidewater.streaming.event_time import BatchState
from tidewater.streaming.sinks import write_batch

# A step turns (new rows, carry, largest seq of earlier batches or None) into (output, new carry).
Step = Callable[[DataFrame, DataFrame, int | None], tuple[DataFrame, DataFrame]]


def carried_batch(step: Step, carry_schema: str, out: str, state: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that runs ``step`` and keeps its carry under ``state``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = BatchState.before(spark, state, batch_id)
        last = before.max_ts()
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest, rows = batch.agg(F.max("seq"), F.count(F.lit(1))).first()
            with shuffles_for(spark, rows):
                output, carry = step(batch, before.table("carry", carry_schema), last)
                write_batch(output, batch_id, out)
                BatchState.write(spark, state, batch_id, {"carry": carry}, last if newest is None else newest)
        finally:
            batch.unpersist()

    return run


LAST_READING = "seq bigint, id string, temperature double"


def jump_step(threshold: float = 10.0) -> Step:
    """Jumps between consecutive readings; the carry is each key's last reading."""
    def step(rows: DataFrame, carry: DataFrame, last: int | None) -> tuple[DataFrame, DataFrame]:
        both = carry.unionByName(rows.select("seq", "id", "temperature"))
        newest = both.groupBy("id").agg(F.max("seq").alias("seq"), F.max_by("temperature", "seq").alias("temperature"))
        # A carried reading comes first for its key, so it never alerts again.
        return alerts.jump_alerts(both, threshold), newest

    return step


BEST_READING = "seq bigint, id string, ts bigint, temperature double"


def running_max_step(rows: DataFrame, carry: DataFrame, last: int | None) -> tuple[DataFrame, DataFrame]:
    """The hottest reading so far for every reading; the carry is each key's hottest one."""
    both = carry.unionByName(rows.select("seq", "id", "ts", "temperature"))
    best = both.groupBy("id").agg(F.max(F.struct("temperature", (-F.col("seq")).alias("early"), "seq", "ts")).alias("b"))
    found = aggregates.running_max_reading(both)
    return (found if last is None else found.where(F.col("seq") > last),
            best.select("b.seq", "id", "b.ts", "b.temperature"))


def top_step(k: int = 2) -> Step:
    """Change log of each key's ``k`` hottest readings; the carry is those readings."""
    def step(rows: DataFrame, carry: DataFrame, last: int | None) -> tuple[DataFrame, DataFrame]:
        both = carry.unionByName(rows.select("seq", "id", "temperature"))
        changes = aggregates.top_k_changes(both, k)
        return (changes if last is None else changes.where(F.col("seq") > last),
                aggregates.top_k_per_key(both, k).select("seq", "id", "temperature"))

    return step


TOTALS = "id string, n bigint, total double"


def changelog_step(rows: DataFrame, carry: DataFrame, last: int | None) -> tuple[DataFrame, DataFrame]:
    """Change log of each key's count and mean; the carry is its count and sum."""
    sums = running(rows.select("seq", "id", "temperature"), ["id"], ["seq"], aggregates.CHANGELOG_SUMS,
                   row_blocks(rows)).join(carry, "id", "left")
    total = F.coalesce("total", F.lit(0.0))
    so_far = sums.select("seq", "id", (F.col("cnt") + F.coalesce("n", F.lit(0))).alias("cnt"),
                         (total + F.col("_sum")).alias("_sum"),
                         (total + F.coalesce("_prev_sum", F.lit(0.0))).alias("_prev_sum"))
    newest = so_far.groupBy("id").agg(F.max("cnt").alias("n"), F.max_by("_sum", "seq").alias("total"))
    # Keys without new readings keep their totals.
    kept = carry.join(newest.select("id"), "id", "left_anti").unionByName(newest)
    return aggregates.changes(so_far), kept


WORD_COUNTS = "word string, n bigint"


def word_trace_step(lines: DataFrame, carry: DataFrame, last: int | None) -> tuple[DataFrame, DataFrame]:
    """Every word occurrence with its number; the carry is the count per word."""
    counted = aggregates.running_word_count(lines).join(carry, "word", "left")
    counts = aggregates.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return (counted.select("seq", "pos", "word", (F.col("count") + F.coalesce("n", F.lit(0))).alias("count")),
            carry.unionByName(counts).groupBy("word").agg(F.sum("n").alias("n")))


NUMBERED_READINGS = "seq bigint, id string, temperature double, k bigint"


def count_window_step(size: int = 10, slide: int = 2) -> Step:
    """The mean of the last ``size`` readings on every ``slide``-th one.

    The carry is each key's last ``size - 1`` readings with their numbers.
    """
    def step(rows: DataFrame, carry: DataFrame, last: int | None) -> tuple[DataFrame, DataFrame]:
        both = carry.drop("k").unionByName(rows.select("seq", "id", "temperature"))
        before = carry.groupBy("id").agg((F.min("k") - 1).alias("_gone"))
        numbered = (previous_values(both, ["id"], ["seq"], "temperature", size - 1, row_blocks(both), "_h", number="_i")
                    .join(before, "id", "left")
                    .withColumn("k", F.col("_i") + F.coalesce("_gone", F.lit(0))))
        due = numbered.where(F.pmod("k", F.lit(slide)) == 0)
        frame = F.concat("_h", F.array("temperature"))
        if last is not None:
            due = due.where(F.col("seq") > last)
        # The carry needs a few rows and one count per key, not every reading's number.
        back = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("seq")))
        counts = both.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).join(before, "id", "left")
        kept = both.withColumn("_r", back).where(F.col("_r") < size).join(counts, "id").select(
            "seq", "id", "temperature", (F.col("_n") + F.coalesce("_gone", F.lit(0)) - F.col("_r") + 1).alias("k"))
        return due.select("seq", "id", mean_of(frame).alias("avg_temp")), kept

    return step


LAST_AND_TIMER = "seq bigint, id string, temperature double, timer bigint"


def rising_step(interval_ms: int = 10_000) -> Step:
    """Alerts for rises without a flat or falling reading in time; the carry is each key's last reading and set timer.

    A timer fires as soon as the arrival clock has passed it, whichever sensor moved the clock.
    """
    def step(rows: DataFrame, carry: DataFrame, last: int | None) -> tuple[DataFrame, DataFrame]:
        # A set timer comes back as the rise that set it, from below any temperature to the last one.
        rose = F.coalesce(F.col("timer") - interval_ms, F.lit(0)).alias("clock_ms")
        below = carry.where("timer IS NOT NULL").select((F.col("seq") - 1).alias("seq"), "id",
                                                        F.lit(float("-inf")).alias("temperature"), rose)
        both = (rows.select("seq", "id", "temperature", F.unix_millis("pt").alias("clock_ms"))
                .unionByName(carry.select("seq", "id", "temperature", rose)).unionByName(below))
        timers = saved(alerts.rising_timers(both, "clock_ms", interval_ms), "rising-timers")
        now = rows.agg(F.unix_millis(F.max("pt"))).first()[0]
        waits = F.col("open") & (F.lit(True) if now is None else F.col("fire_at") > now)
        newest = both.groupBy("id").agg(F.max("seq").alias("seq"), F.max_by("temperature", "seq").alias("temperature"))
        pending = timers.where(waits).select("id", F.col("fire_at").alias("timer"))
        return (_rising_rows(timers.where(~waits), "fire_at", interval_ms),
                newest.join(pending, "id", "left").select("seq", "id", "temperature", "timer"))

    return step


def _rising_rows(timers: DataFrame, due: str, interval_ms: int) -> DataFrame:
    return timers.select("id", F.col(due).alias("fire_ms"), F.lit(interval_ms).cast("bigint").alias("interval_ms"))


def fire_rising(spark: SparkSession, out: str, checkpoint: str, interval_ms: int = 10_000) -> None:
    """At input end, fire the timers that :func:`rising_step` has left."""
    newest = BatchState.newest(spark, f"{checkpoint}-carry")
    if newest.batch_id is not None:
        left = newest.table("carry", LAST_AND_TIMER).where("timer IS NOT NULL")
        write_batch(_rising_rows(left, "timer", interval_ms), newest.batch_id + 1, out)


PENDING_TIMERS = "id string, fire_ms bigint"


def processing_notice_step(delay_ms: int = 5000) -> Step:
    """Records at once, and a notice per key when the recorded clock passes its timer.

    The carry holds the timers that are still set; :func:`fire_pending` fires them at input end.
    """
    def step(rows: DataFrame, carry: DataFrame, last: int | None) -> tuple[DataFrame, DataFrame]:
        noted = processing_time_notices(rows, delay_ms)
        timers = carry.unionByName(noted.where("kind = 'timer'").select("id", "fire_ms")).distinct()
        now = rows.agg(F.unix_millis(F.max("pt"))).first()[0]
        due = F.lit(False) if now is None else F.col("fire_ms") <= now
        return (noted.where("kind = 'record'").unionByName(_timer_rows(timers.where(due))), timers.where(~due))

    return step


def _timer_rows(timers: DataFrame) -> DataFrame:
    return timers.select(F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias("seq"), "id",
                         F.lit(None).cast("int").alias("id_length"), "fire_ms")


def fire_pending(spark: SparkSession, out: str, checkpoint: str) -> None:
    """At input end, fire the timers that :func:`processing_notice_step` has left."""
    newest = BatchState.newest(spark, f"{checkpoint}-carry")
    if newest.batch_id is not None:
        write_batch(_timer_rows(newest.table("carry", PENDING_TIMERS)), newest.batch_id + 1, out)
