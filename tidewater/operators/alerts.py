"""Per-key alerts: temperature jumps and rises not followed by a fall in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import BLOCK, OWN, Blocking, led_by_carry, previous_values, row_blocks, running
from tidewater.session import saved


def jump_alerts(readings: DataFrame, threshold: float = 10.0, blocking: Blocking | None = None,
                order=("seq",)) -> DataFrame:
    """``(id, seq, prev_temp, temp)`` when consecutive readings of a key differ by ``threshold`` or more.

    The first reading of a key never alerts; the previous value always advances.
    ``order`` lists the columns that give the arrival order (``seq`` first).
    """
    order = list(order)
    blocking = blocking or row_blocks(readings)
    h = previous_values(readings.select(*dict.fromkeys(["id", "temperature", *order])), ["id"], order,
                        "temperature", 1, blocking, "_h")
    prev = F.get(F.col("_h"), 0)
    jump = F.abs(F.col("temperature") - prev)
    # NaN compares as larger than every number here, but it is no jump.
    return (h.where((F.size("_h") == 1) & (jump >= F.lit(threshold)) & ~F.isnan(jump))
            .select("id", "seq", prev.alias("prev_temp"), F.col("temperature").alias("temp")))


def rising_alerts(readings: DataFrame, clock: str, interval: int, blocking: Blocking | None = None,
                  order=("seq",)) -> DataFrame:
    """``(id, fire_at)`` for rises not followed by a flat or falling reading within ``interval``.

    Per key in arrival order: a timer due at or before a reading's clock fires first; a strict rise with
    no timer sets one at ``clock + interval`` (further rises do not move it); a
    flat or falling reading cancels a set timer; the first reading counts as
    flat; timers still set at the end of input fire. The clock is an integer column that may step
    back by less than ``interval``. ``order`` lists the columns that give the arrival order.
    """
    return rising_timers(readings, clock, interval, blocking, order).select("id", "fire_at")


def rising_timers(readings: DataFrame, clock: str, interval: int, blocking: Blocking | None = None,
                  order=("seq",)) -> DataFrame:
    """The timers of :func:`rising_alerts` with ``open``, true for those that no reading has fired or cancelled yet.

    One ordered pass decides most timers (:func:`_decided_timers`). What it leaves is followed here: rises that
    come after the second timer of a dense run, and those around the edges of blocks.

    Consecutive rises of a key form a run. Its first rise sets a timer, and so does every rise that
    finds the last timer due. Each rise therefore points to the first one at least ``interval`` later, and
    the timers lie on the path of pointers that starts at the first rise. Paths are followed by jumping: every
    round goes on by one, two and three pointers and then makes them four times as long, so n rounds complete
    paths of 4^n timers. Joins are keyed by reading; a run of any length is never held in one place.
    """
    order = list(order)
    blocking = blocking or row_blocks(readings)
    base = readings.select(*dict.fromkeys(["id", "temperature", *order]), F.col(clock).alias("_c"))
    passed = saved(_decided_timers(base, order, interval, blocking), "rises")
    fired = passed.where(F.col("_kind") == FIRED).select("id", F.col("_c").alias("fire_at"), F.lit(False).alias("open"))
    # Runs are numbered by the readings that have ended one before.
    ended = F.when(F.col("_kind") == END, 1).otherwise(0)
    left = running(passed.where(F.col("_kind") != FIRED), ["id"], [*order, "_kind"], [("_ended", "sum", ended)], blocking,
                   inclusive=False)
    at = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    marked = saved(left.select("id", F.coalesce("_ended", F.lit(0)).alias("_run"), at.alias("_at"), "_c", "_kind"),
                   "rise-runs")
    rises = marked.where(F.col("_kind") != END).drop("_kind")
    ends = marked.where(F.col("_kind") == END).select("id", "_run", F.col("_c").alias("_end"))

    def jump(start: DataFrame, pointers: DataFrame) -> DataFrame:
        following = pointers.select("id", F.col("_at").alias("_next"), F.col("_next").alias("_beyond"))
        return start.join(following, ["id", "_next"]).select("id", "_at", F.col("_beyond").alias("_next"))

    timers = rises.groupBy("id", "_run").agg(F.min("_at").alias("_at")).select("id", "_at")
    pointers, longest = _next_rises(rises, interval)
    first_pointers, followed = pointers, 1
    while followed < longest:
        twice = jump(pointers, pointers)
        ahead = pointers.unionByName(twice).unionByName(jump(twice, pointers))
        timers = saved(timers.unionByName(timers.join(ahead, ["id", "_at"]).select("id", F.col("_next").alias("_at"))),
                       "timers")
        followed *= 4
        if followed < longest:
            pointers = saved(jump(twice, twice), "rise-pointers")

    due = F.col("_c") + interval
    known = (rises.join(timers, ["id", "_at"]).join(first_pointers, ["id", "_at"], "left")
             .select("id", "_run", due.alias("fire_at"), "_next"))
    # Only the last timer of a run is still to be decided, by the reading that ends the run.
    last = known.where("_next IS NULL").join(ends, ["id", "_run"], "left").where("_end IS NULL OR _end >= fire_at")
    return (known.where("_next IS NOT NULL").select("id", "fire_at", F.lit(False).alias("open"))
            .unionByName(last.select("id", "fire_at", F.col("_end").isNull().alias("open"))).unionByName(fired))


# Kinds of rows that the ordered pass gives, in the order in which rows of the same reading count.
FIRED, RISE, END, OPENING = range(4)


def _decided_timers(readings: DataFrame, order: list[str], interval: int, blocking) -> DataFrame:
    """One ordered pass over the blocks: the timers it sees fire, and the few readings that other timers depend on.

    A rise surely sets a timer if it follows a flat or falling reading, or if it comes at least ``interval`` after all
    readings before it, when any earlier timer is due. The next reading that finds this timer due fires it. If that is
    a rise soon after others, it sets a timer of its own; it and the rises up to the next sure one or the end of the
    run are left (``RISE``, ``END``). So are the first readings of a block, up to the first after which the timer is
    known, and the rise whose timer is set when a block ends (``OPENING``).
    """
    d = readings.withColumn(BLOCK, blocking.block())
    last = F.max_by("temperature", order[0] if len(order) == 1 else F.struct(*order)).alias("temperature")
    blocks = Window.partitionBy("id").orderBy(BLOCK)
    carry = (d.groupBy("id", BLOCK).agg(last, F.max("_c").alias("_c"))
             .select("id", BLOCK, F.lag("temperature").over(blocks).alias("temperature"),
                     F.max("_c").over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("_c")))
    arrival = Window.partitionBy("id", BLOCK).orderBy(OWN, *order)
    before = arrival.rowsBetween(Window.unboundedPreceding, -1)

    def true(condition) -> Column:
        return F.coalesce(condition, F.lit(False))

    rows = (led_by_carry(d, ["id"], carry)
            .withColumns({"_before": F.lag("temperature").over(arrival), "_latest": F.max("_c").over(before),
                          "_last": F.lead(OWN).over(arrival).isNull()})
            .withColumn("_rise", F.col(OWN) & true(F.col("temperature") > F.col("_before")))
            .withColumn("_flat", F.col(OWN) & ~F.col("_rise"))
            .withColumn("_anew", F.col("_rise") & true(F.col("_c") >= F.col("_latest") + interval))
            .withColumn("_sets", F.col("_anew") | (F.col("_rise") & true(F.lag("_flat").over(arrival)))))
    reading = F.struct("_c", *order)
    # After a flat or falling reading no timer is set: a reading without a clock stands for it.
    setter = F.when(F.col("_sets"), reading).when(F.col("_flat"), F.struct(
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ["_c", *order]]))
    rows = (rows.withColumn("_setter", F.last(setter, ignorenulls=True).over(before))
            .withColumn("_due", true(F.col("_c") >= F.col("_setter._c") + interval)))
    known = F.when(F.col("_sets") | F.col("_flat"), True).when(F.col("_rise") & F.col("_due"), False)
    rows = rows.withColumn("_known", true(F.last(known, ignorenulls=True).over(before)))

    def found(kind: int, clock, source: str = "") -> Column:
        return F.struct(F.lit(kind).alias("_kind"), clock.alias("_c"), *[F.col(source + c).alias(c) for c in order])

    fires = F.col("_known") & F.col("_due")
    follows = F.col("_rise") & ~F.col("_sets")
    results = F.array(
        F.when(fires, found(FIRED, F.col("_setter._c") + interval)),
        F.when(follows & (fires | ~F.col("_known")), found(RISE, F.col("_c")))
        .when(~F.col("_known") & (F.col("_flat") | F.col("_anew")), found(END, F.col("_c"))),
        F.when(F.col("_last") & F.col("_sets"), found(OPENING, F.col("_c")))
        .when(F.col("_last") & follows & F.col("_known") & ~F.col("_due"),
              found(OPENING, F.col("_setter._c"), "_setter.")))
    return (rows.where(OWN).select("id", F.explode(F.filter(results, lambda r: r.isNotNull())).alias("_found"))
            .select("id", "_found.*"))


def _next_rises(rises: DataFrame, interval: int) -> tuple[DataFrame, int]:
    """``(id, _at, _next)``: the first rise of the same run at least ``interval`` after each rise, where there is one.

    Also returns the largest number of timers that a run can have. Time is cut into cells of one interval. The rise
    that is looked for lies in the next cell, after the time asked for, or in any later cell, of which only the
    first rise counts; so no task needs more than one cell of one run.
    """
    cell = F.expr(f"(_c - pmod(_c, {interval}L)) div {interval}L")
    rises = rises.withColumn("_cell", cell)
    cells = rises.groupBy("id", "_run", "_cell").agg(F.min("_at").alias("_at"))
    longest = cells.groupBy("id", "_run").count().agg(F.max("count")).first()[0] or 0
    later = Window.partitionBy("id", "_run").orderBy(F.desc("_cell")).rangeBetween(Window.unboundedPreceding, -2)
    nothing = F.lit(None).cast(rises.schema["_at"].dataType)
    here = rises.select("id", "_run", "_cell", F.col("_c").alias("_time"), F.col("_at").alias("_found"),
                        nothing.alias("_asks"))
    beyond = (cells.select("id", "_run", (F.col("_cell") + 1).alias("_cell"), F.lit(None).cast("bigint").alias("_time"),
                           F.min("_at").over(later).alias("_found"), nothing.alias("_asks")).where("_found IS NOT NULL"))
    asks = rises.select("id", "_run", (F.col("_cell") + 1).alias("_cell"), (F.col("_c") + interval).alias("_time"),
                        nothing.alias("_found"), F.col("_at").alias("_asks"))
    # From the latest time back: what a rise meets before its own question is late enough.
    back = (Window.partitionBy("id", "_run", "_cell").orderBy(F.col("_time").desc_nulls_first(), F.col("_asks").isNotNull())
            .rowsBetween(Window.unboundedPreceding, 0))
    found = (here.unionByName(beyond).unionByName(asks).withColumn("_next", F.min("_found").over(back))
             .where("_asks IS NOT NULL AND _next IS NOT NULL"))
    return saved(found.select("id", F.col("_asks").alias("_at"), "_next"), "rise-pointers"), longest
