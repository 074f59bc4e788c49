"""Ordered scans that stay parallel when one key holds a large share of the rows.

A running aggregate "per key in arrival order" is naturally a window
``partitionBy(key).orderBy(seq)``. That puts every row of a key into one task,
so a hot key (or a scan over the whole input with no key at all) serialises the
job. Here the order column is cut into ranges ("blocks") of a bounded number of
rows. Each block is scanned on its own with a window partitioned by
``(key, block)``; a small per-block summary is scanned per key to give every
block the carry-in from the blocks before it.

Blocks are cut where the rows are: order values may be dense numbers or have wide gaps, so the cuts come from the
column's quantiles, one cheap aggregate. The carry of a block is a row of its own that comes first in it, so the
rows need no join and are sorted once.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = "_blk"
OWN = "_own"  # false for the row that holds the carry of its block
ROWS_PER_BLOCK_CONF = "tidewater.scan.rowsPerBlock"
SECONDS_PER_BLOCK_CONF = "tidewater.scan.secondsPerBlock"
ROWS_PER_BLOCK = 4_000_000
SECONDS_PER_BLOCK = 3_600


@dataclass(frozen=True)
class Blocking:
    """Ranges of ``width`` values of an integer order column."""

    column: str
    width: int

    def block(self) -> Column:
        return F.expr(f"(`{self.column}` - pmod(`{self.column}`, {self.width}L)) div ({self.width}L)")


@dataclass(frozen=True)
class Ranges:
    """Ranges of an order column; all but the first begin at one of the ascending ``starts``."""

    column: str
    starts: tuple[int, ...]

    def block(self) -> Column:
        def search(low: int, high: int) -> Column:
            if low == high:
                return F.lit(low)
            middle = (low + high + 1) // 2
            return F.when(F.col(self.column) < self.starts[middle - 1], search(low, middle - 1)).otherwise(search(middle, high))

        return F.when(F.col(self.column).isNotNull(), search(0, len(self.starts)))


def row_blocks(df: DataFrame, column: str = "seq") -> Ranges:
    """Blocks of about equally many rows, at most ``ROWS_PER_BLOCK`` or a thousandth of ``df``.

    Rows with the same value of ``column`` stay together.
    """
    shares = [k / 1000 for k in range(1, 1000)]
    rows, found = df.agg(F.count(column), F.percentile_approx(column, shares, 10_000)).first()
    blocks = -(-rows // int(df.sparkSession.conf.get(ROWS_PER_BLOCK_CONF, str(ROWS_PER_BLOCK))))
    return Ranges(column, tuple(sorted({found[min(k * 1000 // blocks, 999) - 1] for k in range(1, blocks) if k * 1000 >= blocks})))


def time_blocks(df: DataFrame, column: str = "ts") -> Blocking:
    """Blocks of a time in seconds."""
    return Blocking(column, int(df.sparkSession.conf.get(SECONDS_PER_BLOCK_CONF, str(SECONDS_PER_BLOCK))))


def led_by_carry(rows: DataFrame, keys: list[str], carry: DataFrame) -> DataFrame:
    """``rows`` with a row per block that holds its ``carry``; rows without a key or block are left out."""
    for column in [*keys, BLOCK]:
        rows = rows.where(F.col(column).isNotNull())
    return rows.withColumn(OWN, F.lit(True)).unionByName(carry.withColumn(OWN, F.lit(False)), allowMissingColumns=True)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], specs, blocking: Blocking | Ranges,
            inclusive: bool = True) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``.

    ``specs`` is a list of ``(name, kind, value)`` with kind one of ``count``
    (rows), ``sum`` (sum of ``value``, added in order within a block),
    ``max``, ``min`` and ``first`` (value of the first row). With
    ``inclusive=False`` the current row is left out of its own aggregate
    (``count`` gives 0 and the others null for the first row). A spec may carry
    a fourth element to set ``inclusive`` for that aggregate alone.
    """
    keys, order = list(keys), list(order)
    incl = {s[0]: (s[3] if len(s) > 3 else inclusive) for s in specs}
    specs = [tuple(s[:3]) for s in specs]
    d = df.withColumn(BLOCK, blocking.block())
    vals = {name: (F.lit(1) if value is None else (F.col(value) if isinstance(value, str) else value))
            for name, kind, value in specs}
    summary_aggs = []
    for name, kind, _ in specs:
        v = vals[name]
        if kind == "count":
            summary_aggs.append(F.count(F.lit(1)).alias(name))
        elif kind == "sum":
            summary_aggs.append(F.sum(v).alias(name))
        elif kind == "max":
            summary_aggs.append(F.max(v).alias(name))
        elif kind == "min":
            summary_aggs.append(F.min(v).alias(name))
        elif kind == "first":
            summary_aggs.append(F.min_by(v, F.struct(*[F.col(c) for c in order])).alias(name))
        else:
            raise ValueError(f"unknown running aggregate {kind!r}")
    summary = d.groupBy(*keys, BLOCK).agg(*summary_aggs)
    prev = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, kind, _ in specs:
        c = F.col(name)
        if kind in ("count", "sum"):
            carry = F.sum(c).over(prev)
        elif kind == "max":
            carry = F.max(c).over(prev)
        elif kind == "min":
            carry = F.min(c).over(prev)
        else:
            carry = F.first(c).over(prev)
        carry_cols.append(carry.alias(f"_carry_{name}"))
    carry = summary.select(*keys, BLOCK, *carry_cols)
    out = led_by_carry(d, keys, carry)
    block = Window.partitionBy(*keys, BLOCK).orderBy(OWN, *order)
    for name, kind, _ in specs:
        v = F.when(F.col(OWN), vals[name])
        win = block.rowsBetween(Window.unboundedPreceding, 0 if incl[name] else -1)
        carry = F.first(f"_carry_{name}").over(block.rowsBetween(Window.unboundedPreceding, 0))
        if kind == "count":
            res = F.coalesce(carry, F.lit(0)) + F.count(F.when(F.col(OWN), 1)).over(win)
        elif kind == "sum":
            within = F.sum(v).over(win)
            res = F.when(carry.isNull(), within).otherwise(carry + F.coalesce(within, F.lit(0)))
        elif kind == "max":
            res = F.greatest(carry, F.max(v).over(win))
        elif kind == "min":
            res = F.least(carry, F.min(v).over(win))
        else:
            res = F.coalesce(carry, F.nth_value(v, 2).over(win))  # the carry comes before the first row
        out = out.withColumn(name, res)
    return out.where(OWN).drop(BLOCK, OWN, *(f"_carry_{name}" for name, _, _ in specs))


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], value, n: int,
                    blocking: Blocking | Ranges, name: str = "history", number: str | None = None) -> DataFrame:
    """Add ``name``: the ``value`` of up to ``n`` rows directly before each row, oldest first.

    The first row of a key gets an empty array. The tail of each block (its last
    ``n`` rows, found with a rank filter that Spark limits before the shuffle)
    feeds the next blocks; since every block has a row, the ``n`` blocks before
    a block hold all the rows it can need. ``number`` names a column for the row's place
    in its key, 1 for the first, which comes from the same pass.
    """
    keys, order = list(keys), list(order)
    v = F.col(value) if isinstance(value, str) else value
    d = df.withColumn(BLOCK, blocking.block()).withColumn("_v", v)
    order_cols = [F.col(c) for c in order]
    if n == 1:
        # The last row of each block is a plain aggregate, combined map-side. With a
        # single order column the buffer is fixed-width, so Spark hashes instead of sorting.
        by = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
        last = d.groupBy(*keys, BLOCK).agg(F.max_by("_v", by).alias("_lv"), F.max(by).alias("_lo"))
        w = Window.partitionBy(*keys).orderBy(BLOCK)
        carry = last.select(*keys, BLOCK, F.when(F.lag("_lo").over(w).isNull(), F.array().cast(
            T.ArrayType(d.schema["_v"].dataType))).otherwise(F.array(F.lag("_lv").over(w))).alias("_carry"))
    else:
        desc = Window.partitionBy(*keys, BLOCK).orderBy(*[c.desc() for c in order_cols])
        tails = (d.select(*keys, BLOCK, *order, "_v")
                 .withColumn("_r", F.row_number().over(desc))
                 .where(F.col("_r") <= n)
                 .groupBy(*keys, BLOCK)
                 .agg(F.sort_array(F.collect_list(F.struct(*order_cols, F.col("_v").alias("_v"))))
                      .alias("_tail")))
        prev = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(-n, -1)
        carry = tails.select(*keys, BLOCK,
                             F.flatten(F.collect_list(F.transform("_tail", lambda s: s["_v"])).over(prev))
                             .alias("_carry"))
    if number:
        rows = d.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
        before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        carry = carry.join(rows.select(*keys, BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n")),
                           [*keys, BLOCK])
    joined = led_by_carry(d, keys, carry)
    block = Window.partitionBy(*keys, BLOCK).orderBy(OWN, *order_cols)
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    if number:
        joined = joined.withColumn(number, F.first("_n").over(so_far) + F.row_number().over(block) - 1)
    # A window frame over no rows collects an empty array, never null; the carry's own row has no value to collect.
    both = F.concat(F.first("_carry").over(so_far), F.collect_list("_v").over(block.rowsBetween(-n, -1)))
    return joined.withColumn("_both", both).where(OWN).withColumn(
        name, F.slice("_both", F.greatest(F.size("_both") - n + 1, F.lit(1)), n)
    ).drop(BLOCK, OWN, "_v", "_n", "_carry", "_both")
