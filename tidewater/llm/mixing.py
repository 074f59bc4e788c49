"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's target
words over its words. Along a fixed order the expected copies are summed up, one
offset per source is added, and a document is emitted once for each integer
that its stretch of the sum crosses. The order runs by size, so both the copies and the words
taken stay close to their expectation.

No task holds a whole source: documents are ordered inside cells of (source, size
class, hash slot), and a cumulative count over the cells gives each cell's start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.store import saved

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1024


def word_count(text="text") -> Column:
    """Words of the text, split on ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per source (``origin``, ``source_size``). Sources take ``weights`` in
    turn, in code point order of ``origin``, and share ``share`` times all words. No target passes
    ``most`` times its source's size; what a source cannot take goes to the others by
    weight. The windows run over one row per source.
    """
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    place = F.row_number().over(W.orderBy("origin")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share))))
    # Sources fill up in order of cap per weight. With the first ones full, the rest
    # share what is left by weight. Levels fall again after the first that the next
    # source can take, so the largest such level is the answer.
    full_at = F.col("cap") / F.col("weight")
    by_level = W.orderBy(full_at, "origin")
    filled = F.coalesce(F.sum("cap").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(W.currentRow, W.unboundedFollowing))
    levels = (ranked.withColumn("level", (F.col("total") - filled) / open_weight)
              .withColumn("level", F.max(F.when(F.col("level") <= full_at, F.col("level"))).over(everything)))
    return levels.select("origin", "source_size",
                         F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def mixed_copies(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                 size: Column | None = None, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc`` (all its columns), ``size``, ``source_size``, ``target``
    (both of its source) and ``copies``, at most ``most`` rounded up. ``size`` defaults to the words of
    ``text``; empty and null texts have size 0. A null ``source`` is a source of its own. The
    choice depends on the rows and ``seed`` alone, so runs agree.
    """
    origin = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))
    place = F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns])
    cell = ["origin", "size_class", "slot"]
    rows = (docs.select(F.struct("*").alias("doc"), origin.alias("origin"), place.alias("place"),
                        (word_count() if size is None else size).alias("size"))
            .withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
            .withColumn("slot", F.pmod("place", F.lit(SLOTS)).cast("int")))
    cells = saved(rows.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix-cells")
    targets = source_targets(cells.groupBy("origin").agg(F.sum("words").alias("source_size")), weights, share, most)
    # Cells before this one: smaller size classes of the source, then earlier slots of the class.
    smaller = W.partitionBy("origin").orderBy("size_class").rowsBetween(W.unboundedPreceding, -1)
    earlier = W.partitionBy("origin", "size_class").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    classes = (cells.groupBy("origin", "size_class").agg(F.sum("n").alias("n"))
               .select("origin", "size_class", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("below")))
    starts = (cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(classes, ["origin", "size_class"]).join(targets, "origin")
              .select(*cell, (F.col("below") + F.col("before")).alias("start"), "source_size", "target"))
    rank = F.row_number().over(W.partitionBy(*cell).orderBy("size", "place"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("origin", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor(F.col("upto") * each + offset) - F.floor((F.col("upto") - 1) * each + offset)
    return (rows.withColumn("rank", rank).join(starts, cell)
            .withColumn("upto", F.col("start") + F.col("rank"))
            .select("doc", "size", "source_size", "target", crossed.cast("int").alias("copies")))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each repeated as often as the mix takes it."""
    taken = mixed_copies(docs, weights, share, most, seed=seed).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
