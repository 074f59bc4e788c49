"""Merkle manifest of a table: one digest for all rows, and a proof for every row.

Rows are the leaves of one tree per group; the roots of the groups are the leaves of a last tree. In
every tree ``fanout`` consecutive nodes (a run; the last one may be shorter) are hashed into
their parent until one node is left. A level is built by an equijoin of the nodes with themselves: the first
node of each run computes the indices of its siblings, meets them in the join and emits the parent. A
group that holds most of the rows is spread like any other, because the join keys name single nodes.

A proof lists the digests beside a leaf on its way to the root. Whoever holds the root can check a row with it,
without the rest of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import saved

HEX = 64  # characters of a SHA-256 digest
NO_PATH = "array<struct<before string, after string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: ``-`` for a null value, else its length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``index``, the place of a row in its group from 0, and ``size``, the rows of the group.

    The rows are sorted over the whole cluster; only one count per group and partition is added up to place the
    partitions one after another. ``order`` starts with nulls. Rows that are equal in it keep any order.
    """
    by = [group, *order, "_row"]
    # Sorting samples its input first; the rows are written so that they are not hashed again for that.
    placed = saved(saved(rows.withColumn("_row", F.monotonically_increasing_id()), "merkle-rows")
                   .repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("_place", F.monotonically_increasing_id())
                   .withColumn("_part", F.shiftright("_place", 33)), "merkle-order")
    counts = placed.groupBy(group, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    parts = Window.partitionBy(group)
    before = F.sum("_n").over(parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_offset"),
                            F.sum("_n").over(parts).alias("size"))
    return (placed.join(offsets, [group, "_part"]).withColumn("index", F.col("_place") + F.col("_offset"))
            .drop("_row", "_place", "_part", "_offset"))


def parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The level above ``nodes`` (``tree, index, size, digest``), with ``run``, the digests of each node's children."""
    shifts = F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("slot")
    firsts = (nodes.filter(F.col("index") % fanout == 0).select("tree", "index", "size", shifts)
              .withColumn("sibling", F.col("index") + F.col("slot")))
    siblings = nodes.select("tree", F.col("index").alias("sibling"), "digest")
    runs = (firsts.join(siblings, ["tree", "sibling"]).groupBy("tree", "index", "size")
            .agg(F.sort_array(F.collect_list(F.struct("slot", "digest"))).alias("children")))
    return (runs.withColumn("run", F.array_join(F.col("children.digest"), ""))
            .select("tree", F.expr(f"index div {fanout}").alias("index"),
                    F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"), "run",
                    F.sha2("run", 256).alias("digest")))


def with_paths(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (``tree, index, size, digest`` and more) with ``path``, and ``tree, root`` of every tree.

    ``path`` holds the siblings left and right of a leaf, then those of its parent, and so on up to its root.
    """
    nodes = ["tree", "index", "size", "digest"]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    roots = leaves.filter("size = 1").select("tree", F.col("digest").alias("root"))
    levels: list[DataFrame] = []
    while largest > 1:
        below = levels[-1].filter("size > 1") if levels else leaves.filter("size > 1")
        levels.append(saved(parents(below.select(nodes), fanout), "merkle-level"))
        roots = roots.unionByName(levels[-1].filter("size = 1").select("tree", F.col("digest").alias("root")))
        largest = -(-largest // fanout)

    def below_runs(rows: DataFrame, above: DataFrame | None) -> DataFrame:
        """``rows`` with the path that starts in the run they belong to; a root has an empty one."""
        if above is None:
            return rows.withColumn("path", F.array().cast(NO_PATH))
        slot = F.col("index") % fanout
        beside = F.struct(F.col("_run").substr(F.lit(1), (slot * HEX).cast("int")).alias("before"),
                          F.col("_run").substr(((slot + 1) * HEX + 1).cast("int"), F.length("_run")).alias("after"))
        upper = above.select("tree", F.col("index").alias("_parent"), F.col("run").alias("_run"),
                             F.col("path").alias("_path"))
        return (rows.withColumn("_parent", F.expr(f"index div {fanout}")).join(upper, ["tree", "_parent"], "left")
                .withColumn("path", F.coalesce(F.concat(F.array(beside), "_path"), F.array().cast(NO_PATH)))
                .drop("_parent", "_run", "_path"))

    above = None
    for level in reversed(levels):
        above = below_runs(level, above)
    return below_runs(leaves, above), roots


def proofs(rows: DataFrame, leaf: str, group: str, order: Sequence[str], fanout: int = 8) -> DataFrame:
    """``rows`` with ``subroot`` (root of the row's group), ``root`` (of the table) and ``path``, the proof of the row.

    ``leaf`` names the column with the digest of the row. Rows of a group follow each other by ``order``, nulls
    first, and equal ones by digest; groups follow by their UTF-8 bytes, null first. A row that
    repeats is a leaf of its own. An empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = numbered(rows.select(F.struct("*").alias("_rest"), tree.alias("tree"), F.col(leaf).alias("digest"),
                                  *[F.col(c).alias(f"_by{i}") for i, c in enumerate(order)]),
                      "tree", [*(f"_by{i}" for i in range(len(order))), "digest"])
    lower, subroots = with_paths(leaves, fanout)
    groups = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("_group"),
                                      F.col("root").alias("digest")), "tree", ["_group"])
    upper, roots = with_paths(groups, fanout)
    tops = upper.join(roots, "tree").select(F.col("_group").alias("tree"), F.col("digest").alias("subroot"), "root",
                                            F.col("path").alias("_upper"))
    return lower.join(tops, "tree").select("_rest.*", "subroot", "root", F.concat("path", "_upper").alias("path"))


def folded(leaf: Column, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and its proof; any other digest gives another root."""
    return F.aggregate(path, leaf, lambda below, run: F.sha2(F.concat(run["before"], below, run["after"]), 256))


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)
