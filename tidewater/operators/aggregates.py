"""Word counts, grouped and running aggregates, change logs and top-k per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import split_fields
from tidewater.operators.scan import BLOCK, Blocking, row_blocks, running


# ---------------------------------------------------------------- words

def words(lines: DataFrame, value: str = "value", keep=("seq",)) -> DataFrame:
    """``(*keep, pos, word)``: every word of every line, split at single spaces."""
    return lines.select(*keep, F.posexplode(split_fields(value, " ")).alias("pos", "word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, count)`` over all lines; case-sensitive, no normalisation."""
    return (lines.select(F.explode(split_fields(value, " ")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def document_word_count(documents: DataFrame, text: str = "text") -> DataFrame:
    """``(word, count)`` over documents: split into lines at newlines, then at spaces."""
    lines = documents.select(F.explode(F.split(F.col(text), "\n", -1)).alias("value"))
    return word_count(lines)


def running_word_count(lines: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """``(seq, pos, word, count)``: occurrences of the word so far, in ``(seq, pos)`` order.

    Runs as a blocked scan per word, so a very frequent word does not end up in
    a single task.
    """
    occ = words(lines)
    blocking = blocking or row_blocks(lines)
    out = running(occ, ["word"], ["seq", "pos"], [("count", "count", None)], blocking)
    return out.select("seq", "pos", "word", "count")


# ---------------------------------------------------------------- grouped

def group_count_avg(readings: DataFrame, key: str = "id") -> DataFrame:
    """``(id, cnt, avg_temp)`` per key (partial aggregation before the shuffle)."""
    return readings.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))


def running_count_avg(readings: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """Per reading, ``cnt`` and ``avg_temp`` of its key so far (seq order)."""
    blocking = blocking or row_blocks(readings)
    r = running(readings, ["id"], ["seq"],
                [("cnt", "count", None), ("_sum", "sum", "temperature")], blocking)
    return r.withColumn("avg_temp", F.col("_sum") / F.col("cnt")).drop("_sum")


def group_changelog(readings: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """Change log of the per-key ``(cnt, avg_temp)`` result.

    The first reading of a key adds a row; every later one withdraws the previous
    result (``is_add = false``) and adds the new one, so folding the log leaves one row
    per key: the key's current result.
    """
    blocking = blocking or row_blocks(readings)
    return changes(running(readings.select("seq", "id", "temperature"), ["id"], ["seq"], CHANGELOG_SUMS, blocking))


# Count and sum up to each reading, and the sum before it.
CHANGELOG_SUMS = [("cnt", "count", None), ("_sum", "sum", "temperature"), ("_prev_sum", "sum", "temperature", False)]


def changes(r: DataFrame) -> DataFrame:
    """Change log rows from the running ``CHANGELOG_SUMS`` of every reading."""
    add = F.struct(F.lit(True).alias("is_add"), F.col("cnt").alias("cnt"), (F.col("_sum") / F.col("cnt")).alias("avg_temp"))
    withdraw = F.struct(F.lit(False).alias("is_add"), (F.col("cnt") - 1).alias("cnt"),
                        (F.col("_prev_sum") / F.nullif(F.col("cnt") - 1, F.lit(0))).alias("avg_temp"))
    changes = F.when(F.col("cnt") > 1, F.array(add, withdraw)).otherwise(F.array(add))
    return (r.select("seq", "id", F.explode(changes).alias("c"))
            .select("seq", F.col("c.is_add").alias("is_add"), "id",
                    F.col("c.cnt").alias("cnt"), F.col("c.avg_temp").alias("avg_temp")))


# ---------------------------------------------------------------- running max

def running_max_reading(readings: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """The whole hottest reading so far per key; the earlier reading wins ties."""
    blocking = blocking or row_blocks(readings)
    best = F.struct(F.col("temperature").alias("t"), (-F.col("seq")).alias("neg_seq"),
                    F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    r = running(readings, ["id"], ["seq"], [("_best", "max", best)], blocking)
    return r.select("seq", "id", F.col("_best.seq").alias("max_seq"), F.col("_best.ts").alias("max_ts"),
                    F.col("_best.t").alias("max_temperature"))


def running_max_first_fields(readings: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """Running maximum temperature; ``ts`` stays that of the key's first reading."""
    blocking = blocking or row_blocks(readings)
    r = running(readings, ["id"], ["seq"],
                [("_max", "max", "temperature"), ("_first_ts", "first", "ts")], blocking)
    return r.select("seq", "id", F.col("_first_ts").alias("ts"), F.col("_max").alias("temperature"))


def running_max_latest_ts(readings: DataFrame, blocking: Blocking | None = None) -> DataFrame:
    """Running maximum temperature with the current (latest-arrived) reading's ``ts``."""
    blocking = blocking or row_blocks(readings)
    r = running(readings, ["id"], ["seq"], [("_max", "max", "temperature")], blocking)
    return r.select("seq", "id", "ts", F.col("_max").alias("temperature"))


# ---------------------------------------------------------------- top-k

def top_k_per_key(readings: DataFrame, k: int = 2, key: str = "id") -> DataFrame:
    """``(id, rank, temperature, seq)`` for the ``k`` hottest readings per key.

    Ranked by temperature descending, then seq; equal values take separate ranks.
    A rank filter over ``row_number`` lets Spark cut each key to ``k`` rows on the
    map side (``WindowGroupLimit``) before the shuffle, so a hot key stays cheap.
    """
    w = Window.partitionBy(key).orderBy(F.col("temperature").desc(), F.col("seq").asc())
    return (readings.select(key, "temperature", "seq")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(key, F.col("rank").cast("int").alias("rank"), "temperature", "seq"))


def _ranked_entry() -> Column:
    """A reading as an entry of a top list: the hotter one is larger, then the earlier one (-0.0 equals 0.0)."""
    return F.struct((F.col("temperature") + F.lit(0.0)).alias("t"), (-F.col("seq")).alias("early"),
                    F.col("temperature").alias("temperature"), F.col("seq").alias("reading_seq"))


def _with_top_before(rows: DataFrame, partition: list[str], order: list[str], k: int, entry: str,
                     known: list[Column] | None = None) -> DataFrame:
    """Add ``_before1`` to ``_before<k>``: the largest entries before each row in its partition.

    A new entry pushes the smaller of itself and the best one on to the second place, and so on. So the
    j-th best is the running maximum of what the place before it has pushed on, and ``k`` windows over the same
    sorted rows keep whole lists. ``known`` gives the entries from before the partition.
    """
    earlier = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    pushed = F.col(entry)
    for j in range(1, k + 1):
        best = F.max(f"_pushed{j}").over(earlier)
        rows = rows.withColumn(f"_pushed{j}", pushed)
        rows = rows.withColumn(f"_before{j}", F.greatest(known[j - 1], best) if known else best)
        pushed = F.when(F.col(f"_before{j}").isNotNull(), F.least(f"_before{j}", f"_pushed{j}"))
    return rows


def top_k_changes(readings: DataFrame, k: int = 2, blocking: Blocking | None = None) -> DataFrame:
    """Change log of each key's ``k`` hottest readings: ``(seq, is_add, id, rank, temperature, reading_seq)``.

    After every reading, each rank that has a new entry gives a row that withdraws the old entry, if there was
    one, and a row that adds the new one. The adds without the withdrawn entries are :func:`top_k_per_key`.
    Lists of ``k`` readings can be merged, so every block of a key is summed up by its own list, and a block
    starts from the merged lists of the blocks before it. A hot key is spread over as many tasks as it has blocks.
    """
    blocking = blocking or row_blocks(readings)
    rows = readings.select("id", "seq", blocking.block().alias(BLOCK), _ranked_entry().alias("_entry"))
    place = F.row_number().over(Window.partitionBy("id", BLOCK).orderBy(F.desc("_entry")))
    lists = rows.select("id", BLOCK, "_entry").withColumn("_place", place).filter(F.col("_place") <= k)
    places = range(1, k + 1)
    carried = (_with_top_before(lists, ["id"], [BLOCK, "_place"], k, "_entry").filter("_place = 1")
               .select("id", BLOCK, *[F.col(f"_before{j}").alias(f"_known{j}") for j in places]))
    ranked = _with_top_before(rows.join(carried, ["id", BLOCK]), ["id", BLOCK], ["seq"], k, "_entry",
                              [F.col(f"_known{j}") for j in places])
    changes = []
    for j in places:
        before, pushed = F.col(f"_before{j}"), F.col(f"_pushed{j}")
        changed = pushed.isNotNull() & (before.isNull() | (pushed > before))
        for is_add, entry, applies in [(False, before, changed & before.isNotNull()), (True, pushed, changed)]:
            changes.append(F.when(applies, F.struct(F.lit(is_add).alias("is_add"), F.lit(j).alias("rank"),
                                                    entry.alias("entry"))))
    return (ranked.select("seq", "id", F.explode(F.array_compact(F.array(*changes))).alias("c"))
            .select("seq", "c.is_add", "id", "c.rank", "c.entry.temperature", "c.entry.reading_seq"))
