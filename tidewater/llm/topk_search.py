"""Exact search for the vectors with the highest inner products, by a uniform threshold in three phases.

The components of a vector are divided into a few slices, and each slice gives a list of partial scores: a
score is the sum over the lists. A task holds its rows' part of every list, so no list is ever moved.

1. *Local lists.* Every task takes the best entries of each list, scores their rows in full and sends the
   ``k`` best scores per query. The k-th best of all tasks is a safe cutoff: k rows reach it.
2. *Sufficient entries.* A row whose partial scores all lie below cutoff / lists cannot reach the cutoff.
   The cutoff goes to all tasks, and every entry at or above that share is collected.
3. *Exact scores.* Only collected rows are scored in 64-bit integers; a task returns its ``k`` best at or above the cutoff.

Lists are computed in single precision, and thresholds are lowered by its largest possible error, so that
rounding loses nothing. Queries are worked off in blocks of bounded size, each sent to the tasks that read the
vectors; neither vectors nor scores of all pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import saved
from tidewater.session import scratch_dir, ship_package

SCALE = 256
BLOCK_BYTES = 32 << 20  # query components sent to the tasks at a time, in 8-byte integers
TILE = 1 << 21  # scores computed at a time
NONE = np.iinfo(np.int64).min  # the score of an empty place
RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce((x < infinite) & (x > -infinite), F.lit(False)))


def integers(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors of an Arrow column as rows of floor(256 x), filled with zeros up to ``width`` components."""
    lengths = np.diff(column.offsets.to_numpy())
    width = int(lengths.max(initial=0)) if width is None else width
    whole = np.clip(np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)),
                    -2.0 ** 62, 2.0 ** 62).astype(np.int64)
    if len(whole) == len(column) * width and (lengths == width).all():
        return whole.reshape(-1, width)
    rows = np.zeros((len(column), width), dtype=np.int64)
    place = np.arange(len(whole)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = place < width  # components that no query has add nothing
    rows[np.repeat(np.arange(len(column)), lengths)[inside], place[inside]] = whole[inside]
    return rows


class Lists:
    """Partial scores of a block of queries against batches of vectors."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, slices: int):
        self.ids, self.queries = ids, queries
        width = queries.shape[1]
        bounds = np.linspace(0, width, max(min(slices, width), 1) + 1).astype(int)
        self.slices = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
        self.single = queries.astype(np.float32)
        self.norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        # Largest relative error of a sum of products in single precision, with rounded factors.
        self.error = (width + 8) * 2.0 ** -23

    def tiles(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray]]:
        """For parts of the queries: the part, its partial scores (a matrix per list) and their largest errors.

        The entries of a query's own row are minus infinity.
        """
        single = vectors.astype(np.float32)
        longest = np.linalg.norm(vectors.astype(np.float64), axis=1).max(initial=0)
        known = np.flatnonzero(np.isin(ids, self.ids))
        step = max(TILE // max(len(vectors), 1), 1)
        for at in range(0, len(self.ids), step):
            part = slice(at, at + step)
            lists = [self.single[part, s] @ single[:, s].T for s in self.slices]
            row, col = np.nonzero(self.ids[part, None] == ids[None, known])
            for scores in lists:
                scores[row, known[col]] = -np.inf
            yield part, lists, self.error * longest * self.norms[part]

    def exact(self, part: slice, rows: np.ndarray, vectors: np.ndarray, cols: np.ndarray) -> np.ndarray:
        """Inner products of the queries ``rows`` of ``part`` with the vectors ``cols``, in integers."""
        found = np.empty(len(rows), dtype=np.int64)
        queries, step = self.queries[part], max(TILE // max(self.queries.shape[1], 1), 1)
        for at in range(0, len(rows), step):
            pick = slice(at, at + step)
            found[pick] = np.einsum("ij,ij->i", queries[rows[pick]], vectors[cols[pick]])
        return found


def best_seen(lists: Lists, batches: Iterator[tuple[np.ndarray, np.ndarray]], k: int) -> np.ndarray:
    """The ``k`` highest scores per query among rows that stand high in any list, highest last."""
    best = np.full((len(lists.ids), k), NONE)
    for ids, vectors in batches:
        for part, scores, _ in lists.tiles(ids, vectors):
            top = min(k, len(ids))
            tops = np.sort(np.concatenate([np.argpartition(-s, top - 1, axis=1)[:, :top] for s in scores], axis=1), axis=1)
            first = np.diff(tops, axis=1, prepend=-1) != 0  # a row may stand high in several lists
            rows, places = np.nonzero(first & (np.take_along_axis(scores[0], tops, axis=1) > -np.inf))
            found = np.full(tops.shape, NONE)
            found[rows, places] = lists.exact(part, rows, vectors, tops[rows, places])
            best[part] = np.sort(np.concatenate([best[part], found], axis=1), axis=1)[:, -k:]
    return best


def best_reaching(lists: Lists, cutoffs: np.ndarray, batches: Iterator[tuple[np.ndarray, np.ndarray]],
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector id and score of the ``k`` best rows per query that reach its cutoff."""
    kept = [np.empty(0, dtype=np.int64)] * 3
    shares = np.where(cutoffs == NONE, -np.inf, cutoffs / len(lists.slices))
    for ids, vectors in batches:
        for part, scores, error in lists.tiles(ids, vectors):
            share = (shares[part] - error)[:, None].astype(np.float32)
            share = np.nextafter(share, np.float32(-np.inf))
            entries = scores[0] >= share
            for more in scores[1:]:
                entries |= more >= share
            rows, cols = np.nonzero(entries & (scores[0] > -np.inf))
            exact = lists.exact(part, rows, vectors, cols)
            reach = exact >= cutoffs[part][rows]
            new = [rows[reach] + part.start, ids[cols[reach]], exact[reach]]
            kept = highest(*(np.concatenate(pair) for pair in zip(kept, new)), k)
    return tuple(kept)


def highest(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` entries of each query with the highest scores; of equal ones those with the smallest ids."""
    order = np.lexsort((ids, ~scores, queries))
    queries = queries[order]
    start = np.flatnonzero(np.diff(queries, prepend=-1))
    place = np.arange(len(queries)) - np.repeat(start, np.diff(start, append=len(queries)))
    keep = order[place < k]
    return [queries[place < k], ids[keep], scores[keep]]


def search(vectors: DataFrame, is_query: Column, k: int = 5, slices: int = 2, id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Components count as floor(256 x), so scores are
    exact integers (as long as they fit 64 bits). Equal scores are ranked by the smaller id. Rows without an
    id, without a vector or with a component that is null or not finite take no part. Rows that share the id of a query
    are not among its results; a query that repeats is answered each time. Of vectors of
    different lengths the shorter one counts as filled up with zeros. With fewer than ``k`` other rows a query gets them all.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("id").isNotNull() & usable("vector"))
    # A row number deals queries evenly over the blocks, even if an id repeats.
    queries = saved(rows.filter("asks").select("id", "vector", F.monotonically_increasing_id().alias("row")), "search-queries")
    asked, width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not asked:
        return spark.createDataFrame([], RESULT)
    blocks = -(-asked * max(width, 1) * 8 // BLOCK_BYTES)
    out = scratch_dir(spark, "search-results")
    for block in range(blocks):
        mine = queries.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("id", "vector").toArrow()
        if len(mine):
            mine = mine.combine_chunks()
            ids = mine.column("id").combine_chunks().to_numpy()
            found = _search_block(rows, ids, integers(mine.column("vector").combine_chunks(), width), k, slices)
            found.write.parquet(f"{out}/block={block}")
    return spark.read.schema(RESULT).parquet(f"{out}/block=*")


def _batches(parts: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part in parts:
        if len(part):
            yield part.column("id").to_numpy(), integers(part.column("vector"), width)


def _search_block(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, slices: int) -> DataFrame:
    spark, width = rows.sparkSession, queries.shape[1]
    asked = spark.sparkContext.broadcast((ids, queries))  # at most BLOCK_BYTES

    def local_lists(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = best_seen(Lists(*asked.value, slices), _batches(parts, width), k)
        query, place = np.nonzero(best > NONE)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[query, place])], ["query", "score"])

    kth = Window.partitionBy("query").orderBy(F.desc("score"))
    found = (rows.select("id", "vector").mapInArrow(local_lists, "query bigint, score bigint")
             .withColumn("place", F.row_number().over(kth)).filter(F.col("place") == k).select("query", "score").toArrow())
    cutoffs = np.full(len(ids), NONE)  # with fewer than k rows in reach, every row is sufficient
    cutoffs[found.column("query").to_numpy()] = found.column("score").to_numpy()
    limits = spark.sparkContext.broadcast(cutoffs)

    def sufficient(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = Lists(*asked.value, slices)
        query, vec, score = best_reaching(lists, limits.value, _batches(parts, width), k)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(lists.ids[query]), pa.array(vec), pa.array(score)],
                                         ["query", "query_id", "vec_id", "score"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (rows.select("id", "vector").mapInArrow(sufficient, "query bigint, query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
