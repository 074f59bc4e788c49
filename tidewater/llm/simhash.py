"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints that differ in at most ``max_bits`` of 64 bits are linked. Cut into
``max_bits + 2`` fields, two linked fingerprints agree in at least two whole fields, so every
pair of fields gives an upper node: the fingerprints that share those masked bits. Nodes
are dealt over the cluster. Within a node fingerprints are sorted by Gray rank, which puts
similar ones side by side; runs of them are factored into smaller nodes that hold the bits their
members share, and a search passes over every run whose shared bits already
differ too much.

A node with too many members for one task is divided again by the bits it has not
fixed yet. Nodes return the links of a spanning forest, never all pairs, and connected
components join the nodes' results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.exact_dedup import matching_rows, row_key, text_digest
from tidewater.llm.graph import components
from tidewater.llm.store import saved
from tidewater.llm.words import as_bytes, slabs, small_batches
from tidewater.session import ship_package

SEED = 42
RUN = 16  # members of a node one level down
NODE_LIMIT = 1 << 14  # fingerprints that one task compares with each other
ALL_BITS = (1 << 64) - 1
FLUSH_ROWS = 100_000


# ---- fingerprints

def shingle_hashes(text: bytes, shingle: int) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``shingle`` words, A-Z lower-cased, in parts of bounded size."""
    kept: list[bytes] = []
    found = False
    for part in slabs(text):
        words = kept + part.lower().split()
        if len(words) >= shingle:
            found = True
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = [0, *ends[:-shingle].tolist()]
            joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
            yield np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())],
                           dtype=np.uint64)
            kept = words[len(words) - shingle + 1:]
        else:
            kept = words
    if kept and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(kept), SEED)], dtype=np.uint64)


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of ``text``, as a signed integer; 0 for a text without words.

    A bit is set if more than half of the shingle hashes have it set.
    """
    counts, total = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text, shingle):
        total += len(hashes)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` with ``code``, the SimHash of ``text``, in place of the text."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            codes = [fingerprint(text, shingle) for text in as_bytes(part.column("text"))]
            yield part.drop_columns(["text"]).append_column("code", pa.array(codes, pa.int64()))

    ship_package(docs.sparkSession)
    return docs.mapInArrow(batches, StructType([*docs.drop("text").schema, StructField("code", LongType())]))


# ---- the index

@lru_cache(maxsize=None)
def child_masks(fixed: int, max_bits: int) -> tuple[int, ...]:
    """Masks that divide a node whose members share the bits ``fixed`` already.

    Two members that differ in at most ``max_bits`` bits agree on all bits of at least one mask.
    """
    free = [b for b in range(64) if not fixed >> b & 1]
    fields = [sum(1 << b for b in free[i::max_bits + 2]) for i in range(max_bits + 2)]
    return tuple(fixed | a | b for a, b in combinations(fields, 2))


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def connect(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of positions ``a`` and ``b`` in place; a group's label is its smallest position."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def upper_level(shared: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factor runs of nodes into parents: the bits that all members of a run share, and their values."""
    at = np.arange(0, len(bits), RUN)
    ones, any_one = np.bitwise_and.reduceat(bits, at), np.bitwise_or.reduceat(bits, at)
    same = np.bitwise_and.reduceat(shared, at) & ~(ones ^ any_one)
    return same, ones & same


def expand(i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members of the node pairs (``i``, ``j``) in a level of ``size`` nodes, each pair once."""
    step = np.arange(RUN)
    a = (i[:, None, None] * RUN + step[None, :, None] + 0 * step[None, None, :]).ravel()
    b = (j[:, None, None] * RUN + step[None, None, :] + 0 * step[None, :, None]).ravel()
    real = (a <= b) & (b < size) & (a < size)
    return a[real], b[real]


def link_node(codes: np.ndarray, labels: np.ndarray, max_bits: int, slab: int = 4096) -> None:
    """Join in ``labels`` all codes that differ in at most ``max_bits`` bits.

    ``codes`` are the distinct members of one node in Gray order and ``labels`` their positions.
    """
    levels = [(np.full(len(codes), ALL_BITS, dtype=np.uint64), codes)]
    while len(levels[-1][1]) > RUN:
        levels.append(upper_level(*levels[-1]))

    def descend(depth: int, i: np.ndarray, j: np.ndarray) -> None:
        shared, bits = levels[depth]
        for at in range(0, len(i), slab * RUN):
            a, b = i[at:at + slab * RUN], j[at:at + slab * RUN]
            near = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= max_bits
            a, b = a[near], b[near]
            if depth == 0:
                connect(labels, a, b)
                continue
            for part in range(0, len(a), slab):
                p, q = a[part:part + slab], b[part:part + slab]
                if depth == 1:  # runs that are joined already have nothing to add
                    starts = np.arange(0, len(labels), RUN)
                    low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
                    todo = (low[p] != high[p]) | (low[q] != high[q]) | (low[p] != low[q])
                    p, q = p[todo], q[todo]
                descend(depth - 1, *expand(p, q, len(levels[depth - 1][1])))

    top = np.arange(len(levels[-1][1]))
    i, j = np.meshgrid(top, top, indexing="ij")
    descend(len(levels) - 1, i[i <= j], j[i <= j])


def link_nodes(node: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Labels for many whole nodes at once: rows of a node are consecutive, in Gray order."""
    labels = np.arange(len(codes))
    starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(node) else np.array([], dtype=int)
    sizes = np.diff(np.r_[starts, len(node)])
    small = np.repeat(sizes <= 4 * RUN, sizes)
    for step in range(1, 4 * RUN):  # small nodes: neighbours at each distance, all nodes together
        a = np.flatnonzero(small[:-step] & (node[step:] == node[:-step])) if step < len(node) else []
        if not len(a):
            break
        near = np.bitwise_count(codes[a] ^ codes[a + step]) <= max_bits
        connect(labels, a[near], a[near] + step)
    for at, size in zip(starts[sizes > 4 * RUN], sizes[sizes > 4 * RUN]):
        own = np.arange(size)
        link_node(codes[at:at + size], own, max_bits)
        labels[at:at + size] = own + at
    return labels


LINKS = "mask bigint, code bigint, other bigint"


def link_batches(max_bits: int, node_limit: int):
    """Links of all nodes in a partition sorted by mask, shared bits and Gray rank.

    Yields (null, code, other) for links. A node with more than ``node_limit`` members is passed on
    row by row instead, as (mask, code, null) for each mask that divides it, without being held;
    once its free bits allow no more than ``node_limit`` members, it is always linked.
    """
    def out(mask, code, other) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(mask, pa.int64()), pa.array(code, pa.int64()),
                                           pa.array(other, pa.int64())], ["mask", "code", "other"])

    def solve(mask: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        shared = codes & mask
        node = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])])
        labels = link_nodes(node, codes.view(np.uint64), max_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return out([None] * len(linked), codes[linked], codes[labels[linked]])

    def divide(mask: int, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        for child in child_masks(mask % (1 << 64), max_bits):
            yield out(np.full(len(codes), signed(child)), codes, [None] * len(codes))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = codes = np.array([], dtype=np.int64)
        dividing = None  # the node that is being passed on
        for part in parts:
            mask = np.r_[mask, part.column("mask").to_numpy()]
            codes = np.r_[codes, part.column("code").to_numpy()]
            while len(codes):
                last = (mask == mask[-1]) & (codes & mask == codes[-1] & mask[-1])
                open_from = len(codes) - int(last.sum())  # rows before it belong to whole nodes
                if dividing is not None:
                    same = (mask == dividing[0]) & (codes & mask == dividing[1])
                    yield from divide(dividing[0], codes[same])
                    mask, codes = mask[~same], codes[~same]
                    if len(codes):
                        dividing = None
                        continue
                    break
                free = 64 - (int(mask[-1]) % (1 << 64)).bit_count()
                if len(codes) - open_from > node_limit and 1 << free > node_limit:
                    if open_from:
                        yield solve(mask[:open_from], codes[:open_from])
                    mask, codes = mask[open_from:], codes[open_from:]
                    dividing = int(mask[0]), int(codes[0] & mask[0])
                    continue
                if open_from >= FLUSH_ROWS:
                    yield solve(mask[:open_from], codes[:open_from])
                    mask, codes = mask[open_from:], codes[open_from:]
                break
        if len(codes):
            yield solve(mask, codes)

    return batches


def code_links(codes: DataFrame, max_bits: int, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links that connect every two of the distinct ``code`` values within ``max_bits`` bits.

    Returns (``a``, ``b``) pairs of codes; a chain of them leads from each code to all that it is linked with.
    """
    ship_package(codes.sparkSession)
    masks = F.array(*[F.lit(signed(m)) for m in child_masks(0, max_bits)])
    rows = codes.select(F.explode(masks).alias("mask"), "code")
    found = None
    while True:
        shared = F.col("code").bitwiseAND(F.col("mask"))
        step = saved(rows.repartition("mask", shared)
                     .sortWithinPartitions("mask", shared, gray_rank(F.col("code")))
                     .mapInArrow(link_batches(max_bits, node_limit), LINKS), "simhash-links")
        links = step.filter("mask is null").select(F.col("code").alias("a"), F.col("other").alias("b"))
        found = links if found is None else found.union(links)
        rows = step.filter("mask is not null").select("mask", "code")
        if rows.isEmpty():
            return found


def grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The rows of ``docs`` with ``code`` instead of ``text``, and their group: ``root`` and ``component_id``."""
    coded = saved(fingerprints(docs, shingle), "simhash-codes")
    firsts = saved(coded.groupBy("code").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = saved(components(code_links(firsts.select("code"), max_bits)), "simhash-components")
    members = firsts.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    least = members.groupBy("root").agg(F.min("first").alias("component_id"))
    placed = saved(members.join(least, "root").select("code", "root", "component_id"), "simhash-placed")
    return coded.join(placed, "code")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of near-duplicates of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that a chain of links reaches, itself included. Texts shorter than a
    shingle are hashed whole; null, empty and blank texts have fingerprint zero and are linked like
    any other. A null ``doc_id`` never names a group that has an id.
    """
    return grouped(docs.select(F.col("doc_id").cast("bigint"), "text"), shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` from every group of near-duplicates, with all its columns: that of the smallest ``doc_id``."""
    rows = docs.select(F.col("doc_id").cast("bigint"), text_digest().alias("digest"), "text")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    stays = grouped(rows, shingle, max_bits).groupBy("root").agg(first).select("first.doc_id", "first.digest")
    return matching_rows(docs, stays.select(row_key().alias("row_key"), "digest"))
