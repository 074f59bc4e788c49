"""Byte-level BPE encoding and decoding in padded numpy matrices.

A text is split by the vocabulary's pattern. Pieces not seen before are sorted into length
buckets and encoded together, one row per piece: in every round each row merges its leftmost
pair of least rank, with pairs looked up in a hash table, and closes the gap. Decoding
gathers token bytes from one flat array.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import SLAB, small_batches
from tidewater.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_ROW = 256  # bytes; longer pieces are merged one at a time with a heap
ROWS = 1 << 14  # rows of a matrix
CACHED_PIECES = 200_000
NEVER = np.iinfo(np.int64).max


class PairTable:
    """Which token two adjacent tokens merge into: open addressing in two flat arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(left) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NEVER, dtype=np.int64)
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        todo = np.arange(len(keys))
        while len(todo):
            free = self.keys[at[todo]] < 0
            self.keys[at[todo[free]]] = keys[todo[free]]  # of several keys for a slot, the last stays
            placed = self.keys[at[todo]] == keys[todo]
            self.values[at[todo[placed]]] = merged[todo[placed]]
            todo = todo[~placed]
            at[todo] = (at[todo] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token's rank, or ``NEVER``. A negative token is padding."""
        keys = left.astype(np.int64) << 32 | right
        keys[(left < 0) | (right < 0)] = -2
        at = self._slot(keys)
        found = self.values[at]
        found[self.keys[at] != keys] = NEVER
        todo = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0) & (keys >= 0))
        while len(todo):
            at[todo] = (at[todo] + 1) & (len(self.keys) - 1)
            hit = self.keys[at[todo]] == keys[todo]
            found[todo[hit]] = self.values[at[todo[hit]]]
            todo = todo[~hit & (self.keys[at[todo]] >= 0)]
        return found


class ByteBPE:
    """A byte-level BPE vocabulary: ``ranks`` maps token bytes to ids, lower ids merge first.

    Gives the ids that the tiktoken library gives without special tokens, for all characters that
    both libraries' Unicode versions put in the same class.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(*np.array(pairs, dtype=np.int64).reshape(-1, 3).T)
        self.token_bytes: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.flat = np.frombuffer(b"".join(self.token_bytes), dtype=np.uint8)
        self.lengths = np.array([len(t) for t in self.token_bytes])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.decimals = [b"%d " % i for i in range(len(self.token_bytes))]
        self.forget()

    def merge_matrix(self, rows: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge pieces of similar length together, round by round.

        Yields (numbers of the rows that are done, their sizes, their ids one after the other).
        """
        lengths = np.array([len(r) for r in rows])
        width = int(lengths.max())
        padded = np.frombuffer(b"".join([r.ljust(width, b"\0") for r in rows]), dtype=np.uint8).reshape(-1, width)
        tokens = np.where(np.arange(width) < lengths[:, None], self.single[padded], -1)
        active = np.arange(len(rows))
        ranks = self.pairs.look_up(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(rows), -1)
        while len(active):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(active), dtype=np.int64)
            row = np.arange(len(active))
            least = ranks[row, best] if ranks.shape[1] else np.full(len(active), NEVER)
            ended = least == NEVER
            if ended.any():
                real = tokens[ended] >= 0
                yield active[ended], real.sum(axis=1), tokens[ended][real]
            going = ~ended
            active, tokens, ranks, best, least = (x[going] for x in (active, tokens, ranks, best, least))
            if not len(active):
                break
            # Put the merged token in place and move what follows one to the left.
            row, column = np.arange(len(active)), np.arange(tokens.shape[1] - 1)
            moved = column[None, :] > best[:, None]
            tokens = np.where(moved, tokens[:, 1:], tokens[:, :-1])
            tokens[row, best] = least
            ranks = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
            # Only the pairs beside the merged token are new.
            inner = best < ranks.shape[1]
            ranks[row[inner], best[inner]] = self.pairs.look_up(tokens[row[inner], best[inner]],
                                                               tokens[row[inner], best[inner] + 1])
            after = best > 0
            ranks[row[after], best[after] - 1] = self.pairs.look_up(tokens[row[after], best[after] - 1],
                                                                   tokens[row[after], best[after]])

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with a heap of (rank, place) over a linked list."""
        tokens = self.single[np.frombuffer(piece, dtype=np.uint8)].tolist()
        size = len(tokens)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        found = self.pairs.look_up(np.array(tokens[:-1]), np.array(tokens[1:])).tolist()
        heap = [(r, i) for i, r in enumerate(found) if r != NEVER]
        heapq.heapify(heap)
        current = {i: r for r, i in heap}

        def renew(i: int) -> None:
            current.pop(i, None)
            if i >= 0 and following[i] < size:
                rank = self.ranks.get(self.token_bytes[tokens[i]] + self.token_bytes[tokens[following[i]]])
                if rank is not None:
                    current[i] = rank
                    heapq.heappush(heap, (rank, i))

        while heap:
            rank, i = heapq.heappop(heap)
            if current.get(i) != rank:
                continue
            gone = following[i]
            tokens[i], tokens[gone] = rank, -1
            current.pop(gone, None)
            following[i] = following[gone]
            if following[i] < size:
                previous[following[i]] = i
            renew(i)
            renew(previous[i])
        return np.array([t for t in tokens if t >= 0], dtype=np.int64)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many pieces: all ids in one array, and where each piece's ids start and how many there are.

        A piece that is itself a token is that token.
        """
        starts, sizes = np.zeros((2, len(pieces)), dtype=np.int64)
        chunks, held = [], 0

        def add(which: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
            nonlocal held
            starts[which], sizes[which] = held + np.cumsum(counts) - counts, counts
            chunks.append(ids)
            held += len(ids)

        whole = [self.ranks.get(piece, -1) for piece in pieces]
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if whole[i] < 0:
                size = len(piece)
                if size > LONGEST_ROW:
                    ids = self.merge_long(piece)
                    add(np.array([i]), np.array([len(ids)]), ids)
                else:
                    buckets.setdefault(size if size <= 16 else 16 << (size // 16).bit_length(), []).append(i)
        ids = np.array(whole, dtype=np.int64)
        tokens = np.flatnonzero(ids >= 0)
        add(tokens, np.ones(len(tokens), dtype=np.int64), ids[tokens])
        for members in buckets.values():
            for at in range(0, len(members), ROWS):
                part = np.array(members[at:at + ROWS])
                for rows, counts, ids in self.merge_matrix([pieces[i] for i in part]):
                    add(part[rows], counts, ids)
        return np.concatenate(chunks), starts, sizes

    def remember(self, pieces: list[str]) -> None:
        """Encode ``pieces`` together and add them to the cache."""
        ids, starts, sizes = self.encode_pieces([p.encode() for p in pieces])
        self.places.update(zip(pieces, range(len(self.sizes), len(self.sizes) + len(sizes))))
        self.starts = np.r_[self.starts, len(self.known) + starts]
        self.sizes = np.r_[self.sizes, sizes]
        self.known = np.r_[self.known, ids]

    def forget(self) -> None:
        """Empty the cache: ``places`` numbers the pieces, whose ids lie in ``known``."""
        self.places: dict[str, int] = {}
        self.starts = self.sizes = self.known = np.array([], dtype=np.int64)

    def encode_all(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """Ids of many texts, as (number of the text, ids of its next part).

        Short texts share a round of matrices and long ones are taken in parts, so time and memory
        follow the bytes, not the number or length of the texts.
        """
        group: list[tuple[int, str]] = []
        held = 0
        for i, text in enumerate(texts):
            for part in text_slabs(text):
                group.append((i, part))
                held += len(part)
                if held >= SLAB:
                    yield from self._encode_group(group)
                    group, held = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[tuple[int, str]]) -> Iterator[tuple[int, np.ndarray]]:
        split = [self.split.findall(part) for _, part in group]
        distinct = set().union(*split)
        new = [p for p in distinct if p not in self.places]
        if new:
            if len(self.places) + len(new) > CACHED_PIECES:
                self.forget()
                new = list(distinct)
            self.remember(new)
        for (i, _), pieces in zip(group, split):
            places = np.fromiter(map(self.places.__getitem__, pieces), dtype=np.int64, count=len(pieces))
            yield i, ragged(self.known, self.starts[places], self.sizes[places])

    def encode(self, text: str) -> np.ndarray:
        """All ids of ``text``."""
        return np.concatenate([np.array([], dtype=np.int64), *(ids for _, ids in self.encode_all([text]))])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return ragged(self.flat, self.offsets[ids], self.lengths[ids]).tobytes()


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


_BEFORE_SPACE = re.compile(r"(?<=[^\s])(?=[ \n\t])")


def text_slabs(text: str, size: int = SLAB) -> Iterator[str]:
    """Parts of a text, cut between a character and the white space after it.

    The pattern never matches across such a place, so the parts encode as the whole does.
    """
    at = 0
    while len(text) - at > size and (cut := _BEFORE_SPACE.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


@lru_cache(maxsize=2)
def load(ranks_text: bytes) -> ByteBPE:
    """The vocabulary from the contents of a rank file: lines of base64 token and rank."""
    return ByteBPE({base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks_text.splitlines()) if t})


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text and what they decode to.

    Returns ``doc_id``, ``ids`` (array) and ``decoded`` (binary). A null text is encoded as the empty text.
    ``ranks_path`` is a rank file of byte-level BPE tokens, read on the driver.
    """
    def rows(bpe: ByteBPE, texts: list[str]):
        ids: list[list[np.ndarray]] = [[] for _ in texts]
        for i, part in bpe.encode_all(texts):
            ids[i].append(part)
        whole = [np.concatenate(parts) for parts in ids]
        return [pa.array(whole, pa.list_(pa.int64())), pa.array([bpe.decode(x) for x in whole], pa.binary())]

    return _map_texts(docs, ranks_path, rows, "doc_id bigint, ids array<bigint>, decoded binary")


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number of tokens and SHA-256 of ids and of decoded bytes for every text.

    As :func:`encoded`, but the ids of a long text are never held at once: ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by one space) and ``decoded_sha256``, in lowercase hex.
    """
    def rows(bpe: ByteBPE, texts: list[str]):
        counts = [0] * len(texts)
        of_ids = [hashlib.sha256() for _ in texts]
        of_bytes = [hashlib.sha256() for _ in texts]
        for i, ids in bpe.encode_all(texts):
            if len(ids):
                of_ids[i].update((b" " if counts[i] else b"") + b"".join([bpe.decimals[t] for t in ids.tolist()])[:-1])
                of_bytes[i].update(bpe.decode(ids))
                counts[i] += len(ids)
        return [pa.array(counts, pa.int64()), pa.array([h.hexdigest() for h in of_ids], pa.string()),
                pa.array([h.hexdigest() for h in of_bytes], pa.string())]

    return _map_texts(docs, ranks_path, rows,
                      "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _map_texts(docs: DataFrame, ranks_path: str, rows, schema: str) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as file:  # a vocabulary is a few MB; executors get its contents
        ranks = spark.sparkContext.broadcast(file.read())
    names = [column.split()[0] for column in schema.split(", ")]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks.value)
        for part in small_batches(parts):
            texts = [text or "" for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *rows(bpe, texts)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(batches, schema)
