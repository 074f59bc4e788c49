"""Words of a text as bytes, for the operators that work on Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def slabs(text: bytes, size: int = SLAB) -> Iterator[bytes]:
    """Consecutive parts of ``text`` of about ``size`` bytes, cut before ASCII white space.

    No word is cut, so a text of any length is worked off in bounded memory.
    """
    at = 0
    while len(text) - at > size:
        cut = _SPACE.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def as_bytes(column: pa.Array) -> list[bytes]:
    """The strings of an Arrow column in UTF-8; null becomes the empty text."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def small_batches(parts: Iterable[pa.RecordBatch], size: int = 4 * SLAB) -> Iterator[pa.RecordBatch]:
    """The rows of ``parts`` in batches of about ``size`` bytes of ``text``; one row may have more.

    Workers keep the memory of their largest batch, so batches are cut before anything is computed from them.
    """
    for part in parts:
        lengths = pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for at, end in zip(starts, [*starts[1:], len(part)]):
            yield part.slice(at, end - at)
