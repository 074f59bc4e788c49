"""A table with one row per key, kept as small writes that are merged when it is read.

Used where an external key-value store or search index is not configured. Every write adds a folder with
its own rows only; a reader takes the newest row of each key. After some writes their rows are merged into
one folder, and folders that are no longer needed go away one merge later, when no reader can still hold them.

* ``<path>/write=<number>-<name>``: the rows of one write.
* ``<path>/merged=<number>-<name>``: ``rows``, and in ``covers`` the writes that they replace. The name starts with the
  number of the newest one.

A folder counts once it is complete, so a write that was cut off leaves the table as it was. A write that is repeated
under its name replaces its own rows and keeps its place among the others. Writes that overlap get folders of their own;
if they share a key, the name decides.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import delete_folder, list_folder, path_exists

WRITES_PER_MERGE = 8
WRITE = "_write"  # number and name of the write that a row comes from
_UNNEEDED: dict[str, list[str]] = {}  # folders that this process made and has merged since, by table
_MADE: set[str] = set()
_MERGING = Lock()


@dataclass(frozen=True, order=True)
class _Folder:
    number: int
    name: str
    kind: str

    @property
    def label(self) -> str:
        return f"{self.number:012d}-{self.name}"

    @property
    def entry(self) -> str:
        return f"{self.kind}={self.label}"


def _folders(spark: SparkSession, path: str, kind: str) -> list[_Folder]:
    """Folders of one kind, complete or not, in the order of their numbers."""
    entries = [e.removeprefix(f"{kind}=").partition("-") for e in list_folder(spark, path) if e.startswith(f"{kind}=")]
    return sorted(_Folder(int(number), name, kind) for number, _, name in entries)


def _parts(spark: SparkSession, path: str) -> tuple[str | None, set[str], list[_Folder]]:
    """The newest merged folder, the writes it covers, and the complete writes that it does not cover."""
    merged = [f for f in _folders(spark, path, "merged") if path_exists(spark, f"{path}/{f.entry}/covers/_SUCCESS")]
    base = f"{path}/{merged[-1].entry}" if merged else None
    covered = {r.value for r in spark.read.text(f"{base}/covers").collect()} if base else set()
    return base, covered, [f for f in _folders(spark, path, "write")
                           if f.entry not in covered and path_exists(spark, f"{path}/{f.entry}/_SUCCESS")]


def _newest_rows(spark: SparkSession, path: str, base: str | None, writes: list[_Folder],
                 keys: list[str]) -> DataFrame | None:
    sources = ([f"{base}/rows"] if base else []) + [f"{path}/{f.entry}" for f in writes]
    if not sources:
        return None
    rows = spark.read.schema(spark.read.parquet(sources[-1]).schema).parquet(*sources)
    if len(sources) == 1:
        return rows
    values = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), WRITE).alias("_newest"))
            .select(*[F.col(c) if c in keys else F.col("_newest")[c].alias(c) for c in rows.columns]))


def read_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The table at ``path``, one row per key; None if nothing has been written."""
    base, _, writes = _parts(spark, path)
    rows = _newest_rows(spark, path, base, writes, keys)
    return None if rows is None else rows.drop(WRITE)


def write_rows(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], name: str | None = None) -> None:
    """Add ``rows`` (one per key) to the table at ``path``, in place of rows with the same ``keys``.

    ``name`` identifies the write: repeating it, after a failure or a restart, changes nothing.
    """
    name = name or uuid.uuid4().hex
    known = _folders(spark, path, "write")
    mine = [f for f in known if f.name == name]
    last = max([f.number for f in known] + [_newest_write(f) for f in _folders(spark, path, "merged")], default=-1)
    folder = mine[0] if mine else _Folder(last + 1, name, "write")
    rows.withColumn(WRITE, F.lit(folder.label)).write.mode("overwrite").parquet(f"{path}/{folder.entry}")
    _MADE.add(f"{path}/{folder.entry}")
    if _MERGING.acquire(blocking=False):
        try:
            _merge(spark, path, keys)
        finally:
            _MERGING.release()


def _newest_write(merged: _Folder) -> int:
    return int(merged.name.partition("-")[0])


def _merge(spark: SparkSession, path: str, keys: list[str]) -> None:
    base, covered, writes = _parts(spark, path)
    if len(writes) < WRITES_PER_MERGE:
        return
    merged, present = _folders(spark, path, "merged"), _folders(spark, path, "write")
    covers = sorted((covered & {f.entry for f in present}) | {f.entry for f in writes})
    newest = max(writes[-1].number, *(_newest_write(f) for f in merged), 0)
    number = merged[-1].number + 1 if merged else 0
    target = f"{path}/{_Folder(number, f'{newest}-{uuid.uuid4().hex}', 'merged').entry}"
    _newest_rows(spark, path, base, writes, keys).write.parquet(f"{target}/rows")
    # Written last: it makes the merged rows count.
    spark.createDataFrame([(c,) for c in covers], "value string").coalesce(1).write.text(f"{target}/covers")
    for folder in _UNNEEDED.pop(path, []):
        delete_folder(spark, folder)
        _MADE.discard(folder)
    _MADE.add(target)
    replaced = [f"{path}/{f.entry}" for f in writes] + ([base] if base else [])
    _UNNEEDED[path] = [folder for folder in replaced if folder in _MADE]


def merge_rows(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], name: str | None = None) -> DataFrame:
    """:func:`write_rows`, then the table as it is afterwards."""
    write_rows(spark, rows, path, keys, name)
    return read_rows(spark, path, keys)
