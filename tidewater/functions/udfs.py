"""User-registered functions: scalar, table, aggregate and table-aggregate.

Each example shows how a user plugs custom logic into SQL and the DataFrame
API. Where a built-in expression can do the work it is used (the scalar hash
is a SQL function and runs in the JVM); Python runs only where the function
really is user code, and then batched through Arrow.
"""

from __future__ import annotations

import logging
import re
import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import DoubleType

from tidewater.functions.text import STRING_HASH_SQL


# ------------------------------------------------------------ scalar

def register_string_hash(spark: SparkSession, name: str = "hash_code") -> str:
    """Register ``name(s STRING, factor INT) -> INT``, the 32-bit string hash times ``factor``.

    It is a SQL function, so it is callable from SQL and, through
    ``F.call_function(name, ...)``, from the DataFrame API, and it compiles
    into generated code instead of calling Python per row.
    """
    spark.sql(STRING_HASH_SQL.format(name=name))
    return name


# ------------------------------------------------------------ table function

def java_style_split(s: str, sep: str) -> list[str]:
    """Split at every ``sep``, dropping trailing empty parts (``'' -> ['']``)."""
    if s == "":
        return [""]
    stripped = s
    while stripped.endswith(sep):
        stripped = stripped[: -len(sep)]
    return [] if stripped == "" else stripped.split(sep)


def utf16_units(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


def split_words_udtf(sep: str):
    """A table function yielding ``(pos, word, length)`` for the parts of a string."""

    @udtf(returnType="pos int, word string, length int")
    class SplitWords:
        def eval(self, value: str):
            if value is None:
                return
            for i, word in enumerate(java_style_split(value, sep)):
                yield i, word, utf16_units(word)

    return SplitWords


def register_split_words(spark: SparkSession, sep: str = "_", name: str = "split_words") -> str:
    """Register the Python splitting table function for lateral use in SQL."""
    spark.udtf.register(name, split_words_udtf(sep))
    return name


SPLIT_WORDS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
RETURNS TABLE (pos INT, word STRING, length INT)
RETURN SELECT pos, word, CAST(octet_length(encode(word, 'UTF-16BE')) / 2 AS INT) AS length
FROM (SELECT posexplode(CASE WHEN s RLIKE '^(?:{sep})+\\\\z' THEN array()
                             ELSE split(regexp_replace(s, '(?:{sep})+\\\\z', ''), '{sep}', -1) END) AS (pos, word))
"""


def register_split_words_sql(spark: SparkSession, sep: str = "_", name: str = "split_words") -> str:
    """Register the splitting table function as a SQL table function.

    Same rows as :func:`split_words_udtf`, but defined in SQL, so it runs inside
    the JVM with the rest of the query instead of calling Python per row.
    """
    pattern = re.escape(sep).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(SPLIT_WORDS_SQL.format(name=name, sep=pattern))
    return name


# ------------------------------------------------------------ aggregate

class AvgAccumulator:
    """The ``(sum, count)`` accumulator of a mean: create, accumulate, merge, result."""

    @staticmethod
    def create() -> list[float]:
        return [0.0, 0.0]

    @staticmethod
    def accumulate(acc: list[float], values: pd.Series) -> list[float]:
        return [acc[0] + float(values.sum()), acc[1] + float(values.count())]

    @staticmethod
    def merge(a: list[float], b: list[float]) -> list[float]:
        return [a[0] + b[0], a[1] + b[1]]

    @staticmethod
    def result(acc: list[float]) -> float | None:
        return acc[0] / acc[1] if acc[1] else None


KEYS_HELD = 1_000_000


def accumulate_tasks(df: DataFrame, key: str, value: str, keys_held: int = KEYS_HELD) -> DataFrame:
    """``(key, acc)``: one accumulator for every key and task of ``df``, made where the rows are read.

    A task that meets more than ``keys_held`` keys passes on what it has and starts again.
    """
    def run(batches):
        accs: dict = {}

        def passed_on():
            return pd.DataFrame({key: list(accs), "acc": list(accs.values())})

        for rows in batches:
            for k, values in rows.groupby(key, sort=False, dropna=False)[value]:
                k = None if pd.isna(k) else k
                accs[k] = AvgAccumulator.accumulate(accs.get(k) or AvgAccumulator.create(), values)
            if len(accs) > keys_held:
                yield passed_on()
                accs.clear()
        if accs:
            yield passed_on()

    return df.select(key, value).mapInPandas(run, f"{key} {df.schema[key].dataType.simpleString()}, acc array<double>")


@pandas_udf(DoubleType())
def avg_final(accs: pd.Series) -> float:
    acc = AvgAccumulator.create()
    for a in accs:
        acc = AvgAccumulator.merge(acc, list(a))
    return AvgAccumulator.result(acc)


@pandas_udf(DoubleType())
def avg_whole(values: pd.Series) -> float:
    return AvgAccumulator.result(AvgAccumulator.accumulate(AvgAccumulator.create(), values))


def register_avg(spark: SparkSession, name: str = "avg_temp") -> tuple[str, str]:
    """Register the mean as aggregate ``<name>(temperature)``, and its last step as ``<name>_merged(acc)``.

    In SQL the aggregate gets a whole group at once, which suits groups that fit in a task. :func:`aggregate_by_key`
    runs the same aggregate in two steps for groups of any size.
    """
    spark.udf.register(name, avg_whole)
    spark.udf.register(f"{name}_merged", avg_final)
    return name, f"{name}_merged"


def aggregate_by_key(df: DataFrame, name: str, key: str, value: str) -> DataFrame:
    """``(key, <name>)``: the registered aggregate ``name`` of ``value`` per ``key``.

    Every task keeps one accumulator per key while it reads, so at most keys times tasks rows are shuffled.
    """
    return accumulate_tasks(df, key, value).groupBy(key).agg(F.call_function(f"{name}_merged", "acc").alias(name))


# ------------------------------------------------------------ table aggregate

def top_k_udtf(k: int = 2):
    """A table aggregate: per partition key, the ``k`` largest values with their rank.

    Used with ``TABLE(t) PARTITION BY key``; keeps at most ``k`` values while
    rows stream through ``eval`` and emits them in ``terminate``. Equal values
    take separate ranks; nothing is padded.
    """

    @udtf(returnType="id string, temp double, rank int")
    class TopK:
        def __init__(self):
            self.key = None
            self.best: list[tuple[float, int]] = []

        def eval(self, row):
            self.key = row["id"]
            self.best.append((row["temperature"], -row["seq"]))
            self.best = sorted(self.best, reverse=True)[:k]

        def terminate(self):
            for i, (t, _) in enumerate(self.best):
                yield self.key, t, i + 1

    return TopK


def register_top_k(spark: SparkSession, k: int = 2, name: str = "top2") -> str:
    spark.udtf.register(name, top_k_udtf(k))
    return name


# ------------------------------------------------------------ per-task set-up

def start_task_log() -> tuple[logging.Logger, float]:
    """Set-up of a mapping task: a logger and the time it started."""
    log = logging.getLogger("tidewater.tasks")
    log.info("mapping starts")
    return log, time.monotonic()


def end_task_log(resource: tuple[logging.Logger, float]) -> None:
    """Tear-down of a mapping task, after success or failure."""
    log, started = resource
    log.info("mapping ended after %.3f s", time.monotonic() - started)


def map_with_task_context(df: DataFrame, columns: list[str], setup=None, teardown=None, fn=None) -> DataFrame:
    """Map rows in Arrow batches with one ``setup`` and one ``teardown`` per task.

    Adds ``task``, the index of the task (partition) that mapped the row. ``fn(batch, resource)`` may
    change a batch's values; ``resource`` is what ``setup`` returned.
    ``teardown`` runs in a ``finally`` block, so it also runs after a failure.
    """
    from pyspark import TaskContext

    def run(batches):
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx else 0
        resource = setup() if setup else None
        try:
            for pdf in batches:
                out = pdf[columns].copy()
                if fn:
                    out = fn(out, resource)
                out["task"] = task
                yield out
        finally:
            if teardown:
                teardown(resource)

    schema = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in columns) + ", task int"
    return df.select(*columns).mapInPandas(run, schema)
