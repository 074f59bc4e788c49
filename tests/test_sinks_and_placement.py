"""Sinks (idempotent writes, JDBC upsert, injected clients) and row placement laws."""

import json
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tidewater.operators import partitioning
from tidewater.sinks import  search
from tidewater.sinks.keyed_table import merge_rows, read_rows, write_rows


@pytest.fixture(scope="module")
def rows(spark):
    data = [(i, f"s{i % 7}" if i % 11 else None, float(i % 13)) for i in range(5000)]
    return spark.createDataFrame(data, "seq long, id string, temperature double")


def test_key_placement(rows):
    out = partitioning.with_partition_index(partitioning.by_key(rows, 16, "id"))
    parts = out.groupBy("id").agg(F.countDistinct("part").alias("n"), F.min("part"), F.max("part"))
    assert all(r["n"] == 1 for r in parts.collect())
    assert out.count() == rows.count()


def test_pseudo_random_placement_is_repeatable(rows):
    a = partitioning.with_partition_index(partitioning.pseudo_random(rows, 16, 42))
    b = partitioning.with_partition_index(partitioning.pseudo_random(rows, 16, 42))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where("part < 0 OR part >= 16").count() == 0


def test_round_robin_is_even(rows):
    out = partitioning.with_partition_index(partitioning.round_robin(rows, 16))
    m = rows.rdd.getNumPartitions()
    sizes = [r["count"] for r in out.groupBy("part").count().collect()]
    n = rows.count()
    assert len(sizes) == 16 and all(n // 16 - m <= s <= -(-n // 16) + m for s in sizes)


def test_single_partition(rows):
    out = partitioning.single(rows)
    assert out.rdd.getNumPartitions() == 1
    assert partitioning.with_partition_index(out).where("part <> 0").count() == 0


def test_task_context_map_runs_setup_and_teardown_once_per_task(spark, rows):
    from tidewater.functions.udfs import map_with_task_context
    from tidewater.session import ship_package

    ship_package(spark)
    log_dir = tempfile.mkdtemp(prefix="task-log-")

    def setup():
        from pyspark import TaskContext
        return os.path.join(log_dir, f"task-{TaskContext.get().partitionId()}")

    def teardown(path):
        with open(path, "a") as f:
            f.write("closed\n")

    out = map_with_task_context(rows.repartition(5), ["seq", "id"], setup, teardown)
    got = out.collect()
    assert len(got) == rows.count() and {r["task"] for r in got} <= set(range(5))
    logs = sorted(os.listdir(log_dir))
    assert len(logs) == 5
    assert all(open(os.path.join(log_dir, p)).read() == "closed\n" for p in logs)


def test_keyed_table_merge_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "hash")
    a = spark.createDataFrame([("x", "1.0"), ("y", "2.0")], "field string, value string")
    b = spark.createDataFrame([("y", "3.0"), ("z", "4.0")], "field string, value string")
    merge_rows(spark, a, path, ["field"])
    once = sorted(merge_rows(spark, b, path, ["field"]).collect())
    twice = sorted(merge_rows(spark, b, path, ["field"]).collect())
    assert once == twice == [("x", "1.0"), ("y", "3.0"), ("z", "4.0")]


def _fields(spark, values):
    return spark.createDataFrame(list(values.items()), "field string, value string")


def _table(spark, path):
    return {r.field: r.value for r in read_rows(spark, path, ["field"]).collect()}


def test_keyed_table_survives_cut_off_and_repeated_writes(spark, tmp_path):
    path = str(tmp_path / "hash")
    write_rows(spark, _fields(spark, {"x": "1", "y": "1"}), path, ["field"], "first")
    # What a write leaves that was cut off: some rows, but no mark of completion.
    write_rows(spark, _fields(spark, {"x": "2", "z": "2"}), path, ["field"], "second")
    (cut_off,) = (tmp_path / "hash").glob("write=*-second")
    (cut_off / "_SUCCESS").unlink()
    assert _table(spark, path) == {"x": "1", "y": "1"}
    write_rows(spark, _fields(spark, {"x": "2", "z": "2"}), path, ["field"], "second")
    write_rows(spark, _fields(spark, {"z": "3"}), path, ["field"], "third")
    write_rows(spark, _fields(spark, {"x": "2", "z": "2"}), path, ["field"], "second")
    assert _table(spark, path) == {"x": "2", "y": "1", "z": "3"}


def test_keyed_table_merges_its_writes_and_removes_old_ones(spark, tmp_path):
    path, expected = str(tmp_path / "hash"), {}
    for n in range(25):
        values = {f"f{n % 7}": str(n), f"g{n}": str(n)}
        expected |= values
        write_rows(spark, _fields(spark, values), path, ["field"], f"batch{n}")
        if n == 11:  # a write that never ended does not stop the merging
            (tmp_path / "hash" / "write=000000000012-lost").mkdir()
    assert _table(spark, path) == expected
    written = [p.name for p in (tmp_path / "hash").iterdir()]
    assert len([w for w in written if w.startswith("merged=")]) <= 2 and len(written) < 20
    only = spark.read.parquet(str(next((tmp_path / "hash").glob("write=*-batch24"))))
    assert only.count() == 2  # a write holds its own keys only


def test_writers_that_overlap_lose_nothing(spark, tmp_path):
    path = str(tmp_path / "hash")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: write_rows(spark, _fields(spark, {f"k{n}": str(n)}), path, ["field"]), range(20)))
    assert _table(spark, path) == {f"k{n}": str(n) for n in range(20)}


class FileHashClient:
    """A stand-in key-value client made up for the test: appends each hset call to a file."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


def test_search_documents_use_seq_as_id(spark, tmp_path):
    readings = spark.createDataFrame([(7, "a", 1, 35.8), (8, "a", 2, 30.0)],
                                     "seq long, id string, ts long, temperature double")
    docs = search.reading_documents(readings)
    path = str(tmp_path / "index")
    search.index_documents(spark, docs, "sensor", table_path=path)
    again = search.index_documents(spark, docs, "sensor", table_path=path)
    assert sorted(tuple(r) for r in again.collect()) == [("7", "a", "35.8", "1"), ("8", "a", "30.0", "2")]
