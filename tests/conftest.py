import datetime
import math
import os
import sys
import tempfile
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from tidewater.session import configure

    ckpt = tempfile.mkdtemp(prefix="tidewater-tests-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    configure(s)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


TABLES = ["sensor_readings", "sensor_feed", "sensor_topic", "text_lines", "map_edits", "sensor_temp",
          "events", "documents"]


def duck(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0 if digits is not None else v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_bag(rows, digits=None):
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def _close(u, v, rel):
    if isinstance(u, float) and isinstance(v, float):
        return math.isclose(u, v, rel_tol=rel, abs_tol=1e-12)
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(x, y, rel) for x, y in zip(u, v))
    return u == v


def assert_same_rows(actual, expected, rel=1e-9):
    """Multiset equality; floats match within ``rel`` (the last bits may differ with summation order)."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"

    def key(r):
        return repr(tuple(_norm(x, 3) for x in r))

    a, e = sorted(a, key=key), sorted(e, key=key)
    for x, y in zip(a, e):
        assert _close(x, y, rel), (x, y)
