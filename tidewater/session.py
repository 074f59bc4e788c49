"""Session defaults and scratch-space lookup."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or get) a session with the settings the operators rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators need to an existing session.

    Event times are epoch seconds turned into UTC timestamps, so the session time
    zone is pinned to UTC. Stateful streaming operators need the RocksDB state store.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    except Exception:  # a session with active streams cannot change its provider
        pass
    return spark


ROWS_PER_TASK = 500_000


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Change session settings for the time of a ``with`` block."""
    old = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def shuffles_for(spark: SparkSession, rows: int):
    """In this ``with`` block, shuffles of ``rows`` rows give a task about ``ROWS_PER_TASK`` of them, or fewer."""
    name = "spark.sql.shuffle.partitions"
    return settings(spark, {name: str(max(int(spark.conf.get(name)), -(-rows // ROWS_PER_TASK)))})


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Jobs that run Python on executors (pandas functions, table functions,
    stateful stream processors) call this once per session; it zips the
    package into the checkpoint root and adds it with ``addPyFile``.
    """
    import io
    import zipfile

    from pyspark import cloudpickle

    import tidewater.functions.udfs as udfs_module

    # Code that runs in Python workers is also sent by value, for runners
    # that do not see files added with addPyFile.
    cloudpickle.register_pickle_by_value(udfs_module)
    sc = spark.sparkContext
    key = f"{sc.applicationId}"
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    # Written to the shared checkpoint root through Hadoop's file system API, so
    # the archive never lives in a machine-local folder.
    archive = f"{scratch_dir(spark, 'python')}/tidewater.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint
    directory). Only a local-mode session without the setting gets a fresh
    temporary folder; a cluster session without it is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back.

    The result no longer depends on the plan or the executors that made it, so a lost
    executor costs a re-read instead of a recomputation.
    """
    path = scratch_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of ``path`` on any Hadoop-supported file system (empty if absent)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
