"""Search-index sink: one document per reading, all fields as text.

The document id is the reading's ``seq``, so a replay overwrites documents
instead of adding copies. With a ``client_factory`` (an object with
``bulk(index, docs)`` taking ``(doc_id, source)`` pairs), each partition sends
bulk requests; without one, the index is kept as a keyed Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import decimal_text
from tidewater.sinks.keyed_table import merge_rows

BULK = 500


def reading_documents(readings: DataFrame) -> DataFrame:
    """``(doc_id, id, temp, ts)`` as strings."""
    return readings.select(F.col("seq").cast("string").alias("doc_id"), F.col("id"),
                           decimal_text("temperature").alias("temp"), F.col("ts").cast("string").alias("ts"))


def _bulk_writer(index: str, client_factory):
    def write(rows):
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append((r["doc_id"], {"id": r["id"], "temp": r["temp"], "ts": r["ts"]}))
                if len(batch) >= BULK:
                    client.bulk(index, batch)
                    batch = []
            if batch:
                client.bulk(index, batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()
    return write


def index_documents(spark: SparkSession, docs: DataFrame, index: str, client_factory=None,
                    table_path: str | None = None) -> DataFrame | None:
    """Send ``docs`` to ``index`` in bulk; returns the index table when table-backed."""
    if client_factory is not None:
        docs.foreachPartition(_bulk_writer(index, client_factory))
        return None
    if table_path is None:
        raise ValueError("give a client factory or a table path")
    return merge_rows(spark, docs.withColumn("index", F.lit(index)), table_path, ["index", "doc_id"]) \
        .where(F.col("index") == index).select("doc_id", "id", "temp", "ts")
