"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and sorted by the
text's SHA-256 digest. New documents are reduced to one row per digest first, so a
text that fills a third of the corpus costs a few rows per task; those rows are
anti-joined with the index bucket by bucket and the unseen ones are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import saved
from tidewater.session import scratch_dir

INDEX_SCHEMA = "digest binary, keep_id bigint, batch string"
_LOWEST = -(1 << 63)


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the unchanged text in UTF-8; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


class DigestIndex:
    """Texts seen so far, kept at ``path``.

    ``path`` may hold an index written earlier, by this or another session; it must have
    been made with the same number of ``buckets``. More buckets suit larger indexes; the
    default is the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark = spark
        self.name = f"text_digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.name} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
        self.path, self.buckets = path, buckets

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Add ``docs`` and say for each of its rows whether it stays.

        Returns one row per input row: ``doc_id``, ``keep_id`` (the row that stays for this
        text), ``group_size`` (rows of ``docs`` with this text), ``kept`` and
        ``text_sha256``. Of equal texts the largest ``doc_id`` stays, unless an earlier
        batch already holds the text: then its row stays and none of this batch.
        Of rows that share both text and ``doc_id`` one stays; a null ``doc_id`` stays only if
        no row with the same text has an id. An empty frame gives an empty result.

        ``batch`` names these documents. Adding them again under the same name, after a failure for example, gives the
        same result as the first time. One batch is added at a time.
        """
        batch = batch or uuid.uuid4().hex
        rows = saved(docs.select("doc_id", text_digest().alias("digest"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
        texts = saved(rows.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"),
            F.max_by("row", F.coalesce("doc_id", F.lit(_LOWEST))).alias("keep_row"),
            F.count("*").alias("group_size")), "digest-groups")
        unseen = texts.join(self.table().select("digest"), "digest", "left_anti")
        (unseen.select("digest", "keep_id", F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest")
         .write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.name))
        stored = saved(texts.select("digest", "keep_row", "group_size").join(self.table(), "digest"), "digest-decisions")
        mine = (F.col("batch") == batch) & (F.col("keep_row") == F.col("row"))
        return rows.join(stored, "digest").select(
            "doc_id", "keep_id", "group_size", mine.alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new scratch folder."""
    return DigestIndex(spark, scratch_dir(spark, "digest-index") + "/table")


def row_key() -> Column:
    """``doc_id`` as a join key that is never null."""
    return F.coalesce(F.col("doc_id").cast("string"), F.lit(""))


def matching_rows(docs: DataFrame, stays: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id and text digest are in ``stays`` (``row_key``, ``digest``).

    Rows that repeat both id and text come back once.
    """
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"), text_digest().alias("digest"))
    # Repeats meet on the keys of the join, so dropping them needs no further shuffle.
    return rows.join(stays, ["row_key", "digest"], "left_semi").dropDuplicates(["row_key", "digest"]).select("doc.*")


def distinct_texts(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay after deduplication."""
    kept = (index or new_index(docs.sparkSession)).add(docs).filter("kept")
    return matching_rows(docs, kept.select(row_key().alias("row_key"), F.unhex("text_sha256").alias("digest")))
