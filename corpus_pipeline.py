"""From raw documents to token ids: a training corpus in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before left, and the folder of
tables for anything else it reads. All but the last return documents with their columns unchanged.
``run`` applies the stages to the ``documents`` table and writes every result as Parquet before
the next stage reads it, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, exact_dedup, mixing, quality_ranker, simhash
from tidewater.llm.store import saved
from tidewater.sources.tables import read_table

SOURCE_WEIGHTS = [3, 1, 2]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranker lets pass."""
    return quality_ranker.passing(docs, read_table(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for every distinct text."""
    return exact_dedup.distinct_texts(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document from every group of near-duplicates."""
    return simhash.one_per_group(docs, shingle=3, max_bits=3)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the mix; some are left out, some come twice."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encoded(docs, ranks).select("doc_id", F.size("ids").alias("n_tokens"), "ids",
                                           F.col("decoded").cast("string").alias("decoded"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near-duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus")
    return docs
