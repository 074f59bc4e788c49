"""The operators applied to a folder of Parquet tables.

Every job takes ``(spark, folder)`` and returns one row per document or page.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (bpe, collocations, exact_dedup, language, maxent_lm, merkle, mixing, quality_ranker,
                           quality_trees, simhash, token_counts, topk_search, url_filter)
from tidewater.llm.store import saved
from tidewater.sources.tables import read_table

MIX_WEIGHTS = [3, 1, 2]
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one word for word, and which of them stays?"""
    return exact_dedup.new_index(spark).add(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words does each document give to a mix of the sources by weight?"""
    docs = read_table(spark, folder, "documents")
    sizes = saved(docs.select("doc_id", "source", mixing.word_count().alias("size")), "mix-sizes")
    return mixing.mixed_copies(sizes, MIX_WEIGHTS, size=F.col("size")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-duplicates by SimHash?"""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)


def byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has each document, with digests of its ids and of what they decode to?"""
    return bpe.encoding_digests(read_table(spark, folder, "documents"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each document, and which ones pass?"""
    return quality_ranker.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents keep to the limits and look good to the trees?"""
    return quality_trees.judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has each document, and which ones pass a context of 1024?"""
    counted = token_counts.token_counts(read_table(spark, folder, "documents"),
                                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document in?"""
    return language.languages_of(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document under a model of the others?"""
    return maxent_lm.text_scores(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by their URL?"""
    return url_filter.judged_urls(read_table(spark, folder, "pages"), URL_RULES)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Which digest stands for all documents, and does each one still lead to it?

    To show that a change is found, one document in three is checked with its capitals A-Z made small.
    """
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = merkle.row_digest(*row, F.col("text"))
    leaves = read_table(spark, folder, "documents").select(
        "doc_id", "lang", leaf.alias("leaf"),
        F.when(changed, merkle.row_digest(*row, small)).otherwise(leaf).alias("checked"))
    proven = merkle.proofs(leaves, "leaf", "lang", ["doc_id"])
    return proven.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"),
                         merkle.folded(F.col("checked")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which five vectors score highest for every fiftieth one?"""
    return topk_search.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Which phrases of two or three words does each language use more often than chance?"""
    return collocations.collocations(read_table(spark, folder, "documents"), longest=3, least=10, top=2000, covered=50)
