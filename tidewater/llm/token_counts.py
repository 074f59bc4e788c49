"""Token counts of whole texts, kept in a cache of digests.

The cache holds one row per distinct text and tokenizer version. Documents are joined to it by
the digest of their text; only texts that are not there yet are encoded, once each, and
appended.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bpe import text_slabs
from tidewater.llm.exact_dedup import text_digest
from tidewater.llm.store import saved
from tidewater.llm.words import SLAB, small_batches
from tidewater.session import path_exists, scratch_dir, ship_package

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def divisible(config: dict) -> bool:
    """Whether a text may be cut before white space without changing its tokens.

    True for byte-level vocabularies whose added tokens neither contain nor swallow white space.
    """
    split = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not config.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or any(c.isspace() for c in t["content"]) for t in added))


@lru_cache(maxsize=2)
def counter(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, from the contents of a ``.json`` or ``.model`` file."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cut = divisible(json.loads(model))

    def count(texts: list[str]) -> list[int]:
        counts = [0] * len(texts)
        group: list[tuple[int, str]] = []
        held = 0

        def flush() -> None:
            for (i, _), found in zip(group, tokenizer.encode_batch_fast([t for _, t in group],
                                                                       add_special_tokens=False)):
                counts[i] += len(found)
            group.clear()

        for i, text in enumerate(texts):
            for part in text_slabs(text) if cut else [text]:
                group.append((i, part))
                held += len(part)
                if held >= SLAB:
                    flush()
                    held = 0
        flush()
        return counts

    return count


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str | None = None) -> DataFrame:
    """Tokens of every text, as the tokenizer's own library counts them.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin, end or
    other added tokens; a null text counts as empty. ``tokenizer_path`` is a ``.json`` file (tokenizers) or a
    ``.model`` file (sentencepiece), read on the driver. ``cache_path`` names a cache to use and extend; by
    default a new one is made. The cache depends on the file's contents, not on its name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    version, kind = hashlib.sha256(model).hexdigest(), os.path.splitext(tokenizer_path)[1]
    shared = spark.sparkContext.broadcast(model)  # a vocabulary of a few MB
    cache_path = cache_path or scratch_dir(spark, "token-counts") + "/cache"
    if not path_exists(spark, cache_path):
        spark.createDataFrame([], CACHE_SCHEMA).write.parquet(cache_path)

    def stored() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
                .filter(F.col("tokenizer") == version).select("digest", "n_tokens"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value, kind)
        for part in small_batches(parts):
            counts = count(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("digest"), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["digest", "tokenizer", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", text_digest().alias("digest"), F.octet_length(text).alias("n_bytes")),
                 "token-digests")
    # Copies are combined before the shuffle, so each distinct text moves about once.
    texts = docs.select(text_digest().alias("digest"), text.alias("text")).dropDuplicates(["digest"])
    texts.join(stored(), "digest", "left_anti").mapInArrow(batches, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    # Jobs that share a cache may have stored the same text at the same time.
    return rows.join(stored().dropDuplicates(["digest"]), "digest").select("doc_id", F.col("n_bytes").cast("bigint"), "n_tokens")
