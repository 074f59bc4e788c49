"""Jobs over free text: word counts on ``text_lines`` and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import aggregates
from tidewater.plans.sql_text import split_fields_sql
from tidewater.sources.tables import read_table


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return aggregates.word_count(read_table(spark, folder, "text_lines").select("value"))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every word occurrence, how often the word has been seen so far."""
    return aggregates.running_word_count(read_table(spark, folder, "text_lines").select("seq", "value"))


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the document collection (lines first, then spaces)."""
    return aggregates.document_word_count(read_table(spark, folder, "documents").select("text"))


# ------------------------------------------------------------ result SQL

_WORDS = split_fields_sql("value", " ")

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WORDS}) AS word FROM text_lines) GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH w AS (SELECT seq, {_WORDS} AS ws FROM text_lines),
o AS (SELECT seq, CAST(i - 1 AS INTEGER) AS pos, ws[i] AS word FROM w, range(1, len(ws) + 1) AS t(i))
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS count FROM o
"""

DOCUMENT_WORD_COUNT_SQL = f"""
WITH lines AS (SELECT unnest(str_split(text, chr(10))) AS value FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM (SELECT unnest({_WORDS}) AS word FROM lines) GROUP BY word
"""
