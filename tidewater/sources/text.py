"""Text-line sources: files read as one record per line, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value string"


def _strip_cr(df: DataFrame) -> DataFrame:
    # Lines are cut at "\n" only; a "\r" directly before it belongs to the line
    # ending. A "\r" elsewhere stays part of the line.
    return df.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under ``path`` as ``value STRING``, one row per line."""
    return _strip_cr(spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(path))


def stream_text_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of files that land in ``landing_dir`` (each file read once)."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _strip_cr(reader.text(landing_dir))
