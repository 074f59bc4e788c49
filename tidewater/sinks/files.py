"""File sinks: Parquet tables and headerless CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def _csv_options(writer):
    # Spark's CSV writer trims values by default; ids keep their spaces here.
    return (writer.option("header", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false"))


class UpdatingResultError(ValueError):
    """A grouped result, whose rows change as input arrives, was sent to an append-only sink."""


def is_grouped(df: DataFrame) -> bool:
    """Whether an aggregation takes part in ``df``."""
    return "Aggregate [" in df._jdf.queryExecution().analyzed().toString()


def write_csv(df: DataFrame, path: str, columns=None, mode: str = "append") -> None:
    """Write rows as a headerless CSV folder; ``columns`` renames by position.

    Refuses grouped results, as the stream writer does.
    """
    if df.isStreaming:
        raise ValueError("use csv_stream_writer for a streaming DataFrame")
    if is_grouped(df):
        raise UpdatingResultError("a headerless CSV folder only takes rows that never change")
    out = df.toDF(*columns) if columns else df
    _csv_options(out.write.mode(mode)).csv(path)


def csv_stream_writer(df: DataFrame, path: str, checkpoint: str, columns=None) -> DataStreamWriter:
    """An append-only, exactly-once CSV stream writer (file sink with a commit log).

    Spark refuses to start it on an updating result (an aggregation without a
    watermark), which is the behaviour an append-only sink needs.
    """
    out = df.toDF(*columns) if columns else df
    return _csv_options(out.writeStream.format("csv").outputMode("append")
                        .option("path", path).option("checkpointLocation", checkpoint))


def read_csv(spark: SparkSession, path: str, schema: str):
    """Read a headerless CSV folder with a declared schema (no inference)."""
    return (spark.read.schema(schema).option("header", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE").csv(path))
