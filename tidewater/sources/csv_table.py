"""Headerless CSV files registered as typed, named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_CSV_SCHEMA = "id STRING, timestamp BIGINT, temperature DOUBLE"


def register_csv_table(spark: SparkSession, path: str, name: str, schema: str = READINGS_CSV_SCHEMA,
                       streaming: bool = False) -> DataFrame:
    """Register the headerless CSV files under ``path`` as table ``name``.

    The schema is declared, never inferred. Values keep their surrounding
    spaces; ``NaN`` reads as a double NaN. Returns ``spark.table(name)``.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.schema(schema).option("header", "false")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("nanValue", "NaN").option("mode", "PERMISSIVE").csv(path))
    df.createOrReplaceTempView(name)
    return spark.table(name)
