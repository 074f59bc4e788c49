"""Tables from literal records, with list position as the arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import READINGS_DDL


def from_records(spark: SparkSession, records, schema: str) -> DataFrame:
    """A DataFrame of ``records`` (tuples in ``schema`` order) with ``seq`` = 1-based position."""
    rows = [(i + 1, *r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, f"seq bigint, {schema}")


def from_values(spark: SparkSession, values, type_: str = "int") -> DataFrame:
    """A one-column table ``value`` from scalars, with ``seq`` = 1-based position."""
    return from_records(spark, [(v,) for v in values], f"value {type_}")


def readings_from_records(spark: SparkSession, records) -> DataFrame:
    """Readings ``(seq, id, ts, temperature)`` from ``(id, ts, temperature)`` tuples."""
    return from_records(spark, records, ", ".join(READINGS_DDL.split(", ")[1:4]))
