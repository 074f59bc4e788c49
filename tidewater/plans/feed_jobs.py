"""Jobs over the raw ``sensor_feed`` lines (``id,ts,temperature`` text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import transforms
from tidewater.plans.sql_text import parsed_feed_sql, split_fields_sql, utf16_length_sql
from tidewater.session import scratch_dir
from tidewater.sinks.files import read_csv, write_csv, write_parquet
from tidewater.sources.tables import read_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_feed").select("seq", "value")


def line_length(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed line's length in UTF-16 code units."""
    return transforms.line_length(_feed(spark, folder))


def field_flatmap(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comma-separated field of each feed line."""
    return transforms.field_flatmap(_feed(spark, folder))


def prefix_filter(spark: SparkSession, folder: str, prefix: str = "sensor_1") -> DataFrame:
    """Feed lines starting with ``sensor_1`` (which includes ``sensor_10`` and so on)."""
    return transforms.prefix_filter(_feed(spark, folder), prefix)


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the feed lines that form a valid record.

    Rejected lines go to a reject output (``seq``, ``raw``) written beside the
    accepted rows; the accepted rows are returned.
    """
    return transforms.accepted(_write_parsed(spark, folder, "parse_readings")[0])


def _write_parsed(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, int]:
    """Parse the feed in one pass and write it to two folders, ``status=ok`` and ``status=rejected``.

    Returns what was written and the number of lines read.
    """
    out = scratch_dir(spark, job) + "/lines"
    seen = Observation()
    parsed = transforms.parse_lines(_feed(spark, folder))
    write_parquet(parsed.observe(seen, F.count(F.lit(1)).alias("lines")), out, partition_by="status")
    return spark.read.schema(parsed.schema).parquet(out), seen.get["lines"]


def feed_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line as a typed reading or a quarantined line, written as two outputs.

    The job checks that accepted plus rejected equals the lines read and returns both
    outputs read back, one row per line.
    """
    written, lines = _write_parsed(spark, folder, "feed_parse_quarantine")
    if written.count() != lines:
        raise RuntimeError(f"accepted plus rejected differs from the {lines} lines read")
    ok = F.col("status") == "ok"
    return written.select("seq", "status", "id", "ts", "temperature", F.when(~ok, F.col("raw")).alias("raw"))


def sensor_csv_export(spark: SparkSession, folder: str, wanted: str = "sensor_1") -> DataFrame:
    """File job: feed lines as CSV source, keep one sensor's id and temperature, write headerless CSV."""
    # A record of ``wanted`` starts with "wanted,": a cheap test on the raw line
    # that the Parquet scan can use before any line is parsed.
    lines = _feed(spark, folder).where(F.col("value").startswith(f"{wanted},"))
    records = transforms.accepted(transforms.parse_lines(lines))
    result = records.where(F.col("id") == F.lit(wanted)).select("id", "temperature")
    out = scratch_dir(spark, "sensor_csv_export")
    write_csv(result, f"{out}/out", columns=["id", "temperature"])
    return read_csv(spark, f"{out}/out", "id STRING, temperature DOUBLE")


# ------------------------------------------------------------ result SQL

LINE_LENGTH_SQL = f"SELECT seq, {utf16_length_sql('value')} AS length FROM sensor_feed"

FIELD_FLATMAP_SQL = f"""
WITH s AS (SELECT seq, {split_fields_sql('value', ',')} AS f FROM sensor_feed)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, f[i] AS field FROM s, range(1, len(f) + 1) AS t(i)
"""

PREFIX_FILTER_SQL = "SELECT seq, value FROM sensor_feed WHERE starts_with(value, 'sensor_1')"

PARSE_READINGS_SQL = f"""
SELECT seq, id, ts, temperature FROM ({parsed_feed_sql('sensor_feed')}) WHERE ok
"""

FEED_PARSE_QUARANTINE_SQL = f"""
SELECT seq, CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status, id, ts, temperature,
       CASE WHEN ok THEN NULL ELSE raw END AS raw
FROM ({parsed_feed_sql('sensor_feed')})
"""

SENSOR_CSV_EXPORT_SQL = f"""
SELECT id, temperature FROM ({parsed_feed_sql('sensor_feed')}) WHERE ok AND id = 'sensor_1'
"""
