"""Row-wise maps, filters, routing and the lateral split of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import split_fields, utf16_length
from tidewater.functions.parse import parse_columns


def line_length(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(seq, length)``: each line's length in UTF-16 code units."""
    return lines.select("seq", utf16_length(value).alias("length"))


def field_flatmap(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """``(seq, pos, field)``: one row per separated field of each line."""
    return lines.select("seq", F.posexplode(split_fields(value, sep)).alias("pos", "field"))


def prefix_filter(lines: DataFrame, prefix: str, value: str = "value") -> DataFrame:
    """Lines whose value starts with ``prefix`` exactly (``sensor_1`` also keeps ``sensor_10``)."""
    return lines.where(F.col(value).startswith(prefix))


def select_filter(readings: DataFrame, wanted: str, temp_name: str = "temp") -> DataFrame:
    """``(seq, id, temp)`` of the readings of one sensor id (exact match)."""
    return (readings.where(F.col("id") == F.lit(wanted))
            .select("seq", "id", F.col("temperature").alias(temp_name)))


SELECT_FILTER_SQL = "SELECT seq, id, temperature FROM {view} WHERE id = :wanted"


def sql_select_filter(spark: SparkSession, readings: DataFrame, wanted: str, view: str = "sensor") -> DataFrame:
    """The same selection written in SQL over a named view of the readings."""
    readings.createOrReplaceTempView(view)
    return spark.sql(SELECT_FILTER_SQL.format(view=view), args={"wanted": wanted})


def threshold_route(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Tag readings ``high`` (temperature > threshold) or ``low`` (the rest; NaN is low).

    Rows with a null temperature belong to neither output and are left out.
    Spark orders NaN above every number, so NaN is tested explicitly.
    """
    t = F.col("temperature")
    return (readings.where(t.isNotNull())
            .withColumn("output", F.when(~F.isnan(t) & (t > F.lit(threshold)), "high").otherwise("low")))


def split_outputs(tagged: DataFrame):
    """The main (``high``) and side (``low``) outputs of :func:`threshold_route`."""
    return (tagged.where(F.col("output") == "high"), tagged.where(F.col("output") == "low"))


def lateral_split(readings: DataFrame, sep: str = "_") -> DataFrame:
    """Inner lateral join of each reading with the parts of its id.

    ``(seq, id, ts, pos, word, length)``; ``length`` counts UTF-16 code units.
    """
    parts = readings.where(F.col("id").isNotNull()).select(
        "seq", "id", "ts", F.posexplode(split_fields("id", sep)).alias("pos", "word"))
    return parts.withColumn("length", utf16_length("word"))


def table_view(readings: DataFrame) -> DataFrame:
    """Readings as a table: ``temperature`` renamed ``temp`` and an event-time column ``rt``."""
    return readings.select("seq", "id", "ts", F.col("temperature").alias("temp"),
                           F.timestamp_seconds("ts").alias("rt"))


def with_processing_time(readings: DataFrame, clock: str | None = "pt") -> DataFrame:
    """Attach the processing time: the recorded arrival clock, or the current time."""
    pt = F.col(clock) if clock else F.current_timestamp()
    return readings.select("seq", "id", "ts", "temperature", pt.alias("pt"))


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line with its parse result: ``seq, status, id, ts, temperature, raw``.

    ``status`` is ``ok`` or ``rejected``; ``raw`` keeps the line only when rejected.
    """
    p = parse_columns(lines, value, keep=("seq",))
    return p.select("seq", F.when(F.col("ok"), "ok").otherwise("rejected").alias("status"),
                    "id", "ts", "temperature", F.when(~F.col("ok"), F.col("_raw")).alias("raw"))


def accepted(parsed: DataFrame) -> DataFrame:
    """Typed readings ``(seq, id, ts, temperature)`` from :func:`parse_lines`."""
    return parsed.where(F.col("status") == "ok").select("seq", "id", "ts", "temperature")


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine ``(seq, raw)`` from :func:`parse_lines`."""
    return parsed.where(F.col("status") == "rejected").select("seq", "raw")
