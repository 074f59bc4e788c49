"""The canonical readings frame: ``seq, id, ts, temperature`` (+ optional ``pt``).

``seq`` is the arrival order. A DataFrame has no order of its own, so every
operator that depends on arrival order sorts or partitions by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def readings(spark: SparkSession, folder: str, columns=("seq", "id", "ts", "temperature")) -> DataFrame:
    """The stored ``sensor_readings`` table, pruned to ``columns``."""
    return read_table(spark, folder, "sensor_readings").select(*columns)


def valid_readings(df: DataFrame) -> DataFrame:
    """Readings with an id, an event time and a real (non-NaN) temperature.

    Ids are kept exactly as written: case and surrounding spaces make different keys.
    """
    return df.where(F.col("id").isNotNull() & F.col("ts").isNotNull()
                    & F.col("temperature").isNotNull() & ~F.isnan("temperature"))


def events_as_readings(events: DataFrame, *needed: str) -> DataFrame:
    """Map a generic ``events`` table onto readings.

    ``seq = event_id``, ``id = 'sensor_' || user_id``, ``temperature = value`` and
    ``ts`` = event time in epoch seconds (UTC). Rows with a null in one of the ``needed``
    columns are left out, and no others.
    """
    for column in needed:  # not dropna(), which would also drop NaN
        events = events.where(F.col(column).isNotNull())
    out = (events
           .select(F.col("event_id").alias("seq"),
                   F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
                   F.unix_seconds(F.col("ts").cast("timestamp")).alias("ts"),
                   F.col("value").alias("temperature")))
    return out
