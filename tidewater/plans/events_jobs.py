"""Jobs over a generic ``events`` table mapped onto readings.

``seq = event_id``, ``id = 'sensor_' || user_id``, ``temperature = value`` and
``ts`` is the event time in epoch seconds (UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import alerts, lateness, windows
from tidewater.plans.sql_text import rising_alert_sql
from tidewater.session import configure
from tidewater.sources.readings import events_as_readings
from tidewater.sources.tables import read_table


# ``event_id`` may repeat. Rows of one sensor with the same id are ordered by
# time, then value; rows equal in all of these are interchangeable.
ARRIVAL = ("seq", "ts", "temperature")


def _events(spark: SparkSession, folder: str, *needed: str) -> DataFrame:
    configure(spark)
    return events_as_readings(read_table(spark, folder, "events"), *needed)


def events_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that jumped by 10 or more between consecutive events, with or without a time."""
    return alerts.jump_alerts(_events(spark, folder, "user_id", "value"), 10.0, order=ARRIVAL)


def events_session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per sensor with a 6-hour gap, over all events with a time."""
    return windows.sessions(_events(spark, folder, "user_id", "ts"), 21_600)


def events_rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Rising alerts with a 12-hour interval on event time."""
    return (alerts.rising_alerts(_events(spark, folder, "user_id", "value", "ts"), "ts", 43_200, order=ARRIVAL)
            .select("id", F.col("fire_at").alias("fire_ts"), F.lit(43_200_000).cast("bigint").alias("interval_ms")))


def lateness_classes(readings: DataFrame, size: int = 86_400, delay: int = 3_600,
                     lateness_s: int = 43_200) -> DataFrame:
    """``(seq, id, t, window_end, class)`` for daily windows, 1-hour delay, 12-hour lateness.

    ``seq`` may repeat. Readings that share one arrived together: they see the same watermark,
    which none of them has moved.
    """
    arrivals = readings.groupBy("seq").agg(F.max("ts").alias("ts"))
    marks = lateness.with_watermark_column(arrivals, delay).select("seq", "wm")
    c = lateness.window_classes(readings.join(marks, "seq"), size, lateness_s)
    return c.select("seq", "id", F.col("ts").alias("t"), "window_end", "class")


# ------------------------------------------------------------ result SQL

_EVENTS_CTE = """ev0 AS (
  SELECT event_id AS seq, 'sensor_' || CAST(user_id AS VARCHAR) AS id, epoch_us(ts) // 1000000 AS ts,
         value AS temperature
  FROM events WHERE user_id IS NOT NULL),
ev AS (SELECT * FROM ev0 WHERE temperature IS NOT NULL AND ts IS NOT NULL)"""

EVENTS_JUMP_ALERT_SQL = f"""
WITH {_EVENTS_CTE},
p AS (SELECT id, seq, lag(temperature) OVER (PARTITION BY id ORDER BY seq, ts NULLS FIRST, temperature) AS prev_temp,
             temperature AS temp
      FROM ev0 WHERE temperature IS NOT NULL)
SELECT id, seq, prev_temp, temp FROM p WHERE abs(temp - prev_temp) >= 10.0 AND NOT isnan(temp - prev_temp)
"""

EVENTS_SESSION_COUNT_SQL = f"""
WITH {_EVENTS_CTE},
g AS (SELECT id, ts, seq, temperature, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq, temperature) AS prev_ts
      FROM ev0 WHERE ts IS NOT NULL),
s AS (SELECT id, ts, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 21600 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY id ORDER BY ts, seq, temperature ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
      FROM g)
SELECT id, min(ts) AS session_start, max(ts) + 21600 AS session_end, count(*) AS cnt FROM s GROUP BY id, n
"""

EVENTS_RISING_ALERT_SQL = f"""
SELECT id, fire_at AS fire_ts, CAST(43200000 AS BIGINT) AS interval_ms FROM ({rising_alert_sql(
    f"WITH {_EVENTS_CTE} SELECT id, seq, ts AS c, temperature AS x FROM ev", "seq, c, x", 43_200)})
"""
