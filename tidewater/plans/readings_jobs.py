"""Jobs over the typed ``sensor_readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import aggregates, alerts, lateness, partitioning, stateful, transforms, windows
from tidewater.session import configure, scratch_dir
from tidewater.sinks.files import write_parquet
from tidewater.plans.sql_text import rising_alert_sql
from tidewater.sources.readings import readings, valid_readings

CORE = ("seq", "id", "ts", "temperature")


def _valid(spark: SparkSession, folder: str, columns=CORE) -> DataFrame:
    return valid_readings(readings(spark, folder, columns))


# ------------------------------------------------------------ running aggregates

def running_max_reading(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, the whole hottest reading of its sensor so far."""
    return aggregates.running_max_reading(_valid(spark, folder))


def running_max_first_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum temperature with the ts of the sensor's first reading."""
    return aggregates.running_max_first_fields(_valid(spark, folder))


def running_max_latest_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum temperature with the current reading's ts."""
    return aggregates.running_max_latest_ts(_valid(spark, folder))


def group_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean temperature per sensor."""
    return aggregates.group_count_avg(_valid(spark, folder, ("id", "ts", "temperature")))


def group_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The per-sensor count and mean as a log of added and withdrawn rows."""
    return aggregates.group_changelog(_valid(spark, folder))


def top2_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The two hottest readings of each sensor with their rank."""
    return aggregates.top_k_per_key(_valid(spark, folder), 2)


def top2_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the two hottest readings of each sensor changed, reading by reading."""
    return aggregates.top_k_changes(_valid(spark, folder), 2)


def running_total_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, the number of readings seen so far (all rows count)."""
    return stateful.running_total_count(readings(spark, folder, ("seq",)))


def running_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """1, 2, 3, ... for the successive readings of each sensor id."""
    rows = readings(spark, folder, ("seq", "id")).where(F.col("id").isNotNull())
    return stateful.running_key_count(rows)


def keyed_history(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """For every reading, the sensor's previous ``n`` temperatures."""
    return stateful.keyed_history(_valid(spark, folder), n)


# ------------------------------------------------------------ windows

def over_rows_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean over each reading and the two before it in event-time order."""
    return windows.over_rows_count_avg(_valid(spark, folder), 2)


def count_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """On every second reading of a sensor, the mean of its last ten readings."""
    return windows.count_window_avg(_valid(spark, folder), 10, 2)


def tumble_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and end of each sensor's 10-second event-time windows."""
    return windows.tumble_count_avg(_valid(spark, folder), 10)


def tumble_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature sums per sensor per 15-second window, ts of the window's first reading."""
    return windows.tumble_sum(_valid(spark, folder), 15)


def tumble_min_reading(spark: SparkSession, folder: str) -> DataFrame:
    """The whole coldest reading per sensor per 15-second window."""
    return windows.tumble_min_reading(_valid(spark, folder), 15)


def session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor in sessions separated by more than a minute."""
    return windows.sessions(_valid(spark, folder), 60)


def proc_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor per 15-second window of arrival time."""
    configure(spark)
    rows = readings(spark, folder, ("id", "pt")).where(F.col("id").isNotNull())
    return windows.processing_window_count(rows, "15 seconds")


def proc_window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Window end (ms) and row count of each sensor's 15-second arrival-time windows."""
    counts = proc_window_count(spark, folder)
    return counts.select("id", F.unix_millis("window_end").alias("window_end_ms"), "cnt")


# ------------------------------------------------------------ event time and lateness

def bounded_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the watermark at its arrival (2 seconds of disorder)."""
    return lateness.with_watermark_column(_valid(spark, folder, ("seq", "id", "ts", "temperature")), 2) \
        .select("seq", "id", "ts", "wm")


def ascending_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings whose event time goes backwards."""
    return lateness.ascending_check(_valid(spark, folder))


def allowed_lateness_refire(spark: SparkSession, folder: str) -> DataFrame:
    """Coldest reading per 15-second window, fired at the watermark and again per late reading."""
    c = lateness.classify(_valid(spark, folder), 15, 2, 60)
    return lateness.coldest_firings(c)


def too_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late even for one minute of allowed lateness."""
    return lateness.too_late(_valid(spark, folder), 15, 2, 60)


# ------------------------------------------------------------ alerts and timers

def temp_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive readings of a sensor that differ by 10 degrees or more."""
    return alerts.jump_alerts(_valid(spark, folder), 10.0)


def temp_rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Rises not followed by a flat or falling reading within 10 s of arrival time."""
    configure(spark)
    rows = _valid(spark, folder, ("seq", "id", "ts", "temperature", "pt")) \
        .withColumn("clock_ms", F.unix_millis("pt"))
    return (alerts.rising_alerts(rows, "clock_ms", 10_000)
            .select("id", F.col("fire_at").alias("fire_ms"), F.lit(10_000).cast("bigint").alias("interval_ms")))


def event_time_notice(spark: SparkSession, folder: str) -> DataFrame:
    """A notice per sensor 10 seconds of event time after each reading."""
    return stateful.event_time_notices(_valid(spark, folder), 10)


def processing_time_notice(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's id length, and a notice per sensor 5 seconds of arrival time later."""
    rows = readings(spark, folder, ("seq", "id", "pt")).where(F.col("id").isNotNull())
    return stateful.processing_time_notices(rows, 5000)


# ------------------------------------------------------------ projections and routing

def processing_time_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its recorded arrival time."""
    return transforms.with_processing_time(readings(spark, folder, ("seq", "id", "ts", "temperature", "pt")))


def stream_table_view(spark: SparkSession, folder: str) -> DataFrame:
    """Readings as a table with ``temp`` and an event-time column ``rt``."""
    configure(spark)
    return transforms.table_view(readings(spark, folder))


def select_filter_sensor(spark: SparkSession, folder: str, wanted: str = "sensor_1") -> DataFrame:
    """Id and temperature of one sensor's readings."""
    return transforms.select_filter(readings(spark, folder), wanted)


def sql_select_filter(spark: SparkSession, folder: str, wanted: str = "sensor_1") -> DataFrame:
    """The same selection in SQL over the view ``sensor``."""
    return transforms.sql_select_filter(spark, readings(spark, folder), wanted, "sensor")


def threshold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above 30 degrees to a main output, the rest to a side output.

    Both outputs are written as separate folders from one pass and read back.
    """
    tagged = transforms.threshold_route(readings(spark, folder))
    out = scratch_dir(spark, "threshold_split")
    write_parquet(tagged, out, partition_by="output")
    return spark.read.parquet(out).select("seq", "id", "ts", "temperature", "output")


def lateral_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading joined with the underscore-separated parts of its id."""
    return transforms.lateral_split(readings(spark, folder, ("seq", "id", "ts")), "_")


# ------------------------------------------------------------ placement

def key_repartition(spark: SparkSession, folder: str, n: int = 16) -> DataFrame:
    """Readings placed so that each sensor id sits in one partition."""
    rows = partitioning.by_key(readings(spark, folder, ("seq", "id")), n, "id")
    return partitioning.with_partition_index(rows)


def random_repartition(spark: SparkSession, folder: str, n: int = 16, seed: int = 42) -> DataFrame:
    """Readings placed pseudo-randomly by seq and seed."""
    rows = partitioning.pseudo_random(readings(spark, folder, ("seq", "id")), n, seed)
    return partitioning.with_partition_index(rows)


def round_robin_repartition(spark: SparkSession, folder: str, n: int = 16) -> DataFrame:
    """Readings spread evenly over ``n`` partitions."""
    rows = partitioning.round_robin(readings(spark, folder, ("seq", "id")), n)
    return partitioning.with_partition_index(rows)


def single_partition(spark: SparkSession, folder: str) -> DataFrame:
    """All readings gathered into one partition."""
    rows = partitioning.single(readings(spark, folder, ("seq", "id", "temperature")))
    return partitioning.with_partition_index(rows)


# ------------------------------------------------------------ result SQL
# Plain window SQL over the table ``sensor_readings`` that states what each job
# returns. The tests run it in DuckDB and compare it with the Spark job.

VALID_READINGS_CTE = """valid AS (
  SELECT seq, id, ts, temperature, pt FROM sensor_readings
  WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL AND CAST(temperature AS VARCHAR) <> 'nan')"""

RUNNING_MAX_READING_SQL = f"""
WITH {VALID_READINGS_CTE},
best AS (
  SELECT seq, id, arg_max(struct_pack(s := seq, t := ts, x := temperature), (temperature, -seq))
           OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM valid)
SELECT seq, id, b.s AS max_seq, b.t AS max_ts, b.x AS max_temperature FROM best
"""

RUNNING_MAX_FIRST_FIELDS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT seq, id, first_value(ts) OVER w AS ts, max(temperature) OVER w AS temperature
FROM valid WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MAX_LATEST_TS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT seq, id, ts, max(temperature) OVER (PARTITION BY id ORDER BY seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM valid
"""

GROUP_COUNT_AVG_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp FROM valid GROUP BY id
"""

# The running sum is added one reading at a time (a recursive step per reading),
# the order in which the job adds it, so the means agree to the last bit.
GROUP_CHANGELOG_SQL = f"""
WITH RECURSIVE {VALID_READINGS_CTE},
src AS (SELECT id, seq, temperature AS x, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM valid),
acc(id, rn, seq, cnt, total) AS (
  SELECT id, rn, seq, CAST(1 AS BIGINT), x FROM src WHERE rn = 1
  UNION ALL
  SELECT s.id, s.rn, s.seq, a.cnt + 1, a.total + s.x FROM acc a JOIN src s ON s.id = a.id AND s.rn = a.rn + 1),
r AS (SELECT seq, id, cnt, total / cnt AS avg_temp FROM acc),
p AS (SELECT *, lag(avg_temp) OVER (PARTITION BY id ORDER BY seq) AS prev_avg FROM r)
SELECT seq, true AS is_add, id, cnt, avg_temp FROM p
UNION ALL
SELECT seq, false AS is_add, id, cnt - 1 AS cnt, prev_avg AS avg_temp FROM p WHERE cnt > 1
"""

TOP2_CHANGES_SQL = f"""
WITH {VALID_READINGS_CTE},
e AS (SELECT seq, id, {{'t': temperature + 0.0, 'early': -seq, 'temperature': temperature, 'reading_seq': seq}} AS e
      FROM valid),
lists AS (SELECT seq, id,
                 max(e, 2) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old,
                 max(e, 2) OVER (PARTITION BY id ORDER BY seq) AS new FROM e),
ranks AS (SELECT seq, id, rank, old[rank] AS old, new[rank] AS new FROM lists, (VALUES (1), (2)) AS r(rank)),
changed AS (SELECT * FROM ranks WHERE new IS NOT NULL AND (old IS NULL OR old.reading_seq <> new.reading_seq))
SELECT seq, false AS is_add, id, rank, old.temperature, old.reading_seq FROM changed WHERE old IS NOT NULL
UNION ALL SELECT seq, true, id, rank, new.temperature, new.reading_seq FROM changed
"""

TOP2_PER_KEY_SQL = f"""
WITH {VALID_READINGS_CTE},
r AS (SELECT id, temperature, seq,
             row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq) AS rank FROM valid)
SELECT id, CAST(rank AS INTEGER) AS rank, temperature, seq FROM r WHERE rank <= 2
"""

RUNNING_TOTAL_COUNT_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS total FROM sensor_readings
"""

RUNNING_KEY_COUNT_SQL = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS count
FROM sensor_readings WHERE id IS NOT NULL
"""

KEYED_HISTORY_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT seq, id,
       coalesce(list(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
                []::DOUBLE[]) AS history
FROM valid
"""

OVER_ROWS_COUNT_AVG_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT seq, id, ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM valid WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

COUNT_WINDOW_AVG_SQL = f"""
WITH {VALID_READINGS_CTE},
r AS (SELECT seq, id, row_number() OVER w AS k,
             avg(temperature) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
      FROM valid WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT seq, id, avg_temp FROM r WHERE k % 2 = 0
"""

TUMBLE_COUNT_AVG_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT id, CAST(floor(ts / 10) * 10 + 10 AS BIGINT) AS window_end, count(*) AS cnt, avg(temperature) AS avg_temp
FROM valid GROUP BY ALL
"""

TUMBLE_SUM_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT id, CAST(floor(ts / 15) * 15 + 15 AS BIGINT) AS window_end, arg_min(ts, seq) AS ts,
       sum(temperature) AS temperature
FROM valid GROUP BY ALL
"""

TUMBLE_MIN_READING_SQL = f"""
WITH {VALID_READINGS_CTE},
g AS (SELECT id, CAST(floor(ts / 15) * 15 + 15 AS BIGINT) AS window_end,
             arg_min(struct_pack(s := seq, t := ts, x := temperature), (temperature, seq)) AS m
      FROM valid GROUP BY ALL)
SELECT id, window_end, m.s AS seq, m.t AS ts, m.x AS temperature FROM g
"""

SESSION_COUNT_SQL = f"""
WITH {VALID_READINGS_CTE},
g AS (SELECT id, ts, seq, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev_ts FROM valid),
s AS (SELECT id, ts, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 60 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
      FROM g)
SELECT id, min(ts) AS session_start, max(ts) + 60 AS session_end, count(*) AS cnt FROM s GROUP BY id, n
"""

PROC_WINDOW_COUNT_SQL = """
SELECT id, make_timestamp(CAST(floor(epoch_us(pt) / 15000000) AS BIGINT) * 15000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(pt) / 15000000) AS BIGINT) * 15000000 + 15000000) AS window_end,
       count(*) AS cnt
FROM sensor_readings WHERE id IS NOT NULL GROUP BY ALL
"""

PROC_WINDOW_APPLY_SQL = """
SELECT id, CAST(floor(epoch_us(pt) / 15000000) AS BIGINT) * 15000 + 15000 AS window_end_ms, count(*) AS cnt
FROM sensor_readings WHERE id IS NOT NULL GROUP BY ALL
"""

BOUNDED_WATERMARK_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
FROM valid
"""

ASCENDING_ORDER_CHECK_SQL = f"""
WITH {VALID_READINGS_CTE},
p AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM valid)
SELECT seq, id, ts, prev_max, coalesce(ts < prev_max, false) AS backwards FROM p
"""

def classified_cte(source_cte: str) -> str:
    """CTEs ``marked`` and ``classified`` over a CTE ``valid`` (15 s windows, 2 s delay, 60 s lateness)."""
    return f"""{source_cte},
marked AS (
  SELECT seq, id, ts, temperature,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
         CAST(floor(ts / 15) * 15 + 15 AS BIGINT) AS e
  FROM valid),
classified AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < e THEN 'on_time' WHEN wm < e + 60 THEN 'late' ELSE 'too_late' END AS cls
  FROM marked)"""


def coldest_firings_sql(source_cte: str) -> str:
    """Firings ``(id, e, fire_no, m)`` of coldest-reading windows with allowed lateness."""
    return f"""
WITH {classified_cte(source_cte)},
first_firing AS (
  SELECT id, e, 0 AS fire_no, arg_min(struct_pack(s := seq, t := ts, x := temperature), (temperature, seq)) AS m
  FROM classified WHERE cls = 'on_time' GROUP BY id, e),
late AS (
  SELECT id, e, row_number() OVER w AS fire_no,
         arg_min(struct_pack(s := seq, t := ts, x := temperature), (temperature, seq)) OVER
           (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lm
  FROM classified WHERE cls = 'late' WINDOW w AS (PARTITION BY id, e ORDER BY seq)),
refire AS (
  SELECT l.id, l.e, l.fire_no,
         CASE WHEN f.m IS NULL OR l.lm.x < f.m.x OR (l.lm.x = f.m.x AND l.lm.s < f.m.s) THEN l.lm ELSE f.m END AS m
  FROM late l LEFT JOIN first_firing f ON l.id = f.id AND l.e = f.e),
firings AS (SELECT * FROM first_firing UNION ALL SELECT * FROM refire)"""


ALLOWED_LATENESS_REFIRE_SQL = coldest_firings_sql(VALID_READINGS_CTE) + """
SELECT id, e AS window_end, CAST(fire_no AS INTEGER) AS fire_no, m.s AS seq, m.t AS ts, m.x AS temperature
FROM firings
"""

TOO_LATE_ROWS_SQL = f"""
WITH {classified_cte(VALID_READINGS_CTE)}
SELECT seq, id, ts, temperature, e AS window_end FROM classified WHERE cls = 'too_late'
"""

TEMP_JUMP_ALERT_SQL = f"""
WITH {VALID_READINGS_CTE},
p AS (SELECT id, seq, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temp, temperature AS temp
      FROM valid)
SELECT id, seq, prev_temp, temp FROM p WHERE abs(temp - prev_temp) >= 10.0
"""

TEMP_RISING_ALERT_SQL = f"""
SELECT id, fire_at AS fire_ms, CAST(10000 AS BIGINT) AS interval_ms FROM ({rising_alert_sql(
    f"WITH {VALID_READINGS_CTE} SELECT id, seq, epoch_us(pt) // 1000 AS c, temperature AS x FROM valid",
    "seq", 10_000)})
"""

EVENT_TIME_NOTICE_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT DISTINCT id, ts + 10 AS fire_ts FROM valid
"""

PROCESSING_TIME_NOTICE_SQL = """
SELECT 'record' AS kind, seq, id,
       CAST(length(id) + length(regexp_replace(id, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS id_length,
       CAST(NULL AS BIGINT) AS fire_ms
FROM sensor_readings WHERE id IS NOT NULL
UNION ALL
SELECT DISTINCT 'timer' AS kind, CAST(NULL AS BIGINT) AS seq, id, CAST(NULL AS INTEGER) AS id_length,
       epoch_us(pt) // 1000 + 5000 AS fire_ms
FROM sensor_readings WHERE id IS NOT NULL
"""

PROCESSING_TIME_COLUMN_SQL = """
SELECT seq, id, ts, temperature, pt FROM sensor_readings
"""

STREAM_TABLE_VIEW_SQL = """
SELECT seq, id, ts, temperature AS temp, to_timestamp(ts) AS rt FROM sensor_readings
"""

SELECT_FILTER_SENSOR_SQL = """
SELECT seq, id, temperature AS temp FROM sensor_readings WHERE id = 'sensor_1'
"""

SQL_SELECT_FILTER_SQL = """
SELECT seq, id, temperature FROM sensor_readings WHERE id = 'sensor_1'
"""

THRESHOLD_SPLIT_SQL = """
SELECT seq, id, ts, temperature,
       CASE WHEN CAST(temperature AS VARCHAR) <> 'nan' AND temperature > 30.0 THEN 'high' ELSE 'low' END AS output
FROM sensor_readings WHERE temperature IS NOT NULL
"""

LATERAL_SPLIT_SQL = """
WITH parts AS (
  SELECT seq, id, ts,
         CASE WHEN id <> '' AND rtrim(id, '_') = '' THEN []::VARCHAR[] ELSE str_split(rtrim(id, '_'), '_') END AS p
  FROM sensor_readings WHERE id IS NOT NULL)
SELECT seq, id, ts, CAST(i - 1 AS INTEGER) AS pos, p[i] AS word,
       CAST(length(p[i]) + length(regexp_replace(p[i], '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM parts, range(1, len(p) + 1) AS t(i)
"""


# ------------------------------------------------------------ keyed map state

def keyed_map_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-sensor settings maps after their put / remove / clear edits."""
    from tidewater.sources.tables import read_table
    return stateful.apply_map_edits(read_table(spark, folder, "map_edits").select("seq", "id", "op", "entry", "value"))


KEYED_MAP_EDITS_SQL = """
WITH clears AS (SELECT id, max(seq) AS clear_seq FROM map_edits WHERE op = 'clear' GROUP BY id),
last_edit AS (
  SELECT id, entry, arg_max(struct_pack(s := seq, o := op, v := value), seq) AS x
  FROM map_edits WHERE op IN ('put', 'remove') AND entry IS NOT NULL GROUP BY id, entry)
SELECT l.id, l.entry, l.x.v AS value
FROM last_edit l LEFT JOIN clears c ON l.id = c.id
WHERE l.x.o = 'put' AND (c.clear_seq IS NULL OR l.x.s > c.clear_seq)
"""
