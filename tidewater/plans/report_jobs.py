"""Reports over readings: sensor status, limit excursions, hourly history and watermark delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parse import parse_columns
from tidewater.operators import lateness, stateful, windows
from tidewater.operators.scan import BLOCK, Blocking, previous_values, row_blocks, running
from tidewater.plans.readings_jobs import KEYED_MAP_EDITS_SQL, SESSION_COUNT_SQL, VALID_READINGS_CTE
from tidewater.plans.sql_text import parsed_feed_sql
from tidewater.sources.readings import readings, valid_readings
from tidewater.sources.tables import read_table
from tidewater.sources.topic import valid_bodies


def status_report(rows: DataFrame, edits: DataFrame, limit: float = 30.0, jump: float = 10.0,
                  gap: int = 60) -> DataFrame:
    """One row per sensor: readings, mean and last temperature, readings above its limit, jumps and sessions.

    A sensor's limit is its setting ``threshold`` after all ``edits``, or ``limit`` if that is missing, null or NaN.
    """
    limits = (stateful.apply_map_edits(edits).where("entry = 'threshold' AND NOT isnan(value)")
              .select("id", F.col("value").alias("own_limit")))
    before = previous_values(rows.select("seq", "id", "temperature"), ["id"], ["seq"], "temperature", 1,
                             row_blocks(rows), "_h")
    change = F.abs(F.col("temperature") - F.get("_h", F.lit(0)))
    bound = F.coalesce("own_limit", F.lit(limit))
    facts = before.join(limits, "id", "left").groupBy("id").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"),
        F.max_by("temperature", "seq").alias("last_temp"), F.max(bound).alias("limit_temp"),
        F.count_if(F.col("temperature") > bound).alias("high_cnt"),
        F.count_if((change >= jump) & ~F.isnan(change)).alias("jump_cnt"))
    runs = windows.sessions(rows, gap).groupBy("id").agg(F.count(F.lit(1)).alias("session_cnt"))
    return facts.join(runs, "id")


def delay_profile(rows: DataFrame) -> DataFrame:
    """How far readings arrive behind the latest event time seen, and how many are further behind.

    ``late_cnt`` is what a watermark with the delay ``lag_s`` leaves late. The last step orders one row per lag.
    """
    marked = lateness.with_watermark_column(rows.select("seq", "ts"), 0)
    lag = F.greatest(F.coalesce(F.col("wm") - F.col("ts"), F.lit(0)), F.lit(0))
    larger = Window.orderBy(F.desc("lag_s")).rowsBetween(Window.unboundedPreceding, -1)
    return (marked.groupBy(lag.alias("lag_s")).agg(F.count(F.lit(1)).alias("cnt"))
            .withColumn("late_cnt", F.coalesce(F.sum("cnt").over(larger), F.lit(0))))


def excursions(rows: DataFrame, edits: DataFrame, limit: float = 30.0, blocking: Blocking | None = None) -> DataFrame:
    """Runs of consecutive readings of a sensor that are each above the limit in force when they arrived.

    The limit is the sensor's setting ``threshold`` after its ``edits`` with a smaller ``seq``, or ``limit`` if that is
    missing, null or NaN. Every block of arrivals gives its own runs. Only the first and the last one of a
    block can go on in others, so two rows per sensor and block are merged in order.
    """
    blocking = blocking or row_blocks(rows)
    sets = edits.where("op = 'clear' OR (op IN ('put', 'remove') AND entry = 'threshold')").select(
        "seq", "id", F.struct("seq", F.when(F.col("op") == "put", F.nanvl("value", F.lit(None).cast("double")))
                              .alias("value")).alias("_set"), F.lit(1).alias("_after"))
    arrivals = rows.select("seq", "id", "pt", "temperature", F.lit(0).alias("_after")).unionByName(sets, True)
    bound = F.coalesce("_limit.value", F.lit(limit))
    marked = (running(arrivals, ["id"], ["seq", "_after"], [("_limit", "max", "_set")], blocking)
              .where("_after = 0").select("seq", "id", "pt", "temperature", (F.col("temperature") > bound).alias("_high"),
                                          blocking.block().alias(BLOCK)))
    # A run is what follows a reading within the limit; number 0 follows none in its block.
    by_seq = Window.partitionBy("id", BLOCK).orderBy("seq")
    high = F.col("_high")
    runs = (marked.withColumn("_run", F.count_if(~high).over(by_seq)).groupBy("id", BLOCK, "_run").agg(
        F.min(F.when(high, F.struct("seq", "pt"))).alias("_first"), F.max(F.when(high, F.struct("seq", "pt"))).alias("_last"),
        F.count_if(high).alias("_n"), F.max(F.when(high, F.col("temperature"))).alias("_peak")))
    inner = (F.col("_run") > 0) & (F.col("_run") < F.max("_run").over(Window.partitionBy("id", BLOCK)))
    open_runs = runs.withColumn("_own", F.when(inner, F.struct(BLOCK, "_run"))).where("_own IS NULL OR _n > 0")
    in_order = Window.partitionBy("id", "_own").orderBy(BLOCK, "_run")
    return (open_runs.withColumn("_whole", F.count_if(F.col("_run") > 0).over(in_order))
            .groupBy("id", "_own", "_whole")
            .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("cnt"),
                 F.max("_peak").alias("peak_temp"))
            .where("cnt > 0")
            .select("id", F.col("_first.seq").alias("start_seq"), F.col("_first.pt").alias("start_pt"),
                    F.col("_last.pt").alias("end_pt"), "cnt", "peak_temp"))


def hourly_history(lines: DataFrame) -> DataFrame:
    """Readings, lowest, highest and mean temperature per sensor and hour of event time, from raw ``value`` lines.

    Lines that are no readings are left out. Times from 10^12 on are in milliseconds. A reading that was sent several
    times counts once. An hour that starts before the smallest BIGINT is null.
    """
    ts = F.when(F.col("ts") >= 10**12, F.expr("ts div 1000")).otherwise(F.col("ts"))
    sent = parse_columns(lines, keep=()).where("ok").select("id", ts.alias("ts"), "temperature").distinct()
    hour = F.try_subtract("ts", F.pmod("ts", F.lit(3600)))
    return sent.groupBy("id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"))


def sensor_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """How is each sensor doing?"""
    return status_report(valid_readings(readings(spark, folder)), read_table(spark, folder, "map_edits"))


def limit_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """When and how far was each sensor above its temperature limit?"""
    rows = readings(spark, folder, ("seq", "id", "ts", "temperature", "pt"))
    return excursions(valid_readings(rows), read_table(spark, folder, "map_edits"))


def sensor_hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    """How warm was it at each sensor in each hour, by the line feed and the topic together?"""
    bodies = valid_bodies(read_table(spark, folder, "sensor_topic")).select(F.col("body").alias("value"))
    return hourly_history(read_table(spark, folder, "sensor_feed").select("value").unionByName(bodies))


def watermark_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which watermark delay leaves how many readings late?"""
    return delay_profile(valid_readings(readings(spark, folder)))


# ------------------------------------------------------------ result SQL

SENSOR_STATUS_REPORT_SQL = f"""
WITH {VALID_READINGS_CTE},
l AS (SELECT id, value FROM ({KEYED_MAP_EDITS_SQL}) WHERE entry = 'threshold' AND value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT v.*, coalesce(l.value, 30) AS bound,
             abs(temperature - lag(temperature) OVER (PARTITION BY v.id ORDER BY seq)) AS change
      FROM valid v LEFT JOIN l ON v.id = l.id),
s AS (SELECT id, count(*) AS session_cnt FROM ({SESSION_COUNT_SQL}) GROUP BY id)
SELECT p.id, count(*) AS cnt, avg(temperature) AS avg_temp, arg_max(temperature, seq) AS last_temp,
       max(bound) AS limit_temp, count(*) FILTER (temperature > bound) AS high_cnt,
       count(*) FILTER (change >= 10 AND NOT isnan(change)) AS jump_cnt, any_value(s.session_cnt) AS session_cnt
FROM p JOIN s ON p.id = s.id GROUP BY p.id
"""

WATERMARK_DELAY_PROFILE_SQL = f"""
WITH {VALID_READINGS_CTE},
g AS (SELECT greatest(coalesce(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, 0), 0)
             AS lag_s FROM valid),
c AS (SELECT lag_s, count(*) AS cnt FROM g GROUP BY lag_s)
SELECT lag_s, cnt, CAST(coalesce(sum(cnt) OVER (ORDER BY lag_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                        AS BIGINT) AS late_cnt FROM c
"""

LIMIT_EXCURSIONS_SQL = f"""
WITH {VALID_READINGS_CTE},
sets AS (SELECT id, seq, CASE WHEN op = 'put' AND NOT isnan(value) THEN value END AS own_limit FROM map_edits
         WHERE op = 'clear' OR (op IN ('put', 'remove') AND entry = 'threshold')),
h AS (SELECT v.*, temperature > coalesce(own_limit, 30) AS high
      FROM valid v ASOF LEFT JOIN sets s ON v.id = s.id AND v.seq > s.seq),
r AS (SELECT *, count(*) FILTER (NOT high) OVER (PARTITION BY id ORDER BY seq) AS run FROM h)
SELECT id, min(seq) AS start_seq, arg_min(pt, seq) AS start_pt, arg_max(pt, seq) AS end_pt, count(*) AS cnt,
       max(temperature) AS peak_temp
FROM r WHERE high GROUP BY id, run
"""

SENSOR_HOURLY_HISTORY_SQL = f"""
WITH lines AS (SELECT value FROM sensor_feed UNION ALL SELECT TRY(decode(value)) FROM sensor_topic),
sent AS (SELECT DISTINCT id, CASE WHEN ts >= 1000000000000 THEN ts // 1000 ELSE ts END AS ts, temperature
         FROM ({parsed_feed_sql("lines", keep="1 AS one")}) WHERE ok)
SELECT id, ts - ((ts % 3600) + 3600) % 3600 AS hour_start, count(*) AS cnt, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM sent GROUP BY ALL
"""
