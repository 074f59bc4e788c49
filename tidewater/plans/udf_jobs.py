"""Jobs that run user-registered functions over the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import udfs
from tidewater.plans.readings_jobs import LATERAL_SPLIT_SQL, VALID_READINGS_CTE
from tidewater.session import ship_package
from tidewater.sources.readings import readings, valid_readings


def id_hash_tag(spark: SparkSession, folder: str, factor: int = 13) -> DataFrame:
    """Each reading tagged with the registered string hash of its id times ``factor``."""
    name = udfs.register_string_hash(spark, "hash_code")
    readings(spark, folder, ("seq", "id", "ts")).where(F.col("id").isNotNull()) \
        .createOrReplaceTempView("readings_with_id")
    return spark.sql(f"SELECT seq, id, ts, {name}(id, :factor) AS hash_code FROM readings_with_id",
                     args={"factor": factor})


def id_split_udtf(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading joined laterally with the registered id-splitting table function.

    The function is registered as a SQL table function, so the split runs in the
    JVM; ``udfs.register_split_words`` registers the same function in Python.
    """
    name = udfs.register_split_words_sql(spark, "_", "split_words")
    readings(spark, folder, ("seq", "id", "ts")).createOrReplaceTempView("readings_ids")
    return spark.sql(f"""
        SELECT r.seq, r.id, r.ts, s.pos, s.word, s.length
        FROM readings_ids r, LATERAL {name}(r.id) s
        WHERE r.id IS NOT NULL""")


def avg_udaf(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor with the registered sum-and-count aggregate."""
    ship_package(spark)
    name, _ = udfs.register_avg(spark, "avg_temp")
    return udfs.aggregate_by_key(valid_readings(readings(spark, folder)), name, "id", "temperature")


def top2_udtagg(spark: SparkSession, folder: str) -> DataFrame:
    """The two hottest readings per sensor from the registered table aggregate.

    The rank filter before it is the aggregate's combine step: Spark keeps at
    most two rows per sensor on each map task, so the function receives a
    bounded input even for a hot sensor.
    """
    ship_package(spark)
    name = udfs.register_top_k(spark, 2, "top2")
    valid_readings(readings(spark, folder)).createOrReplaceTempView("valid_readings")
    spark.sql("""
        SELECT id, temperature, seq FROM (
          SELECT id, temperature, seq,
                 row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq) AS r
          FROM valid_readings) WHERE r <= 2""").createOrReplaceTempView("top2_candidates")
    return spark.sql(f"SELECT id, temp, rank FROM {name}(TABLE(top2_candidates) PARTITION BY id)")


def task_index_map(spark: SparkSession, folder: str) -> DataFrame:
    """Readings mapped with per-task set-up and tear-down, tagged with the task index."""
    ship_package(spark)
    return udfs.map_with_task_context(readings(spark, folder, ("seq", "id")), ["seq", "id"],
                                      udfs.start_task_log, udfs.end_task_log)


# ------------------------------------------------------------ result SQL

ID_HASH_TAG_SQL = """
WITH u AS (SELECT seq, id, ts, list_transform(str_split(id, ''), lambda c: unicode(c)) AS units
           FROM sensor_readings WHERE id IS NOT NULL),
h AS (SELECT seq, id, ts, list_reduce(list_prepend(0::BIGINT, units), lambda acc, x: (acc * 31 + x) % 4294967296) AS h
      FROM u)
SELECT seq, id, ts, CAST((h * 13 + 2147483648) % 4294967296 - 2147483648 AS INTEGER) AS hash_code FROM h
"""

ID_SPLIT_UDTF_SQL = LATERAL_SPLIT_SQL

AVG_UDAF_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT id, avg(temperature) AS avg_temp FROM valid GROUP BY id
"""

TOP2_UDTAGG_SQL = f"""
WITH {VALID_READINGS_CTE},
r AS (SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq) AS rank FROM valid)
SELECT id, temperature AS temp, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 2
"""
