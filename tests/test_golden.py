"""Expected results on the seven demo readings (sensor, epoch seconds, temperature)."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import aggregates, alerts, lateness, stateful, transforms, windows
from tidewater.functions.text import string_hash

DEMO = [
    (1, "sensor_1", 1547718199, 35.8),
    (2, "sensor_6", 1547718201, 15.4),
    (3, "sensor_7", 1547718202, 6.7),
    (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718207, 36.3),
    (6, "sensor_1", 1547718209, 32.8),
    (7, "sensor_1", 1547718212, 37.1),
]
BASE = 1547718000


@pytest.fixture(scope="module")
def demo(spark):
    return spark.createDataFrame(DEMO, "seq long, id string, ts long, temperature double")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(s, f"{i},{t},{x}") for s, i, t, x in DEMO], "seq long, value string")


def s1(df, *cols):
    return [tuple(r) for r in df.where(F.col("id") == "sensor_1").orderBy("seq").select(*cols).collect()]


def test_running_max_reading(demo):
    out = aggregates.running_max_reading(demo)
    got = [(ts - BASE, t) for ts, t in s1(out, "max_ts", "max_temperature")]
    assert got == [(199, 35.8), (207, 36.3), (207, 36.3), (212, 37.1)]


def test_running_max_first_fields(demo):
    got = [(ts - BASE, t) for ts, t in s1(aggregates.running_max_first_fields(demo), "ts", "temperature")]
    assert got == [(199, 35.8), (199, 36.3), (199, 36.3), (199, 37.1)]


def test_running_max_latest_ts(demo):
    got = [(ts - BASE, t) for ts, t in s1(aggregates.running_max_latest_ts(demo), "ts", "temperature")]
    assert got == [(199, 35.8), (207, 36.3), (209, 36.3), (212, 37.1)]


def test_group_count_avg(demo):
    row = aggregates.group_count_avg(demo).where("id = 'sensor_1'").first()
    assert row["cnt"] == 4 and row["avg_temp"] == pytest.approx(35.5)


def test_group_changelog(demo):
    log = aggregates.group_changelog(demo)
    assert log.count() == 10
    got = [(a, c, round(x, 6)) for a, c, x in
           [tuple(r) for r in log.where("id = 'sensor_1'").orderBy("seq", F.col("is_add")).select(
               "is_add", "cnt", "avg_temp").collect()]]
    assert got == [(True, 1, 35.8), (False, 1, 35.8), (True, 2, 36.05), (False, 2, 36.05),
                   (True, 3, 34.966667), (False, 3, 34.966667), (True, 4, 35.5)]


def test_changelog_folds_to_group_result(demo):
    log = aggregates.group_changelog(demo)
    signed = log.withColumn("w", F.when(F.col("is_add"), 1).otherwise(-1))
    folded = (signed.groupBy("id", "cnt", "avg_temp").agg(F.sum("w").alias("w")).where("w <> 0")
              .select("id", "cnt", "avg_temp"))
    expected = aggregates.group_count_avg(demo)
    assert sorted((r[0], r[1], round(r[2], 9)) for r in folded.collect()) == \
        sorted((r[0], r[1], round(r[2], 9)) for r in expected.collect())


def test_over_rows_count_avg(demo):
    got = [(c, round(a, 6)) for c, a in s1(windows.over_rows_count_avg(demo), "cnt", "avg_temp")]
    assert got == [(1, 35.8), (2, 36.05), (3, 34.966667), (3, 35.4)]


def test_top2(demo):
    out = aggregates.top_k_per_key(demo, 2)
    assert out.count() == 5
    assert s1(out.withColumn("seq", F.col("rank")), "temperature", "rank") == [(37.1, 1), (36.3, 2)]


def test_tumble_sum_and_min(demo):
    sums = sorted((e - BASE, round(t, 6)) for _, e, _, t in
                  [tuple(r) for r in windows.tumble_sum(demo, 15).where("id = 'sensor_1'").collect()])
    assert sums == [(210, 104.9), (225, 37.1)]
    mins = sorted((r["window_end"] - BASE, r["ts"] - BASE, r["temperature"])
                  for r in windows.tumble_min_reading(demo, 15).where("id = 'sensor_1'").collect())
    assert mins == [(210, 209, 32.8), (225, 212, 37.1)]


def test_tumble_count_avg(demo):
    got = sorted((r["window_end"] - BASE, r["cnt"], round(r["avg_temp"], 6))
                 for r in windows.tumble_count_avg(demo, 10).where("id = 'sensor_1'").collect())
    assert got == [(200, 1, 35.8), (210, 2, 34.55), (220, 1, 37.1)]


def test_count_window(demo):
    got = [round(r["avg_temp"], 6) for r in windows.count_window_avg(demo, 10, 2).orderBy("seq").collect()]
    assert got == [36.05, 35.5]


def test_no_jumps_and_nothing_too_late(demo):
    assert alerts.jump_alerts(demo, 10.0).count() == 0
    assert lateness.too_late(demo, 15, 2, 60).count() == 0


def test_counts(demo):
    assert [r["total"] for r in stateful.running_total_count(demo).orderBy("seq").collect()] == list(range(1, 8))
    assert [r["count"] for r in stateful.running_key_count(demo).orderBy("seq").collect()] == [1, 1, 1, 1, 2, 3, 4]


def test_rising_alert_on_event_time(demo):
    out = alerts.rising_alerts(demo, "ts", 10).collect()
    assert [(r["id"], r["fire_at"] - BASE) for r in out] == [("sensor_1", 222)]


def test_string_hash_tags(demo):
    got = dict(demo.select("id", string_hash("id", 13).alias("h")).distinct().collect())
    assert got == {"sensor_1": -772373508, "sensor_6": -772373443, "sensor_7": -772373430,
                   "sensor_10": 1826225652}


def test_lines(lines):
    assert [r["length"] for r in transforms.line_length(lines).orderBy("seq").collect()] == [24, 24, 23, 25, 24, 24, 24]
    assert transforms.field_flatmap(lines).count() == 21
    assert [r["seq"] for r in transforms.prefix_filter(lines, "sensor_1").orderBy("seq").collect()] == [1, 4, 5, 6, 7]


def test_select_and_route(demo, spark):
    assert [r["seq"] for r in transforms.select_filter(demo, "sensor_1").orderBy("seq").collect()] == [1, 5, 6, 7]
    sql = transforms.sql_select_filter(spark, demo, "sensor_1", "sensor_demo")
    assert [r["seq"] for r in sql.orderBy("seq").collect()] == [1, 5, 6, 7]
    high, low = transforms.split_outputs(transforms.threshold_route(demo))
    assert sorted(r["seq"] for r in high.collect()) == [1, 4, 5, 6, 7]
    assert sorted(r["seq"] for r in low.collect()) == [2, 3]


def test_lateral_split(demo):
    out = transforms.lateral_split(demo, "_")
    assert out.count() == 14
    assert [(r["word"], r["length"]) for r in out.where("id = 'sensor_10'").orderBy("pos").collect()] == \
        [("sensor", 6), ("10", 2)]


def test_reading_text(demo):
    from tidewater.plans.topic_jobs import reading_text

    row = demo.where("seq = 1").select(reading_text("id", "ts", "temperature").alias("v")).first()
    assert row["v"] == "SensorReading{id='sensor_1', timestamp=1547718199, temperature=35.8}"


def test_inline_sources_number_rows_in_order(spark):
    from tidewater.sources.inline import from_values, readings_from_records

    demo = readings_from_records(spark, [r[1:] for r in DEMO[:4]])
    assert [tuple(r) for r in demo.orderBy("seq").collect()] == [tuple(r) for r in DEMO[:4]]
    assert [tuple(r) for r in from_values(spark, range(1, 10)).orderBy("seq").collect()] == \
        [(i, i) for i in range(1, 10)]
