"""Boundary cases: lateness classes, alerts, ties, count windows and sessions."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import aggregates, alerts, lateness, transforms, windows

LATENESS = [(1, 1, 20.0), (2, 16, 25.0), (3, 10, 18.0), (4, 17, 26.0), (5, 5, 15.0), (6, 76, 30.0),
            (7, 6, 16.0), (8, 77, 31.0), (9, 7, 1.0)]


@pytest.fixture(scope="module")
def late_rows(spark):
    return spark.createDataFrame([(s, "k", t, x) for s, t, x in LATENESS],
                                 "seq long, id string, ts long, temperature double")


def test_lateness_classes(late_rows):
    c = {r["seq"]: (r["wm"], r["class"]) for r in lateness.classify(late_rows, 15, 2, 60).collect()}
    assert c[1] == (None, "on_time")
    assert c[4] == (14, "on_time")
    assert c[5] == (15, "late")
    assert c[7] == (74, "late")
    assert c[9] == (75, "too_late")


def test_firings(late_rows):
    c = lateness.classify(late_rows, 15, 2, 60)
    got = sorted((r["window_end"], r["fire_no"], r["ts"], r["temperature"])
                 for r in lateness.coldest_firings(c).collect())
    assert got == [(15, 0, 10, 18.0), (15, 1, 5, 15.0), (15, 2, 5, 15.0), (30, 0, 16, 25.0), (90, 0, 76, 30.0)]
    assert [r["seq"] for r in lateness.too_late(late_rows, 15, 2, 60).collect()] == [9]


def _series(spark, values, clock=None):
    rows = [(i + 1, "k", (clock[i] if clock else i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")


def test_jump_alert_both_ways(spark):
    got = [(r["prev_temp"], r["temp"]) for r in
           alerts.jump_alerts(_series(spark, [20, 30, 39.5, 29.5]), 10.0).orderBy("seq").collect()]
    assert got == [(20.0, 30.0), (39.5, 29.5)]


def test_jump_alert_uses_double_arithmetic(spark):
    assert alerts.jump_alerts(_series(spark, [35.8, 25.8]), 10.0).count() == 0


def test_rising_alert_timers(spark):
    df = _series(spark, [10, 11, 12, 13, 13, 14], clock=[0, 1, 5, 12, 15, 16])
    assert sorted(r["fire_at"] for r in alerts.rising_alerts(df, "ts", 10).collect()) == [11, 26]


def test_threshold_edges(spark):
    df = spark.createDataFrame([(1, "a", 1, 30.0), (2, "a", 2, 30.1), (3, "a", 3, float("nan")),
                                (4, "a", 4, None)], "seq long, id string, ts long, temperature double")
    got = {r["seq"]: r["output"] for r in transforms.threshold_route(df).collect()}
    assert got == {1: "low", 2: "high", 3: "low"}


def test_equal_temperatures_pick_the_earlier(spark):
    df = spark.createDataFrame([(1, "a", 1, 5.0), (2, "a", 2, 5.0)], "seq long, id string, ts long, temperature double")
    assert [r["max_seq"] for r in aggregates.running_max_reading(df).collect()] == [1, 1]
    assert windows.tumble_min_reading(df, 15).first()["seq"] == 1


def test_top2_ties_negatives_and_singletons(spark):
    rows = [(1, "a", 5.0), (2, "a", 5.0), (3, "a", 3.0), (4, "b", -1.0), (5, "b", -2.0), (6, "c", 7.0)]
    df = spark.createDataFrame([(s, i, s, x) for s, i, x in rows], "seq long, id string, ts long, temperature double")
    got = sorted((r["id"], r["rank"], r["temperature"]) for r in aggregates.top_k_per_key(df, 2).collect())
    assert got == [("a", 1, 5.0), ("a", 2, 5.0), ("b", 1, -1.0), ("b", 2, -2.0), ("c", 1, 7.0)]


def test_count_window_partial_windows(spark):
    got = [r["avg_temp"] for r in windows.count_window_avg(_series(spark, range(1, 14)), 10, 2)
           .orderBy("seq").collect()]
    assert got == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]


def test_sessions_split_on_more_than_the_gap(spark):
    df = _series(spark, [1, 1, 1], clock=[0, 60, 121])
    got = sorted((r["session_start"], r["session_end"], r["cnt"]) for r in windows.sessions(df, 60).collect())
    assert got == [(0, 120, 2), (121, 181, 1)]


def test_field_flatmap_edges(spark):
    df = spark.createDataFrame([(1, ",a,,b,,"), (2, ""), (3, ",,")], "seq long, value string")
    got = [(r["seq"], r["pos"], r["field"]) for r in transforms.field_flatmap(df).orderBy("seq", "pos").collect()]
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, "")]


def test_map_edits(spark):
    from tidewater.operators.stateful import apply_map_edits

    # Edit log made up for the test: puts, a clear, removes and unknown spellings.
    rows = [(1, "s", "put", "a", 1.0), (2, "s", "put", "b", 2.0), (3, "s", "clear", None, None),
            (4, "s", "put", "c", 3.0), (5, "s", "PUT", "d", 4.0), (6, "s", "put", "e", None),
            (7, "s", "remove", "c", None), (8, "t", "put", "x", 1.0), (9, "t", "delete", "x", None),
            (10, "u", "put", "y", 1.0), (11, "u", "remove", "y", None), (12, "s", "put", None, 9.0)]
    df = spark.createDataFrame(rows, "seq long, id string, op string, entry string, value double")
    got = sorted(tuple(r) for r in apply_map_edits(df).collect())
    assert got == [("s", "e", None), ("t", "x", 1.0)]


def test_mean_is_callable_by_one_name(spark):
    from tidewater.functions.udfs import register_avg
    from tidewater.session import ship_package

    ship_package(spark)
    name, _ = register_avg(spark, "mean_of")
    spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0)], "id string, t double").createOrReplaceTempView("few")
    assert dict(map(tuple, spark.sql(f"SELECT id, {name}(t) FROM few GROUP BY id").collect())) == {"a": 1.5, "b": 5.0}


def test_an_aggregate_keeps_one_accumulator_per_key_and_task(spark):
    from tidewater.functions.udfs import accumulate_tasks, aggregate_by_key, register_avg
    from tidewater.session import ship_package

    ship_package(spark)
    df = spark.range(0, 60_000, 1, 3).selectExpr("if(id % 7 = 6, null, concat('k', id % 7)) as k", "double(id) as t")
    assert accumulate_tasks(df, "k", "t").count() == 21
    assert accumulate_tasks(df, "k", "t", keys_held=2).count() > 21
    name, _ = register_avg(spark, "mean_of")
    expected = {r.k: r.m for r in df.groupBy("k").agg(F.avg("t").alias("m")).collect()}
    assert {r.k: r.mean_of for r in aggregate_by_key(df, name, "k", "t").collect()} == pytest.approx(expected)


def test_hash_factor_has_a_default(spark):
    from tidewater.functions.udfs import register_string_hash

    name = register_string_hash(spark, "hash_code")
    row = spark.sql(f"SELECT {name}('sensor_1') AS a, {name}('sensor_1', 13) AS b, {name}('sensor_1', 1) AS c").first()
    assert row.a == row.b != row.c


def test_grouped_results_are_refused_by_csv(spark, tmp_path):
    import pytest

    from tidewater.sinks.files import UpdatingResultError, write_csv

    df = spark.createDataFrame([("a", 1.0)], "id string, t double")
    write_csv(df, f"{tmp_path}/rows")
    with pytest.raises(UpdatingResultError):
        write_csv(df.groupBy("id").count(), f"{tmp_path}/counts")


def test_tear_down_runs_once_per_task_also_after_a_failure(spark, tmp_path):
    import os
    import uuid

    import pytest
    from pyspark.errors import PythonException

    from tidewater.functions.udfs import map_with_task_context

    folder = str(tmp_path)

    def start():
        mark = uuid.uuid4().hex
        open(f"{folder}/start-{mark}", "w").close()
        return mark

    def end(mark):
        open(f"{folder}/end-{mark}", "w").close()

    def marks():
        names = os.listdir(folder)
        return [{n.split("-")[1] for n in names if n.startswith(kind)} for kind in ("start", "end")]

    rows = spark.range(0, 40, 1, 4)
    assert map_with_task_context(rows, ["id"], start, end).select("task").distinct().count() == 4
    started, ended = marks()
    assert len(started) == 4 and started == ended

    def fail(batch, resource):
        raise ValueError("made-up failure")

    with pytest.raises(PythonException, match="made-up failure"):
        map_with_task_context(rows, ["id"], start, end, fail).collect()
    started, ended = marks()
    assert len(started) > 4 and started == ended
