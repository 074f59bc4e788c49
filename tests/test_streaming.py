"""Streaming jobs: results do not depend on batch cuts and survive restarts."""

import os
import random
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidewater import session
from tidewater.operators import aggregates, alerts, lateness, windows
from tidewater.streaming import carried, event_time, jobs
from tidewater.streaming.sinks import read_batches, read_latest_per_key
from tidewater.streaming.sources import stream_readings, stream_text_lines, stream_topic_records

from tests.conftest import assert_same_rows


def _readings(spark, n=300, seed=3):
    rng = random.Random(seed)
    rows, seq, ts = [], 0, 1000
    for i in range(n):
        seq += rng.randint(1, 3)
        ts += rng.randint(0, 3)
        late = rng.choice([0, 0, 0, 0, 1, 3, 30, 90])
        rows.append((seq, rng.choice(["a", "b", "c", "hot", "hot"]), ts - late,
                     float(rng.randint(-5, 40)), None))
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double, pt timestamp")
    return df.withColumn("pt", F.timestamp_millis(F.col("seq") * 700))


def _land_and_run(spark, df, start, cuts):
    """Land ``df`` in seq order in ``cuts`` files, run ``start`` after each (each run is a restart)."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(base, "landing")
    ordered = sorted(df.collect(), key=lambda r: r["seq"])
    size = -(-len(ordered) // cuts)
    for k in range(cuts):
        part = ordered[k * size:(k + 1) * size]
        if part:
            spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(os.path.join(landing, f"c{k:03d}"))
        start(os.path.join(landing, "*"), base).awaitTermination()
    return base


@pytest.mark.parametrize("cuts", [1, 3])
def test_ordered_results_equal_batch(spark, cuts):
    df = _readings(spark)
    src = lambda p: stream_readings(spark, p, max_files_per_trigger=1)
    for start, batch in [(jobs.jump_alerts, alerts.jump_alerts(df, 10.0)),
                         (jobs.running_max, aggregates.running_max_reading(df)),
                         (jobs.top_changes, aggregates.top_k_changes(df, 2)),
                         (jobs.changelog, aggregates.group_changelog(df)),
                         (jobs.count_window_avg, windows.count_window_avg(df, 10, 2))]:
        base = _land_and_run(spark, df, lambda p, b: start(spark, src(p), f"{b}/out", f"{b}/ckpt"), cuts)
        out = read_batches(spark, f"{base}/out")
        assert_same_rows(out.select(*batch.columns).collect(), batch.collect())


def test_rising_alert_timers_fire_by_clock(spark):
    df = _readings(spark, 200, seed=5)
    batch = alerts.rising_alerts(df.withColumn("clock_ms", F.unix_millis("pt")), "clock_ms", 10_000)
    end = spark.createDataFrame([(10**9, "\u0000end", 0, 0.0)], "seq long, id string, ts long, temperature double") \
        .withColumn("pt", F.timestamp_millis(F.lit(10**12)))
    base = _land_and_run(spark, df.unionByName(end), lambda p, b: jobs.rising_alerts(
        spark, stream_readings(spark, p, max_files_per_trigger=1), f"{b}/out", f"{b}/ckpt"), 3)
    jobs.rising_alerts(spark, stream_readings(spark, f"{base}/landing/*"), f"{base}/out",
                       f"{base}/ckpt").awaitTermination()
    out = spark.read.parquet(f"{base}/out").where(F.col("id") != "\u0000end")
    assert_same_rows(out.select("id", "fire_ms").collect(), batch.collect())


@pytest.mark.parametrize("cuts", [1, 5])
def test_rising_alerts_do_not_depend_on_batch_cuts(spark, cuts):
    df = _readings(spark, 250, seed=6)
    batch = alerts.rising_alerts(df.withColumn("clock_ms", F.unix_millis("pt")), "clock_ms", 10_000)
    base = _land_and_run(spark, df, lambda p, b: jobs.rising_alerts(
        spark, stream_readings(spark, p, max_files_per_trigger=1), f"{b}/out", f"{b}/ckpt"), cuts)
    carried.fire_rising(spark, f"{base}/out", f"{base}/ckpt")
    assert_same_rows(read_batches(spark, f"{base}/out").select("id", "fire_ms").collect(), batch.collect())


def test_large_batches_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10, raising=False)
    df, seen = _readings(spark, 300), []

    def step(rows, carry, last):
        seen.append(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return rows, carry

    base = tempfile.mkdtemp(prefix="stream-test-")
    carried.carried_batch(step, carried.LAST_READING, f"{base}/out", f"{base}/state")(df, 0)
    event_time._run_batch(df, lambda rows: step(rows, None, None))
    assert seen == [30, 30]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("cuts", [1, 4])
def test_event_time_jobs_equal_batch(spark, cuts):
    df = _readings(spark, 400, seed=11)
    src = lambda p: stream_readings(spark, p, max_files_per_trigger=1)
    base = _land_and_run(spark, df, lambda p, b: jobs.tumble_count_avg(
        spark, src(p), f"{b}/out", f"{b}/state", f"{b}/ckpt"), cuts)
    event_time.tumble_count_avg_flush(spark, f"{base}/out", f"{base}/state")
    c = lateness.with_watermark_column(df, 2).withColumn("window_end", F.col("ts") - F.pmod("ts", F.lit(10)) + 10)
    kept = c.where(F.col("wm").isNull() | (F.col("wm") < F.col("window_end")))
    expected = kept.groupBy("id", "window_end").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature"))
    assert_same_rows(read_batches(spark, f"{base}/out").drop("batch_id").collect(), expected.collect())

    base = _land_and_run(spark, df, lambda p, b: jobs.coldest_with_lateness(
        spark, src(p).select("seq", F.concat_ws(",", "id", "ts", "temperature").alias("value")),
        f"{b}/out", f"{b}/state", f"{b}/ckpt"), cuts)
    event_time.coldest_lateness_flush(spark, f"{base}/out", f"{base}/state")
    classified = lateness.classify(df, 15, 2, 60)
    firings = lateness.coldest_firings(classified)
    fired, late = (read_batches(spark, f"{base}/out/{name}") for name in ("windows", "late"))
    assert_same_rows(fired.select(*firings.columns).collect(), firings.collect())
    assert_same_rows(late.select("seq").collect(),
                     classified.where("class = 'too_late'").select("seq").collect())


def test_word_counts_survive_restarts(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(
        ["a b", "b  c", "", "   ", "a", "C c", "a b"] * 5)], "seq long, value string")
    base = _land_and_run(spark, lines, lambda p, b: jobs.word_counts(
        spark, stream_text_lines(spark, p, max_files_per_trigger=1), f"{b}/out", f"{b}/ckpt"), 4)
    got = read_latest_per_key(spark, f"{base}/out", ["word"])
    assert_same_rows(got.collect(), aggregates.word_count(lines).collect())
    base = _land_and_run(spark, lines, lambda p, b: jobs.word_trace(
        spark, stream_text_lines(spark, p), f"{b}/out", f"{b}/ckpt"), 4)
    got = read_batches(spark, f"{base}/out").select("seq", "pos", "word", "count")
    assert_same_rows(got.collect(), aggregates.running_word_count(lines).collect())


def test_grouped_result_is_refused_by_append_csv(spark, tmp_path):
    from tidewater.sinks.files import csv_stream_writer

    lines = tmp_path / "in"
    lines.mkdir()
    (lines / "a.txt").write_text("x\n")
    agg = spark.readStream.text(str(lines)).groupBy("value").count()
    with pytest.raises(AnalysisException, match="watermark"):
        csv_stream_writer(agg, str(tmp_path / "out"), str(tmp_path / "ckpt")).trigger(availableNow=True).start()


def test_stream_sessions_equal_batch_sessions_once_closed(spark):
    from tidewater.operators import windows

    rng = random.Random(21)
    rows, ts = [], 0
    for seq in range(1, 400):
        ts += rng.choice([1, 5, 30, 60, 61, 200])
        rows.append((seq, rng.choice(["a", "b"]), ts, 1.0, None))
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double, pt timestamp")
    base = _land_and_run(spark, df, lambda p, b: jobs.session_counts(
        spark, stream_readings(spark, p, max_files_per_trigger=1), f"{b}/out", f"{b}/ckpt"), 3)
    streamed = spark.read.parquet(f"{base}/out").collect()
    # Append mode emits a session once the watermark (2 s behind the latest time) passes its end.
    closed_before = ts - 2
    batch = [r for r in windows.sessions(df, 60).collect() if r["session_end"] <= closed_before]
    assert sorted(tuple(r) for r in streamed) == sorted(tuple(r) for r in batch)


def test_cheap_coldest_windows_equal_batch_without_late_readings(spark):
    from tidewater.operators import windows

    rng = random.Random(8)
    rows, ts = [], 0
    for seq in range(1, 300):
        ts += rng.choice([0, 1, 4, 9])
        rows.append((seq, rng.choice(["a", "b", "c"]), ts, float(rng.randint(-3, 3)), None))
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double, pt timestamp")
    base = _land_and_run(spark, df, lambda p, b: jobs.coldest_windows_cheap(
        spark, stream_readings(spark, p, max_files_per_trigger=1), f"{b}/out", f"{b}/ckpt"), 3)
    got = read_latest_per_key(spark, f"{base}/out", ["id", "window_end"])
    assert_same_rows(got.select("id", "window_end", "seq", "ts", "temperature").collect(),
                     windows.tumble_min_reading(df, 15).collect())


def test_topic_jobs_resume_after_restarts(spark):
    from tidewater.sinks.topic import read_published

    bodies = [b"a,1,2.5", b"b,1,3", b"a,x,1", None, b"a,2,-4.0,x", b"\xff,1,1", b"a,1,2.5", b"ab,1,1", b"a,3,1e1"]
    records = spark.createDataFrame([(i, b"k", v, "sensor", i % 2, i, 0) for i, v in enumerate(bodies)],
                                    "seq long, key binary, value binary, topic string, partition_id int, "
                                    "msg_offset long, ts_type int").withColumn("broker_ts", F.current_timestamp())
    source = lambda p: stream_topic_records(spark, p)
    base = _land_and_run(spark, records, lambda p, b: jobs.topic_relay(
        spark, source(p), "a", "target", f"{b}/ckpt", folder=f"{b}/target"), 4)
    published = sorted(r.value for r in read_published(spark, f"{base}/target").collect())
    assert published == sorted(["a,2.5", "a,-4.0", "a,2.5", "a,10.0"])
    base = _land_and_run(spark, records, lambda p, b: jobs.topic_lines(spark, source(p), f"{b}/out", f"{b}/ckpt"), 4)
    lines = spark.read.parquet(f"{base}/out").collect()
    assert sorted((r.msg_offset, r.value) for r in lines if r.value) == [
        (i, v.decode("utf-8", "replace")) for i, v in enumerate(bodies) if v]
    assert len(lines) == len(bodies)


def test_topic_is_followed_from_the_latest_offset_and_resumed(spark, tmp_path):
    """Live queries over made-up records that keep landing, with a stop between them and a new partition later."""
    def land(name, rows):
        (spark.createDataFrame(rows, "partition_id int, msg_offset long, value string")
         .select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                 F.lit("sensor").alias("topic"), "partition_id", "msg_offset",
                 F.lit(None).cast("timestamp").alias("broker_ts"), F.lit(0).alias("ts_type"))
         .coalesce(1).write.parquet(str(tmp_path / "staged" / name)))
        (tmp_path / "topic").mkdir(exist_ok=True)
        (tmp_path / "staged" / name).rename(tmp_path / "topic" / name)

    def run(*landings):
        query = jobs.topic_follow(spark, str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
        for name, rows in landings:
            land(name, rows)
            query.processAllAvailable()
        query.processAllAvailable()
        query.stop()

    land("a", [(0, 5, "old"), (1, 9, "old")])
    run(("b", [(0, 6, "x"), (1, 12, None)]), ("c", [(2, 0, "y")]))
    land("d", [(0, 7, "z")])
    run(("e", [(1, 13, "z")]))
    rows = spark.read.parquet(str(tmp_path / "out")).select("partition_id", "msg_offset", "run_no", "value").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(0, 6, 1, "x"), (1, 12, 1, None), (2, 0, 1, "y"), (0, 7, 2, "z"), (1, 13, 2, "z")], key=str)
