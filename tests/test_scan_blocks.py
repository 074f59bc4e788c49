"""Blocked scans give the same result however the order column is cut into blocks."""

import random

import pytest

from tidewater.operators import aggregates, alerts, lateness, stateful, windows
from tidewater.operators.scan import ROWS_PER_BLOCK_CONF, Blocking, row_blocks
from tidewater.plans.report_jobs import excursions


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(7)
    rows, seq = [], 0
    for _ in range(600):
        seq += rng.randint(1, 5)
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 9)}"
        rows.append((seq, key, 1000 + seq // 3 - rng.choice([0, 0, 0, 5, 40, 200]),
                     float(rng.choice([rng.randint(-20, 40), 30, 30]))))
    return spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(repr(x) for x in r))


def _same(one, many):
    a, b = _rows(one), _rows(many)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            assert (u == pytest.approx(v)) if isinstance(u, float) else u == v, (x, y)


CASES = {
    "running_max": lambda df, b: aggregates.running_max_reading(df, b),
    "first_fields": lambda df, b: aggregates.running_max_first_fields(df, b),
    "changelog": lambda df, b: aggregates.group_changelog(df, b),
    "top_changes": lambda df, b: aggregates.top_k_changes(df, 3, b),
    "history": lambda df, b: stateful.keyed_history(df, 3, b),
    "key_count": lambda df, b: stateful.running_key_count(df, b),
    "total": lambda df, b: stateful.running_total_count(df, b),
    "jumps": lambda df, b: alerts.jump_alerts(df, 10.0, b),
    "rising": lambda df, b: alerts.rising_alerts(df, "ts", 7, b),
    "count_window": lambda df, b: windows.count_window_avg(df, 10, 2, b),
    "watermark": lambda df, b: lateness.with_watermark_column(df, 2, blocking=b),
    "ascending": lambda df, b: lateness.ascending_check(df, b),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_blocks_do_not_change_results(readings, name):
    one = CASES[name](readings, Blocking("seq", 10**9))
    many = CASES[name](readings, Blocking("seq", 17))
    _same(one, many)


@pytest.fixture
def small_blocks(spark):
    spark.conf.set(ROWS_PER_BLOCK_CONF, "50")
    yield
    spark.conf.unset(ROWS_PER_BLOCK_CONF)


@pytest.mark.parametrize("gap", [1, 10**9])
def test_blocks_hold_rows_however_wide_the_gaps(spark, small_blocks, gap):
    rows = spark.range(1000).selectExpr(f"id * {gap} + IF(id < 500, 0, {10**15}) AS seq")
    sizes = [r["count"] for r in rows.groupBy(row_blocks(rows).block()).count().collect()]
    assert len(sizes) == 20 and max(sizes) <= 55


def test_results_over_blocks_cut_by_rows(readings, small_blocks):
    for name in CASES:
        _same(CASES[name](readings, Blocking("seq", 10**9)), CASES[name](readings, None))


def test_event_time_frames_over_blocks_cut_by_rows(readings, small_blocks):
    """A block takes many seconds when readings are sparse, so it is more than a row or two of each key."""
    assert len(row_blocks(readings, "ts").starts) == 11
    _same(windows.over_rows_count_avg(readings, 2, Blocking("ts", 10**9)), windows.over_rows_count_avg(readings, 2))


def test_event_time_blocks(readings):
    _same(*(windows.over_rows_count_avg(readings, 2, Blocking("ts", width)) for width in (10**9, 13)))


@pytest.mark.parametrize("gap", [0, 3, 40])
def test_sessions_go_on_over_blocks(readings, gap):
    one, *cut = (windows.sessions(readings, gap, blocking=Blocking("ts", width)) for width in (10**9, 1, 7, 50))
    for many in cut:
        _same(one, many)


def test_excursions_over_many_blocks(spark, readings):
    rng = random.Random(8)
    rows = readings.selectExpr("*", "timestamp_seconds(seq) AS pt")
    edits = spark.createDataFrame(
        [(seq, rng.choice(["hot", "k1", "k2"]), rng.choice(["put", "put", "remove", "clear", "PUT"]),
          rng.choice(["threshold", "threshold", "other", None]), rng.choice([-30.0, 5.0, 20.0, float("nan"), None]))
         for seq in range(1, 1800, 25)], "seq long, id string, op string, entry string, value double")
    limits, runs, above = {}, [], {}
    for r in sorted(rows.collect() + edits.collect(), key=lambda r: (r.seq, "op" in r)):
        if "op" in r:
            if r.op == "clear" or (r.op == "remove" and r.entry == "threshold"):
                limits.pop(r.id, None)
            elif r.op == "put" and r.entry == "threshold":
                limits[r.id] = r.value
            continue
        limit = limits.get(r.id)
        if r.temperature > (30 if limit is None or limit != limit else limit):
            if r.id not in above:
                above[r.id] = [r.id, r.seq, r.pt, r.pt, 0, r.temperature]
                runs.append(above[r.id])
            run = above[r.id]
            run[3:] = r.pt, run[4] + 1, max(run[5], r.temperature)
        else:
            above.pop(r.id, None)
    assert max(run[4] for run in runs) > 10
    for width in (10**9, 17):
        found = _rows(excursions(rows, edits, 30.0, Blocking("seq", width)))
        assert found == sorted(map(tuple, runs), key=lambda r: tuple(map(repr, r)))
