"""Operators checked against plain Python replays of their rules on random, messy input."""

import random
from collections import defaultdict

import pandas as pd
import pytest

from tidewater.operators import aggregates, alerts, windows
from tidewater.operators.scan import Blocking
from tidewater.operators.stateful import apply_map_edits
from tidewater.session import checkpoint_root, list_folder


def _rising_replay(rows, interval):
    """Step-by-step timer rules per key, in arrival order."""
    by_key = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        by_key[r[1]].append(r)
    fired = set()
    for key, rs in by_key.items():
        last, timer = None, None
        for _, _, clock, x in rs:
            if timer is not None and timer <= clock:
                fired.add((key, timer))
                timer = None
            prev = x if last is None else last
            if x > prev and timer is None:
                timer = clock + interval
            elif x <= prev and timer is not None:
                timer = None
            last = x
        if timer is not None:
            fired.add((key, timer))
    return fired


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rising_alerts_follow_the_timer_rules(spark, seed):
    rng = random.Random(seed)
    rows, clock = [], 0
    for seq in range(1, 700):
        clock += rng.choice([0, 1, 2, 3, 5, 8])
        # Clocks may also step back a little, and values repeat often.
        c = clock - rng.choice([0, 0, 0, 0, 2])
        rows.append((seq, rng.choice(["a", "b", "hot", "hot", "hot"]), c, float(rng.randint(0, 6))))
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    expected = _rising_replay(rows, 10)
    for target in (10**9, 37):
        got = {(r["id"], r["fire_at"]) for r in alerts.rising_alerts(df, "ts", 10, Blocking("seq", target)).collect()}
        assert got == expected


def test_one_endless_rise(spark):
    """Hundreds of timers in one run of rises, over many blocks, with gaps between readings."""
    rng = random.Random(4)
    clocks = sorted(rng.sample(range(20_000), 1500))
    rows = [(seq, "a", c, float(seq)) for seq, c in enumerate(clocks)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    found = alerts.rising_alerts(df, "ts", 25, Blocking("seq", 100)).collect()
    assert sorted(map(tuple, found)) == sorted(_rising_replay(rows, 25))


def test_short_rises_are_decided_without_being_stored(spark):
    """Scratch tables hold the timers that fire and what is undecided, not every reading."""
    rng = random.Random(5)
    rows = [(seq, rng.choice("ab"), 4 * seq, float(rng.choice([1, 1, 1, 2]))) for seq in range(4000)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    before = set(list_folder(spark, f"{checkpoint_root(spark)}/rises"))
    found = alerts.rising_alerts(df, "ts", 40, Blocking("seq", 1000)).collect()
    assert {tuple(r) for r in found} == _rising_replay(rows, 40)
    new = set(list_folder(spark, f"{checkpoint_root(spark)}/rises")) - before
    assert sum(spark.read.parquet(f"{checkpoint_root(spark)}/rises/{name}/table").count() for name in new) < 400


def test_map_edits_follow_a_replay(spark):
    rng = random.Random(9)
    ops = ["put", "put", "put", "remove", "clear", "PUT", " put", "delete", "Remove"]
    rows = [(seq, rng.choice(["s1", "s2", "s3"]), rng.choice(ops), rng.choice(["a", "b", "B", None]),
             rng.choice([1.0, 2.5, None])) for seq in range(1, 400)]
    state = defaultdict(dict)
    for _, key, op, entry, value in sorted(rows):
        if op == "put" and entry is not None:
            state[key][entry] = value
        elif op == "remove" and entry is not None:
            state[key].pop(entry, None)
        elif op == "clear":
            state[key].clear()
    expected = {(k, e, v) for k, m in state.items() for e, v in m.items()}
    df = spark.createDataFrame(rows, "seq long, id string, op string, entry string, value double")
    assert {tuple(r) for r in apply_map_edits(df).collect()} == expected


def test_sessions_follow_the_gap_rule(spark):
    rng = random.Random(4)
    rows = [(seq, rng.choice(["a", "b"]), rng.randint(0, 2000), 1.0) for seq in range(1, 300)]
    expected = []
    for key in ("a", "b"):
        times = sorted(t for _, k, t, _ in rows if k == key)
        start, prev, n = times[0], times[0], 1
        for t in times[1:]:
            if t - prev > 60:
                expected.append((key, start, prev + 60, n))
                start, n = t, 0
            prev, n = t, n + 1
        expected.append((key, start, prev + 60, n))
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    got = sorted(tuple(r) for r in windows.sessions(df, 60).collect())
    assert got == sorted(expected)


def test_window_function_sees_every_row_of_its_window(spark):
    from pyspark.sql import functions as F

    from tidewater.session import ship_package

    ship_package(spark)
    rows = [(i, f"s{i % 3}", i % 5, 1.0) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double") \
        .withColumn("pt", F.timestamp_seconds(F.col("seq") * 2))

    def count_rows(key, pdf):
        return pd.DataFrame({"id": [key[0]], "window_end": [key[2]], "cnt": [len(pdf)]})

    applied = windows.window_apply(df, count_rows, "id string, window_end timestamp, cnt long")
    builtin = windows.processing_window_count(df).select("id", "window_end", "cnt")
    assert sorted(tuple(r) for r in applied.collect()) == sorted(tuple(r) for r in builtin.collect())


@pytest.mark.parametrize("k", [1, 2, 4])
@pytest.mark.parametrize("width", [10**9, 23])
def test_top_changes_follow_a_replay(spark, k, width):
    rng = random.Random(k)
    rows = [(seq, rng.choice(["a", "b", "hot", "hot"]), 0, rng.choice([-0.0, 0.0, -1.0, seq / 9, 5.0, 40.0]))
            for seq in range(1, 400)]
    tops, expected = defaultdict(list), []
    for seq, key, _, x in rows:
        old = tops[key]
        new = sorted([*old, (x, seq)], key=lambda e: (-e[0], e[1]))[:k]
        for rank in range(len(new)):
            before = old[rank] if rank < len(old) else None
            if new[rank] != before:
                expected.append((seq, True, key, rank + 1, *new[rank]))
                if before:
                    expected.append((seq, False, key, rank + 1, *before))
        tops[key] = new
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    log = aggregates.top_k_changes(df, k, Blocking("seq", width)).collect()
    assert sorted(map(tuple, log)) == sorted(expected)
    left = {tuple(r[2:]) for r in log if r.is_add} - {tuple(r[2:]) for r in log if not r.is_add}
    assert left == {tuple(r) for r in aggregates.top_k_per_key(df, k).collect()}
