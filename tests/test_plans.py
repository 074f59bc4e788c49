"""Physical plans: pushed filters, pruned columns, no Python in built-in operators."""

import contextlib
import io
import os

import pytest

from tidewater.plans import readings_jobs, text_jobs


def _formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["running_max_reading", "group_changelog", "temp_jump_alert",
                                  "bounded_watermark", "session_count", "allowed_lateness_refire",
                                  "over_rows_count_avg", "temp_rising_alert"])
def test_no_python_in_built_in_operators(spark, folder, name):
    plan = _formatted(getattr(readings_jobs, name)(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filter_reaches_the_scan(spark, folder):
    plan = _formatted(readings_jobs.select_filter_sensor(spark, folder))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,sensor_1)]" in plan
    assert "ReadSchema: struct<seq:bigint,id:string,temperature:double>" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _formatted(readings_jobs.group_count_avg(spark, folder))
    assert "ReadSchema: struct<id:string,ts:bigint,temperature:double>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, folder):
    plan = _formatted(readings_jobs.top2_per_key(spark, folder))
    assert "WindowGroupLimit" in plan


def test_word_count_aggregates_map_side(spark, folder):
    plan = _formatted(text_jobs.word_count(spark, folder))
    assert plan.count("HashAggregate") >= 2
