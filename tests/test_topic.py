"""Topic records: bodies decoded as UTF-8 with replacement characters, as Python decodes them."""

import os

import duckdb

from tidewater.plans.topic_jobs import topic_lines_read


def test_topic_bodies_decode_like_python(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_dir, folder)
        raw = duckdb.sql(f"SELECT partition_id, msg_offset, value FROM '{path}/sensor_topic.parquet'").fetchall()
        expected = {(p, o): (None if v is None else bytes(v).decode("utf-8", "replace")) for p, o, v in raw}
        got = {(r["partition_id"], r["msg_offset"]): r["value"] for r in topic_lines_read(spark, path).collect()}
        assert got == expected
