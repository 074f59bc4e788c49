"""Column expressions: splitting, lengths, hashing, decimal text and line parsing."""

import pytest
from pyspark.sql import functions as F

from tidewater.functions.parse import parse_columns
from tidewater.functions.text import decimal_text, split_fields, string_hash, utf16_length


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    (",a,,b,,", ["", "a", "", "b"]),
    ("", [""]),
    (",,,", []),
    ("abc", ["abc"]),
    ("a,b\n", ["a", "b\n"]),
    ("a,,\n,", ["a", "", "\n"]),
])
def test_split_fields_keeps_inner_and_leading_empties(spark, value, expected):
    assert _one(spark, split_fields("v", ","), value) == expected


def test_split_fields_on_spaces(spark):
    assert _one(spark, split_fields("v", " "), "  a  b  ") == ["", "", "a", "", "b"]
    assert _one(spark, split_fields("v", " "), "   ") == []
    assert _one(spark, split_fields("v", " "), "a\tb c") == ["a\tb", "c"]


def test_utf16_length_counts_surrogate_pairs(spark):
    assert _one(spark, utf16_length("v"), "sensor_1") == 8
    assert _one(spark, utf16_length("v"), "a\U0001F600") == 3
    assert _one(spark, utf16_length("v"), "") == 0


@pytest.mark.parametrize("value,expected", [
    ("sensor_1", -772373508), ("sensor_6", -772373443), ("sensor_7", -772373430),
    ("sensor_10", 1826225652), ("", 0),
])
def test_string_hash_matches_known_values(spark, value, expected):
    assert _one(spark, string_hash("v", 13), value) == expected


def test_registered_hash_function_equals_expression(spark):
    from tidewater.functions.udfs import register_string_hash

    name = register_string_hash(spark, "hash_code_test")
    df = spark.createDataFrame([("sensor_1",), ("Sensor_5 ",), ("été\U0001F600",)], "v string")
    got = df.select(F.call_function(name, F.col("v"), F.lit(13)).alias("a"), string_hash("v", 13).alias("b"))
    for row in got.collect():
        assert row["a"] == row["b"]


@pytest.mark.parametrize("value,expected", [
    (37.1, "37.1"), (30.0, "30.0"), (-0.0, "-0.0"), (0.1 + 0.2, "0.30000000000000004"),
    (-12.3456, "-12.3456"), (1e-5, "0.00001"), (123456789.0, "123456789.0"),
    (1.234567e-13, "0.0000000000001234567"), (-2.5e-300, "-0." + "0" * 299 + "25"), (1e22, "10000000000000000000000.0"),
])
def test_decimal_text_is_shortest_round_trip(spark, value, expected):
    assert _one(spark, decimal_text("v"), value, "v double") == expected


# Feed lines made up for the test, covering the accept and reject rules.
FEED_CASES = [
    ("a,1,2.0,x", True, "a", 1, 2.0),
    ("a,1", False, None, None, None),
    ("a,x,2", False, None, None, None),
    ("", False, None, None, None),
    ("a,1,2.0,", True, "a", 1, 2.0),
    ("sensor_1, 1772416054, 30.8", False, None, None, None),
    ("sensor_1,1772416054, 30.8\r", True, "sensor_1", 1772416054, 30.8),
    ('"sensor_4",+17,-3.5e1', True, '"sensor_4"', 17, -35.0),
    ("s,-0,.5", True, "s", 0, 0.5),
    ("s,5,5.", True, "s", 5, 5.0),
    ("s,5,NaN", False, None, None, None),
    ("s,5,1e999", False, None, None, None),
    ("s,5,Infinity", False, None, None, None),
    ("s,99999999999999999999,1", False, None, None, None),
    ("s,12x,1", False, None, None, None),
    ("s,1,n/a", False, None, None, None),
    ("s,1,1.5f", False, None, None, None),
    (",1,2", True, "", 1, 2.0),
    ("s,,2", False, None, None, None),
    ("a,123\r,20.0", False, None, None, None),
    ("a,123\u0085,20.0", False, None, None, None),
    ("a,123,20.0\u0085", False, None, None, None),
    ("a,123,20.0\n", True, "a", 123, 20.0),
]


def test_parse_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_) in enumerate(FEED_CASES)], "seq long, value string")
    got = {r["seq"]: r for r in parse_columns(df, "value").collect()}
    for i, (line, ok, id_, ts, t) in enumerate(FEED_CASES):
        r = got[i]
        assert (r["ok"], r["id"], r["ts"], r["temperature"]) == (ok, id_, ts, t), line


def test_sql_and_python_table_functions_split_alike(spark):
    from tidewater.functions.udfs import register_split_words, register_split_words_sql
    from tidewater.session import ship_package

    ship_package(spark)
    values = ["sensor_10", " sensor_3", "_a__b__", "___", "", "x", "é_\U0001F600", "a.b..c"]
    spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, id string") \
        .createOrReplaceTempView("split_inputs")
    for sep in ["_", "."]:
        py = register_split_words(spark, sep, "split_py")
        sql = register_split_words_sql(spark, sep, "split_sql")
        rows = {}
        for fn in (py, sql):
            rows[fn] = sorted(tuple(r) for r in spark.sql(
                f"SELECT i.seq, s.pos, s.word, s.length FROM split_inputs i, LATERAL {fn}(i.id) s").collect())
        assert rows[py] == rows[sql]
        if sep == "_":
            assert (0, 1, "10", 2) in rows[sql] and not [r for r in rows[sql] if r[0] == 3]
