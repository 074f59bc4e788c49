"""Parsing of raw ``id,ts,temperature`` feed lines into typed readings.

Rules: split at every comma (quotes have no meaning) and drop trailing empty
fields; at least three fields are needed; field 2 is an optional sign followed by
decimal digits only and must fit BIGINT; field 3, trimmed of characters with code
point 32 or lower, must be a finite decimal number (optional sign, digits with an
optional fraction, optional exponent). Further fields are ignored. Field 1 is the
id exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_fields

PARSED_SCHEMA_DDL = "ok boolean, id string, ts bigint, temperature double"

# \z is the absolute end of the text; $ would also match before a final line break.
_TS_PATTERN = r"^([+-]?[0-9]+)\z"
_NUMBER_PATTERN = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _checked_cast(text, pattern: str, type_: str):
    """``text`` cast to ``type_`` when the whole of it matches ``pattern``, else null."""
    return F.regexp_extract(text, pattern, 1).try_cast(type_)


def parse_columns(df: DataFrame, value: str = "value", keep=("seq",)) -> DataFrame:
    """``(*keep, _raw, ok, id, ts, temperature)`` for every row, each piece computed once.

    The steps are separate projections, so the optimizer keeps the split and the
    field checks as shared intermediate columns instead of inlining them into
    every output column.
    """
    fields = df.select(*keep, F.col(value).alias("_raw"), split_fields(value, ",").alias("_f"))
    pieces = fields.select(*keep, "_raw", F.size("_f").alias("_n"), F.get(F.col("_f"), 0).alias("_f1"),
                           F.get(F.col("_f"), 1).alias("_f2"),
                           F.regexp_replace(F.get(F.col("_f"), 2), _EDGE_CONTROL, "").alias("_f3"))
    # Each piece is referenced once, so a filter that the optimizer pushes below
    # these projections (inlining them) stays small.
    typed = pieces.select(*keep, "_raw", "_n", "_f1",
                          _checked_cast(F.col("_f2"), _TS_PATTERN, "bigint").alias("_ts"),
                          _checked_cast(F.col("_f3"), _NUMBER_PATTERN, "double").alias("_t"))
    ok = (F.coalesce(F.col("_n") >= 3, F.lit(False)) & F.col("_ts").isNotNull()
          & F.coalesce(F.abs(F.col("_t")) < F.lit(float("inf")), F.lit(False)))
    checked = typed.select(*keep, "_raw", "_f1", "_ts", "_t", ok.alias("ok"))
    return checked.select(*keep, "_raw", "ok", F.when(F.col("ok"), F.col("_f1")).alias("id"),
                          F.when(F.col("ok"), F.col("_ts")).alias("ts"),
                          F.when(F.col("ok"), F.col("_t")).alias("temperature"))

