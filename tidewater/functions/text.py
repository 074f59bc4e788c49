"""String expressions with the exact semantics the sensor jobs need.

These are built from ``pyspark.sql.functions`` so they stay in whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest number of digits after the point tried when writing a double as the
# shortest plain decimal that reads back to the same value.
_MAX_FRACTION_DIGITS = 17


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value, sep: str) -> Column:
    """Split ``value`` at every occurrence of the literal ``sep``.

    Trailing empty parts are dropped, leading and inner empty parts are kept.
    A string without ``sep`` is its own single part (so ``''`` gives ``['']``),
    and a string made only of separators gives an empty array. Null stays null.
    """
    v = _col(value)
    q = re.escape(sep)
    if len(sep) == 1:
        # One character: trimming it from the right needs no regular expression.
        stripped = F.rtrim(v, F.lit(sep))
        return F.when((stripped == F.lit("")) & (v != F.lit("")), F.array().cast("array<string>")) \
            .otherwise(F.split(stripped, q, -1))
    # \z is the absolute end; $ would also match before a final line break.
    parts = F.split(F.regexp_replace(v, f"(?:{q})+\\z", ""), q, -1)
    return F.when(v.rlike(f"^(?:{q})+\\z"), F.array().cast("array<string>")).otherwise(parts)


def utf16_length(value) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts two)."""
    return (F.octet_length(F.encode(_col(value), "UTF-16BE")) / 2).cast("int")


def string_hash(value, factor=13) -> Column:
    """32-bit polynomial string hash (base 31 over UTF-16 units) times ``factor``.

    ``h = (31 * h + unit) mod 2**32`` from 0, then ``h * factor mod 2**32`` read as
    a signed 32-bit integer. Computed with BIGINT arithmetic so nothing overflows.
    """
    units = F.transform(
        F.regexp_extract_all(F.hex(F.encode(_col(value), "UTF-16BE")), F.lit("(.{4})"), 1),
        lambda u: F.conv(u, 16, 10).cast("bigint"))
    h = F.aggregate(units, F.lit(0).cast("bigint"),
                    lambda acc, u: F.pmod(acc * 31 + u, F.lit(4294967296)))
    factor_col = factor if isinstance(factor, Column) else F.lit(int(factor))
    # Shifting by 2**31 before and after the modulo reads the result as signed.
    wrapped = F.pmod(h * factor_col.cast("bigint") + 2147483648, F.lit(4294967296))
    return (wrapped - 2147483648).cast("int")


STRING_HASH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT DEFAULT 13) RETURNS INT
RETURN CAST(pmod(
    aggregate(
      transform(regexp_extract_all(hex(encode(s, 'UTF-16BE')), '(.{{4}})', 1),
                u -> CAST(conv(u, 16, 10) AS BIGINT)),
      CAST(0 AS BIGINT), (h, u) -> pmod(h * 31 + u, 4294967296)) * factor + 2147483648,
    4294967296) - 2147483648 AS INT)
"""


def decimal_text(value) -> Column:
    """The shortest plain decimal text that reads back to the same double.

    At least one digit follows the point (``37.1``, ``30.0``, ``-0.0``). The
    precisions 1 to 17 are tried in order inside one higher-order expression. Smaller
    values come in scientific form from Spark and have their point moved. NaN and
    infinities keep Spark's own text.
    """
    v = _col(value).cast("double")

    def fmt(d):
        return F.call_function("format_string", F.concat(F.lit("%."), d.cast("string"), F.lit("f")), v)

    shortest = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_FRACTION_DIGITS)), F.lit(None).cast("string"),
        lambda acc, d: F.coalesce(acc, F.when(fmt(d).cast("double") == v, fmt(d))))
    text = v.cast("string")
    part = [F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+?)0*E-([0-9]+)\z", i) for i in range(5)]
    small = F.concat(part[1], F.lit("0."), F.repeat(F.lit("0"), part[4].try_cast("int") - 1), part[2],
                     F.when(part[3] != "0", part[3]).otherwise(F.lit("")))
    return F.when(v.isNotNull(), F.coalesce(shortest, F.when(part[0] != "", small), text))
