"""DuckDB SQL fragments shared by the SQL that states each job's result.

They restate, in plain SQL, the field-splitting and text rules of
:mod:`tidewater.functions`; the tests use them to check the Spark jobs.
"""


def split_fields_sql(value: str, sep: str) -> str:
    """Parts of ``value`` at every ``sep`` with trailing empty parts dropped."""
    return (f"(CASE WHEN {value} <> '' AND rtrim({value}, '{sep}') = '' THEN []::VARCHAR[] "
            f"ELSE str_split(rtrim({value}, '{sep}'), '{sep}') END)")


def utf16_length_sql(value: str) -> str:
    return (f"CAST(length({value}) + length(regexp_replace({value}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))"
            f" AS INTEGER)")


def decimal_text_sql(value: str, max_digits: int = 17) -> str:
    """Shortest ``%.Nf`` text (N >= 1) that reads back to the same double."""
    whens = " ".join(
        f"WHEN CAST(printf('%.{d}f', {value}) AS DOUBLE) = {value} THEN printf('%.{d}f', {value})"
        for d in range(1, max_digits + 1))
    return f"(CASE {whens} ELSE CAST({value} AS VARCHAR) END)"


def parsed_feed_sql(table: str, value: str = "value", keep: str = "seq") -> str:
    """A SELECT of ``keep, ok, id, ts, temperature`` for every line of ``table``."""
    f = split_fields_sql(value, ",")
    return f"""
SELECT {keep}, {value} AS raw, ok, CASE WHEN ok THEN f[1] END AS id, CASE WHEN ok THEN t2 END AS ts,
       CASE WHEN ok THEN t3 END AS temperature
FROM (
  SELECT *, coalesce(len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND t2 IS NOT NULL
                     AND regexp_full_match(f3, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(t3), false) AS ok
  FROM (
    SELECT *, TRY_CAST(f[2] AS BIGINT) AS t2, TRY_CAST(f3 AS DOUBLE) AS t3
    FROM (
      SELECT *, regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f3
      FROM (SELECT {keep}, {value}, {f} AS f FROM {table}))))
"""


def rising_alert_sql(source: str, order: str, interval: int) -> str:
    """Rising alerts as a per-row state machine (recursive CTE), one step per reading of a key.

    ``source`` is a SELECT of ``id, c, x`` (clock and temperature) plus the
    ``order`` columns; the result has ``id, fire_at``.
    """
    return f"""
WITH RECURSIVE src AS (
  SELECT id, c, x, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn FROM ({source})),
sm(id, rn, last, timer, fired) AS (
  SELECT id, rn, x, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM src WHERE rn = 1
  UNION ALL
  SELECT s.id, s.rn, s.x,
         CASE WHEN sm.timer IS NOT NULL AND sm.timer <= s.c
                THEN CASE WHEN s.x > sm.last THEN s.c + {interval} END
              WHEN s.x > sm.last THEN coalesce(sm.timer, s.c + {interval})
              ELSE NULL END,
         CASE WHEN sm.timer IS NOT NULL AND sm.timer <= s.c THEN sm.timer END
  FROM sm JOIN src s ON s.id = sm.id AND s.rn = sm.rn + 1),
last_row AS (SELECT id, max(rn) AS rn FROM src GROUP BY id)
SELECT id, fired AS fire_at FROM sm WHERE fired IS NOT NULL
UNION ALL
SELECT sm.id, sm.timer AS fire_at FROM sm JOIN last_row l ON sm.id = l.id AND sm.rn = l.rn
WHERE sm.timer IS NOT NULL
"""
