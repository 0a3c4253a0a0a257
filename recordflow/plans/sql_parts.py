"""Shared pieces of the DuckDB reference SQL for the jobs' own tests.

Each piece is a common table expression that restates, in plain SQL, how a
raw input is parsed; the reference queries of the job modules build on them.
"""

from __future__ import annotations

# An integer field: optional minus sign, then ASCII digits only.
INT_RE = "-?[0-9]+"


def int_of(expr: str, typ: str = "BIGINT") -> str:
    """Strict decimal integer of a text expression, null when it does not parse."""
    return f"(CASE WHEN regexp_full_match({expr}, '{INT_RE}') THEN try_cast({expr} AS {typ}) END)"


def stripped(column: str = "value") -> str:
    """The value with one trailing CR removed."""
    return f"regexp_replace({column}, '\\r$', '')"


RATINGS_CTE = f"""
rf_lines AS (
  SELECT value, arrived_at, source_file, {stripped()} AS line FROM rating_feed
),
rf_split AS (SELECT *, string_split(line, chr(9)) AS a FROM rf_lines),
rf_parsed AS (
  SELECT *,
    {int_of('a[1]')} AS user_id,
    {int_of('a[2]')} AS movie_id,
    {int_of('a[3]', 'INTEGER')} AS rating,
    CASE WHEN len(a) >= 4 THEN to_timestamp({int_of('a[4]')}) END AS rated_at
  FROM rf_split
),
rf_checked AS (
  SELECT *,
    CASE
      WHEN line = '' THEN 'blank'
      WHEN line = 'user_id' || chr(9) || 'item_id' || chr(9) || 'rating' || chr(9) || 'timestamp' THEN 'header'
      WHEN len(a) >= 3 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL THEN 'valid'
      ELSE 'invalid'
    END AS status
  FROM rf_parsed
),
ratings AS (
  SELECT user_id, movie_id, rating, rated_at, source_file, arrived_at FROM rf_checked WHERE status = 'valid'
)"""

_MONTHS = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"
_DMY = "^([0-9]{1,2})-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-([0-9]{4})$"

CATALOG_CTE = f"""
ml_lines AS (SELECT value, {stripped()} AS line FROM movie_lines),
ml_split AS (SELECT *, string_split(line, '|') AS a FROM ml_lines),
ml_parsed AS (
  SELECT *,
    {int_of('a[1]')} AS movie_id,
    a[2] AS movie_title,
    regexp_full_match(coalesce(a[3], ''), ' *') AS date_blank,
    try_cast(regexp_extract(a[3], '{_DMY}', 1) AS INTEGER) AS d_day,
    list_position({_MONTHS}, regexp_extract(a[3], '{_DMY}', 2)) AS d_month,
    try_cast(regexp_extract(a[3], '{_DMY}', 3) AS INTEGER) AS d_year
  FROM ml_split
),
ml_dated AS (
  SELECT *,
    CASE WHEN NOT date_blank AND regexp_matches(a[3], '{_DMY}') AND d_day BETWEEN 1 AND 31
      THEN least(make_date(d_year, d_month, 1) + (d_day - 1), last_day(make_date(d_year, d_month, 1)))
    END AS release_date
  FROM ml_parsed
),
catalog AS (
  SELECT movie_id, movie_title, release_date, a FROM ml_dated
  WHERE len(a) >= 3 AND movie_id IS NOT NULL AND (date_blank OR release_date IS NOT NULL)
)"""

CUSTOMERS_CTE = f"""
cl_lines AS (SELECT value, source_file, {stripped()} AS line FROM customer_lines),
cl_split AS (SELECT *, string_split(line, ',') AS a FROM cl_lines),
cl_checked AS (
  SELECT *, {int_of('a[1]')} AS id,
    CASE
      WHEN line = '' THEN 'blank'
      WHEN line = 'Id,Name,LastName,City' THEN 'header'
      WHEN len(a) >= 4 AND {int_of('a[1]')} IS NOT NULL THEN 'valid'
      ELSE 'invalid'
    END AS status
  FROM cl_split
),
customers AS (
  SELECT id, a[2] AS name, a[3] AS last_name, a[4] AS city, source_file FROM cl_checked WHERE status = 'valid'
)"""

ORDERS_CTE = f"""
ol_split AS (SELECT value, string_split({stripped()}, ',') AS a FROM order_lines),
order_fields AS (SELECT a[1] AS user_id, a[2] AS f1, a[3] AS f2, a[4] AS amount FROM ol_split WHERE len(a) >= 4),
order_amounts AS (
  SELECT a[1] AS customer_id, {int_of('a[4]', 'INTEGER')} AS amount FROM ol_split
  WHERE len(a) >= 4 AND {int_of('a[4]', 'INTEGER')} IS NOT NULL
),
ul_split AS (SELECT string_split({stripped()}, ',') AS a FROM user_lines),
users AS (SELECT a[1] AS user_id, a[2] AS name FROM ul_split WHERE len(a) >= 2),
rl_split AS (SELECT string_split({stripped()}, ',') AS a FROM return_lines),
return_keys AS (SELECT a[1] AS customer_id FROM rl_split WHERE len(a) >= 2)"""

SESSIONS_CTE = f"""
sl_lines AS (SELECT value, source_file, {stripped()} AS line FROM session_lines),
sl_split AS (SELECT *, string_split(line, ',') AS a FROM sl_lines),
sessions AS (
  SELECT a[1] AS SessionId, a[2] AS UserId, a[3] AS UserName, a[4] AS VideoId,
         {int_of('a[5]', 'INTEGER')} AS Duration, a[6] AS StartedTime, a[7] AS Sex, source_file
  FROM sl_split
  WHERE line <> 'SessionId,UserId,UserName,VideoId,Duration,StartTime,Sex'
    AND len(a) >= 7 AND {int_of('a[5]', 'INTEGER')} IS NOT NULL
),
sessions_timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(StartedTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
      THEN try_strptime(replace(StartedTime, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS start_ts
  FROM sessions
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes)
