"""DuckDB reference SQL for the session jobs."""

from recordflow.plans.sql_parts import SESSIONS_CTE, stripped, with_ctes

_S = with_ctes(SESSIONS_CTE)

RECODE_SESSION_LOG_SQL = f"""
WITH s AS (SELECT string_split({stripped()}, ',') AS a FROM session_lines)
SELECT a[1] AS sid, a[2] AS uid, a[3] AS u_name, a[4] AS vid, a[5] AS duration, a[6] AS start_time,
  CASE a[7] WHEN '1' THEN 'M' WHEN '2' THEN 'F' ELSE a[7] END AS sex
FROM s WHERE len(a) >= 7"""

SESSIONS_TO_PARQUET_SQL = _S + """
SELECT SessionId, UserId, UserName, VideoId, Duration, StartedTime, Sex FROM sessions"""

PARQUET_SESSIONS_TO_TEXT_SQL = """
SELECT 'VideoStoreUser(sid=' || SessionId || ', uid=' || UserId || ', uName=' || UserName || ', vid=' || VideoId
  || ', duration=' || CAST(Duration AS VARCHAR) || ', startTime=' || StartedTime || ', sex=' || Sex || ')' AS value
FROM stored_sessions
WHERE SessionId IS NOT NULL AND UserId IS NOT NULL AND UserName IS NOT NULL AND VideoId IS NOT NULL
  AND Duration IS NOT NULL AND StartedTime IS NOT NULL AND Sex IS NOT NULL"""

WATCH_TIME_PER_VIDEO_SQL = _S + """
SELECT VideoId AS video_id, count(*) AS session_count, CAST(sum(Duration) AS BIGINT) AS total_duration
FROM sessions GROUP BY VideoId"""

DAILY_VIEWERS_BY_SEX_SQL = _S + """
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day,
  CASE Sex WHEN '1' THEN 'M' WHEN '2' THEN 'F' ELSE Sex END AS sex,
  count(DISTINCT UserId) AS viewer_count, count(*) AS session_count
FROM sessions_timed WHERE start_ts IS NOT NULL GROUP BY 1, 2"""

SESSION_ID_CONFLICTS_SQL = _S + """
SELECT SessionId AS session_id,
  count(DISTINCT (SessionId, UserId, UserName, VideoId, Duration, StartedTime, Sex)) AS version_count,
  count(*) AS line_count
FROM sessions GROUP BY SessionId
HAVING count(DISTINCT (SessionId, UserId, UserName, VideoId, Duration, StartedTime, Sex)) >= 2"""

LATE_SESSION_LINES_SQL = _S + """
, t AS (
  SELECT SessionId AS session_id, start_ts AS start_time, source_file,
    CAST(CAST(regexp_extract(source_file, 'sessions/([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
      - CAST(timezone('UTC', start_ts) AS DATE) AS INTEGER) AS days_late
  FROM sessions_timed WHERE start_ts IS NOT NULL
)
SELECT * FROM t WHERE days_late > 2"""

STORED_SESSIONS_NULL_REPORT_SQL = """
SELECT column_name, null_count, (SELECT count(*) FROM stored_sessions) AS row_count FROM (
  SELECT 'SessionId' AS column_name, count(*) FILTER (WHERE SessionId IS NULL) AS null_count FROM stored_sessions
  UNION ALL SELECT 'UserId', count(*) FILTER (WHERE UserId IS NULL) FROM stored_sessions
  UNION ALL SELECT 'UserName', count(*) FILTER (WHERE UserName IS NULL) FROM stored_sessions
  UNION ALL SELECT 'VideoId', count(*) FILTER (WHERE VideoId IS NULL) FROM stored_sessions
  UNION ALL SELECT 'Duration', count(*) FILTER (WHERE Duration IS NULL) FROM stored_sessions
  UNION ALL SELECT 'StartedTime', count(*) FILTER (WHERE StartedTime IS NULL) FROM stored_sessions
  UNION ALL SELECT 'Sex', count(*) FILTER (WHERE Sex IS NULL) FROM stored_sessions
)"""

VIEWER_WATCH_SUMMARY_SQL = _S + """
SELECT UserId AS user_id, count(*) AS session_count, count(DISTINCT VideoId) AS video_count,
  CAST(sum(Duration) AS BIGINT) AS total_duration, min(start_ts) AS first_start, max(start_ts) AS last_start
FROM sessions_timed GROUP BY UserId"""

WATCH_TIME_PER_DAY_SQL = _S + """
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day, count(*) AS session_count,
  count(DISTINCT UserId) AS viewer_count, CAST(sum(Duration) AS BIGINT) AS total_duration
FROM sessions_timed WHERE start_ts IS NOT NULL GROUP BY 1"""
