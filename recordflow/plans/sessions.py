"""Jobs over the video session log and the stored columnar sessions.

The log is comma-separated 'SessionId,UserId,UserName,VideoId,Duration,
StartTime,Sex' with a header at the top of each file. The stored form keeps
the column names of the columnar table (StartedTime for StartTime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.parse import iso_instant, utc_date
from recordflow.functions.text import labelled
from recordflow.operators.relational import null_rows, recode
from recordflow.plans.layouts import (
    STORED_SESSION_COLUMNS,
    STORED_SESSION_SCHEMA,
    parse_session_text,
    parse_sessions,
)
from recordflow.sources.readers import read_parquet, read_table
from recordflow.sources.writers import preview, show_preview, write_lines, write_parquet

# Sex codes and their letters; any other code is kept as it is.
SEX_CODES = {"1": "M", "2": "F"}

SESSION_TEXT_COLUMNS = ["sid", "uid", "u_name", "vid", "duration", "start_time", "sex"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_lines")


def typed_sessions(lines: DataFrame) -> DataFrame:
    return parse_sessions(lines).valid


def recode_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven raw text fields per line with sex '1'/'2' recoded to 'M'/'F'.

    Header lines are not removed; they become rows with sex 'Sex'.
    """
    rows = parse_session_text(_lines(spark, data_dir)).valid.select(*SESSION_TEXT_COLUMNS)
    return recode(rows, "sex", SEX_CODES)


def session_text(df: DataFrame) -> DataFrame:
    """'VideoStoreUser(sid=…, uid=…, uName=…, vid=…, duration=…, startTime=…, sex=…)' lines."""
    labels = ["sid", "uid", "uName", "vid", "duration", "startTime", "sex"]
    return df.select(labelled("VideoStoreUser", list(zip(labels, df.columns))).alias("value"))


def write_recoded_session_log(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str) -> None:
    parsed = parse_session_text(_lines(spark, data_dir))
    write_lines(session_text(recode(parsed.valid.select(*SESSION_TEXT_COLUMNS), "sex", SEX_CODES)), out_path)
    write_lines(parsed.quarantine, quarantine_path)


def sessions_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sessions in the stored schema: only Duration is a number; sex is not recoded."""
    return typed_sessions(_lines(spark, data_dir)).select(*STORED_SESSION_COLUMNS)


def write_sessions_to_parquet(spark: SparkSession, data_dir: str, out_path: str, preview_rows: int = 20) -> tuple[str, str]:
    """Preview the input lines, then write the typed sessions and the lines that do not parse."""
    lines = _lines(spark, data_dir)
    show_preview(lines, preview_rows)
    return parse_sessions(lines.select("value")).write(out_path)


def stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir.rstrip('/')}/stored_sessions.parquet", STORED_SESSION_SCHEMA)


def parquet_sessions_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sessions with no missing field as labelled lines; sex not recoded."""
    rows = stored_sessions(spark, data_dir)
    return session_text(rows.where(~null_rows(rows, STORED_SESSION_COLUMNS)))


def parquet_sessions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_sessions(spark, data_dir)
    return rows.where(null_rows(rows, STORED_SESSION_COLUMNS))


def write_parquet_sessions_as_text(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str) -> None:
    write_lines(parquet_sessions_to_text(spark, data_dir), out_path)
    write_parquet(parquet_sessions_quarantine(spark, data_dir), quarantine_path)


def stored_sessions_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per stored column next to the table's row count, in one scan."""
    rows = stored_sessions(spark, data_dir)
    counts = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in STORED_SESSION_COLUMNS],
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in STORED_SESSION_COLUMNS)
    return counts.select(
        F.expr(f"stack({len(STORED_SESSION_COLUMNS)}, {stack}) as (column_name, null_count)"), F.col("_rows").alias("row_count")
    )


def watch_time_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and exact 64-bit total duration per video id text."""
    return sessions_to_parquet(spark, data_dir).groupBy(F.col("VideoId").alias("video_id")).agg(
        F.count(F.lit(1)).alias("session_count"), F.sum(F.col("Duration").cast("bigint")).alias("total_duration")
    )


def daily_viewers_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers and sessions per UTC start day and recoded sex."""
    rows = sessions_to_parquet(spark, data_dir).withColumn("_start", iso_instant("StartedTime")).where(F.col("_start").isNotNull())
    rows = recode(rows, "Sex", SEX_CODES, output="sex")
    return rows.groupBy(utc_date("_start").alias("day"), "sex").agg(
        F.countDistinct("UserId").alias("viewer_count"), F.count(F.lit(1)).alias("session_count")
    )


def session_duration_quantiles_per_video(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of duration per video (rank error 1/accuracy).

    The quantile summaries merge map-side, so the hot video is summarised per
    task before the shuffle.
    """
    q = F.percentile_approx("Duration", [0.5, 0.9], accuracy)
    return (
        sessions_to_parquet(spark, data_dir)
        .groupBy(F.col("VideoId").alias("video_id"))
        .agg(F.count(F.lit(1)).alias("session_count"), q.alias("_q"))
        .select("video_id", "session_count", F.col("_q")[0].alias("p50_duration"), F.col("_q")[1].alias("p90_duration"))
    )


def session_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids seen with two or more distinct contents."""
    return (
        sessions_to_parquet(spark, data_dir)
        .groupBy(F.col("SessionId").alias("session_id"))
        .agg(
            F.countDistinct(F.struct(*STORED_SESSION_COLUMNS)).alias("version_count"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .where(F.col("version_count") >= 2)
    )


def late_session_lines(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Valid sessions whose file date is more than min_days after their UTC start date."""
    rows = typed_sessions(_lines(spark, data_dir)).withColumn("start_time", iso_instant("StartedTime"))
    file_date = F.try_to_date(F.regexp_extract("source_file", r"sessions/([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    return (
        rows.where(F.col("start_time").isNotNull())
        .select(
            F.col("SessionId").alias("session_id"),
            "start_time",
            "source_file",
            F.datediff(file_date, utc_date("start_time")).alias("days_late"),
        )
        .where(F.col("days_late") > min_days)
    )


def viewer_watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: sessions, distinct videos, total duration, first and last start."""
    rows = sessions_to_parquet(spark, data_dir).withColumn("_start", iso_instant("StartedTime"))
    return rows.groupBy(F.col("UserId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.countDistinct("VideoId").alias("video_count"),
        F.sum(F.col("Duration").cast("bigint")).alias("total_duration"),
        F.min("_start").alias("first_start"),
        F.max("_start").alias("last_start"),
    )


def preview_session_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return preview(_lines(spark, data_dir), n)


def watch_time_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC start day: sessions, distinct viewers and exact total watch time.

    Sessions whose start time does not parse are left out.
    """
    rows = sessions_to_parquet(spark, data_dir).withColumn("_start", iso_instant("StartedTime")).where(F.col("_start").isNotNull())
    return rows.groupBy(utc_date("_start").alias("day")).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.countDistinct("UserId").alias("viewer_count"),
        F.sum(F.col("Duration").cast("bigint")).alias("total_duration"),
    )
