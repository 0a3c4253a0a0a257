"""Jobs over viewing sessions: load, retention, completion, what is watched next, and the session store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.parse import iso_instant, utc_date
from recordflow.operators.relational import conform, null_rows
from recordflow.operators.timelines import running_sums, with_next
from recordflow.plans.layouts import STORED_SESSION_COLUMNS, STORED_SESSION_SCHEMA, parse_sessions
from recordflow.plans.sessions import sessions_to_parquet, stored_sessions
from recordflow.sources.readers import read_table
from recordflow.sources.writers import write_parquet

DAY = 86400


def started_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with a valid start, as whole seconds in 'start'."""
    return sessions.withColumn("start", F.unix_seconds(iso_instant("StartedTime"))).where(F.col("start").isNotNull())


# ------------------------------------------------------------------ load


def session_events(sessions: DataFrame) -> DataFrame:
    """Moments at which a session starts (+1) or stops (-1) running; sessions sent more than once count once.

    Rows of a session may overlap in any way. Adding up their starts and ends in
    time order tells where the first one begins and the last one ends.
    """
    rows = started_sessions(sessions).where("Duration > 0")
    edges = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct((F.col("start") + F.col("Duration")).alias("at"), F.lit(-1).alias("step"))))
    changes = rows.select("SessionId", edges).groupBy("SessionId", "at").agg(F.sum("step").alias("step")).where("step <> 0")
    running = running_sums(changes, ["SessionId"], ["at"], {"open": "step"})
    first, last = F.col("open") == F.col("step"), F.col("open") == 0
    return running.where(first | last).select("at", F.when(first, 1).otherwise(-1).alias("step"))


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Per UTC day with a running session: the most sessions at one moment, and the first such moment."""
    changes = session_events(sessions).groupBy("at").agg(F.sum("step").alias("step"))
    span = changes.agg(F.floor(F.min("at") / DAY).alias("a"), F.floor(F.max("at") / DAY).alias("b")).where("a IS NOT NULL")
    # Every midnight is a moment too, so days that only continue older sessions are seen.
    midnights = span.select(F.explode(F.sequence("a", "b")).alias("day")).select((F.col("day") * DAY).alias("at"), F.lit(0).cast("bigint").alias("step"))
    moments = changes.union(midnights).groupBy("at").agg(F.sum("step").alias("step"))
    running = running_sums(moments, [], ["at"], {"open": "step"})
    best = F.max(F.struct("open", (-F.col("at")).alias("minus"))).alias("best")
    days = running.groupBy(F.floor(F.col("at") / DAY).cast("int").alias("day")).agg(best).where("best.open > 0")
    return days.select(F.date_from_unix_date("day").alias("day"), F.col("best.open").alias("peak_sessions"), F.timestamp_seconds(-F.col("best.minus")).alias("peak_at"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the largest number of sessions running at once, to plan streaming capacity."""
    return peak_concurrency(sessions_to_parquet(spark, data_dir))


# ------------------------------------------------- retention, completion


def viewer_retention(sessions: DataFrame) -> DataFrame:
    """Per month of first viewing and months since: how many of its viewers were active, and their share.

    A viewer is reduced to the set of their months before anything is counted.
    """
    month = F.col("month")
    day = utc_date(F.timestamp_seconds("start"))
    seen = started_sessions(sessions).select("UserId", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    viewers = seen.groupBy("UserId").agg(F.min(month).alias("first"), F.collect_list(month).alias("months"))
    active = viewers.select("first", F.explode("months").alias("month")).groupBy("first", (month - F.col("first")).alias("months_later")).agg(F.count("*").alias("active_viewers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_viewers"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("first_month"),
        "months_later", "active_viewers", "cohort_size", (F.col("active_viewers") / F.col("cohort_size")).alias("retention"),
    )


def monthly_viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many viewers of each first month come back in each later month."""
    return viewer_retention(sessions_to_parquet(spark, data_dir))


def completion_rates(sessions: DataFrame, videos: DataFrame, percent: int = 90) -> DataFrame:
    """Per video of known length: its sessions and the share that watched at least 'percent' of it.

    Sessions are counted per video and duration first, so a popular video meets
    its length in few rows.
    """
    counted = sessions.groupBy("VideoId", "Duration").agg(F.count("*").alias("n"))
    known = videos.where("length_seconds >= 1").withColumn("VideoId", F.col("video_id").cast("string"))
    done = F.col("Duration").cast("bigint") * 100 >= F.col("length_seconds").cast("bigint") * percent
    rates = counted.join(known, "VideoId").groupBy("video_id", "title", "length_seconds").agg(
        F.sum("n").alias("session_count"), F.sum(F.when(done, F.col("n")).otherwise(0)).alias("completed_count")
    )
    return rates.withColumn("completion_rate", F.col("completed_count") / F.col("session_count"))


def session_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video, the share of sessions that watched nearly all of it."""
    return completion_rates(sessions_to_parquet(spark, data_dir), read_table(spark, data_dir, "videos"))


# ---------------------------------------------------------- next videos


def following_videos(sessions: DataFrame, places: int = 5) -> DataFrame:
    """Per video, the videos that its viewers most often start next, with their share of all such steps."""
    views = started_sessions(sessions).select("UserId", "start", "SessionId", "VideoId").distinct()
    steps = with_next(views, ["UserId"], ["start", "SessionId", "VideoId"], "VideoId", "next_video_id").where(F.col("next_video_id") != F.col("VideoId"))
    counts = steps.groupBy(F.col("VideoId").alias("video_id"), "next_video_id").agg(F.count("*").alias("step_count"))
    totals = counts.groupBy("video_id").agg(F.sum("step_count").alias("steps"))
    rank = F.row_number().over(Window.partitionBy("video_id").orderBy(F.desc("step_count"), "next_video_id"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= places)
    return best.join(totals, "video_id").select("video_id", "rank", "next_video_id", "step_count", (F.col("step_count") / F.col("steps")).alias("share"))


def next_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every video, what viewers most often watch next."""
    return following_videos(sessions_to_parquet(spark, data_dir))


# ---------------------------------------------------------------- store


def merge_sessions(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct rows of both tables, checked against the stored schema; rows with a null stop the job.

    Merging the same log again changes nothing.
    """
    both = stored.select(*STORED_SESSION_COLUMNS).union(log.select(*STORED_SESSION_COLUMNS)).distinct()
    return conform(both, STORED_SESSION_SCHEMA, required=STORED_SESSION_COLUMNS)


def merge_sessions_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sessions that are complete, together with those of the session log, each once."""
    stored = stored_sessions(spark, data_dir)
    return merge_sessions(stored.where(~null_rows(stored, STORED_SESSION_COLUMNS)), sessions_to_parquet(spark, data_dir))


def write_merged_sessions(spark: SparkSession, data_dir: str, out_path: str, log_quarantine: str, store_quarantine: str) -> None:
    """Write the merged sessions, the log lines that do not parse, and the stored rows with a null."""
    write_parquet(merge_sessions_into_store(spark, data_dir), out_path)
    write_parquet(parse_sessions(read_table(spark, data_dir, "session_lines")).quarantine, log_quarantine)
    stored = stored_sessions(spark, data_dir)
    write_parquet(stored.where(null_rows(stored, STORED_SESSION_COLUMNS)), store_quarantine)
