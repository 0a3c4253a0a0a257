"""Rating lines with the smallest and largest legal values pass through every job that reads their time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recordflow.plans import ratings
from tests.conftest import rows

ARRIVED = dt.datetime(2025, 1, 10, 12)


@pytest.fixture()
def folder(spark, tmp_out):
    # Made-up lines: a normal one, both ends of a 64-bit time, and the earliest and latest times that a timestamp holds.
    times = [1736510000, -(2**63), 2**63 - 1, -62135596800, 253402300799]
    feed = [(f"1\t{i}\t4\t{t}", ARRIVED, "ratings/x") for i, t in enumerate(times)]
    spark.createDataFrame(feed, "value string, arrived_at timestamp, source_file string").write.parquet(os.path.join(tmp_out, "rating_feed.parquet"))
    return tmp_out


def test_every_legal_time_is_ingested(spark, folder):
    assert ratings.ingest_rating_lines(spark, folder).count() == 5


def test_lateness_and_sessions_of_far_times(spark, folder):
    (late,) = rows(ratings.late_rating_report(spark, folder))
    assert late[1] >= 2 and late[3] == 1736510400 + 62135596800
    assert ratings.user_activity_sessions(spark, folder).count() >= 2


def test_ingest_splits_each_line_once(spark, folder):
    plan = ratings.ingest_rating_lines(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_strict_title_on_a_complete_catalog(spark, tmp_out):
    feed = [("1\t7\t4\t1736510000", ARRIVED, "ratings/x"), ("2\t7\t5\t1736510000", ARRIVED, "ratings/x")]
    spark.createDataFrame(feed, "value string, arrived_at timestamp, source_file string").write.parquet(os.path.join(tmp_out, "rating_feed.parquet"))
    line = "7|Film (1994)|7-Mar-1994||u|" + "|".join("0" * 19)
    spark.createDataFrame([(line,)], "value string").write.parquet(os.path.join(tmp_out, "movie_lines.parquet"))
    assert rows(ratings.mean_rating_per_movie_strict_title(spark, tmp_out)) == [(7, "Film (1994)", 4.5)]


def test_first_and_last_hours_of_all_time(spark):
    from recordflow.functions.parse import hour_window, unix_seconds_to_timestamp

    last = 9_223_372_036_854
    seconds = spark.createDataFrame([(s,) for s in (0, 3599, -1, last, -last)], "s long")
    ends = [F.unix_seconds(c) for c in hour_window(unix_seconds_to_timestamp(F.col("s")))]
    assert [tuple(r) for r in seconds.select("s", *ends).collect()] == [
        (0, 0, 3600), (3599, 0, 3600), (-1, -3600, 0), (last, last - last % 3600, last), (-last, -last, -last + last % 3600),
    ]
