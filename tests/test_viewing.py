"""Viewing jobs on small session tables that the tests make up."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from recordflow.operators.relational import conform
from recordflow.operators.timelines import running_sums, with_next
from recordflow.plans import viewing
from recordflow.plans.layouts import STORED_SESSION_SCHEMA
from tests.conftest import rows


def sessions(spark, found):
    """(session, user, video, duration, start) as typed sessions in several partitions."""
    return spark.createDataFrame([(s, u, "x", v, d, t, "1") for s, u, v, d, t in found], STORED_SESSION_SCHEMA).repartition(3)


def test_peaks_count_each_session_once_and_days_it_only_continues(spark):
    found = [
        ("a", "u", "1", 3600, "2025-01-01T10:00:00Z"), ("a", "u", "1", 3600, "2025-01-01T10:00:00Z"), ("a", "u", "1", 7200, "2025-01-01T10:30:00Z"),
        ("b", "u", "1", 60, "2025-01-01T12:29:00Z"), ("c", "u", "1", 60, "2025-01-01T12:30:00Z"),  # c starts as a and b end
        ("d", "u", "1", 3 * 86400, "2025-01-03T23:00:00Z"), ("e", "u", "1", 3600, "2025-01-05T01:00:00+02:00"), ("f", "u", "1", 0, "2025-01-09T00:00:00Z"),
        ("g", "u", "1", 50, "yesterday"), ("h", "u", "1", -5, "2025-01-09T00:00:00Z"), ("i", "u", "1", 86400, "2025-01-10T00:00:00Z"),
    ]
    d = lambda day, h=0, m=0: (date(2025, 1, day), datetime(2025, 1, day, h, m))
    want = [(*d(1, 12, 29), 2), (*d(3, 23), 1), (*d(4, 23), 2), (*d(5), 1), (*d(6), 1), (*d(10), 1)]
    # e runs from 23:00 on the 4th until midnight
    assert rows(viewing.peak_concurrency(sessions(spark, found)), "day", "peak_at", "peak_sessions") == sorted(want, key=repr)


def test_peaks_equal_a_count_of_every_second(spark):
    r = random.Random(5)
    start = datetime(2025, 1, 1, 23, 55)
    found = [(str(r.randrange(25)), "u", "1", r.randrange(1, 90), (start + timedelta(seconds=r.randrange(600))).strftime("%Y-%m-%dT%H:%M:%SZ")) for _ in range(60)]
    running = defaultdict(set)
    for s, _, _, d, t in found:
        for i in range(d):
            running[datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ") + timedelta(seconds=i)].add(s)
    best = {}
    for t in sorted(running):
        if len(running[t]) > best.get(t.date(), (0,))[0]:
            best[t.date()] = (len(running[t]), t)
    assert rows(viewing.peak_concurrency(sessions(spark, found))) == sorted(((day, *b) for day, b in best.items()), key=repr)
    assert viewing.peak_concurrency(sessions(spark, [])).collect() == []


def test_retention_measures_viewers_against_their_first_month(spark):
    found = [("1", "a", "1", 1, "2024-12-31T23:59:59Z"), ("2", "a", "1", 1, "2025-01-01T00:30:00+02:00"), ("3", "a", "1", 1, "2025-02-10T00:00:00Z"), ("3", "a", "1", 1, "2025-02-10T00:00:00Z")]
    found += [("4", "b", "1", 1, "2024-12-01T00:00:00Z"), ("5", "c", "1", 1, "2025-02-01T00:00:00Z"), ("6", "d", "1", 1, "")]
    assert rows(viewing.viewer_retention(sessions(spark, found))) == [(date(2024, 12, 1), 0, 2, 2, 1.0), (date(2024, 12, 1), 2, 1, 2, 0.5), (date(2025, 2, 1), 0, 1, 1, 1.0)]


def test_completion_compares_without_rounding(spark):
    found = [(str(i), "u", v, d, "") for i, (v, d) in enumerate([("42", 90), ("42", 89), ("42", 90), ("42", -5), ("42", 2**31 - 1), ("042", 100), ("7", 100), ("8", 1), ("9", 1)])]
    videos = spark.createDataFrame([(42, None, 100), (7, "t", 112), (8, "t", 0), (9, "t", None), (10, "t", 5)], "video_id bigint, title string, length_seconds int")
    assert rows(viewing.completion_rates(sessions(spark, found), videos)) == [(42, None, 100, 5, 3, 0.6), (7, "t", 112, 1, 0, 0.0)]


def test_next_videos_follow_each_viewers_order(spark):
    t = "2025-01-01T10:00:{:02}Z".format
    found = [("1", "u", "a", 5, t(0)), ("1", "u", "a", 9, t(0)), ("2", "u", "b", 5, t(1)), ("3", "u", "b", 5, t(2)), ("4", "u", "a", 5, t(3)), ("5", "u", "c", 5, t(4)), ("1", "v", "a", 5, t(0)), ("2", "v", "b", 5, t(0)), ("9", "w", "a", 5, "")]
    assert rows(viewing.following_videos(sessions(spark, found))) == [("a", 1, "b", 2, 2 / 3), ("a", 2, "c", 1, 1 / 3), ("b", 1, "a", 1, 1.0)]
    assert rows(viewing.following_videos(sessions(spark, found), places=1)) == [("a", 1, "b", 2, 2 / 3), ("b", 1, "a", 1, 1.0)]


@pytest.mark.parametrize("slices", [1, 5, 40])
def test_timelines_may_span_any_number_of_slices(spark, slices):
    r = random.Random(3)
    found = [("hot" if r.random() < 0.7 else str(r.randrange(5)), i, r.randrange(-9, 9)) for i in range(300)]
    df = spark.createDataFrame(found, "k string, t int, v int").repartition(4)
    total, sums, after = Counter(), [], {}
    for k, t, v in found:
        total[k] += v
        sums.append((k, t, v, total[k]))
    following = []
    for k, t, v in reversed(found):
        following.append((k, t, v, after.get(k)))
        after[k] = v
    assert rows(running_sums(df, ["k"], ["t"], {"s": "v"}, slices)) == sorted(sums, key=repr)
    assert rows(with_next(df, ["k"], ["t"], "v", "n", slices)) == sorted(following, key=repr)


def test_store_merge_keeps_distinct_complete_rows(spark, tmp_path):
    line = "{},u,n,1,{},2025-01-01T00:00:00Z,1".format
    lines = [(line(1, 5), "f"), (line(1, 5), "f"), (line(1, 6), "f"), ("broken", "f"), (line(2, "1h"), "f"), (line(3, 7) + "\r", "f")]
    stored = [("1", "u", "n", "1", 5, "2025-01-01T00:00:00Z", "1"), ("9", "", "N", "1", -5, "", "x"), ("8", None, "n", "1", 5, "", "1")]
    spark.createDataFrame(lines, "value string, source_file string").write.parquet(f"{tmp_path}/session_lines.parquet")
    spark.createDataFrame(stored, STORED_SESSION_SCHEMA).write.parquet(f"{tmp_path}/stored_sessions.parquet")
    viewing.write_merged_sessions(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/bad_lines", f"{tmp_path}/bad_rows")
    merged = spark.read.parquet(f"{tmp_path}/out")
    want = sorted({stored[0], stored[1], ("1", "u", "n", "1", 6, "2025-01-01T00:00:00Z", "1"), ("3", "u", "n", "1", 7, "2025-01-01T00:00:00Z", "1")})
    assert rows(merged) == want
    assert merged.schema.simpleString() == "struct<SessionId:string,UserId:string,UserName:string,VideoId:string,Duration:int,StartedTime:string,Sex:string>"
    assert spark.read.parquet(f"{tmp_path}/bad_lines").count() == 2 and rows(spark.read.parquet(f"{tmp_path}/bad_rows")) == [stored[2]]
    assert rows(viewing.merge_sessions(merged, viewing.sessions_to_parquet(spark, str(tmp_path)))) == want
    with pytest.raises(Exception, match="null in required column UserId"):
        viewing.merge_sessions(merged, spark.createDataFrame(stored, STORED_SESSION_SCHEMA)).write.parquet(f"{tmp_path}/stopped")


def test_conform_refuses_other_types_and_missing_columns(spark):
    df = spark.createDataFrame([(1, "a")], "n bigint, s string")
    assert conform(df, "s string, n bigint").columns == ["s", "n"]
    for schema in ("n int", "t string"):
        with pytest.raises(TypeError, match="column"):
            conform(df, schema)
