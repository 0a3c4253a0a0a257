"""Approximate queries against brute-force exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from recordflow.plans import ratings, sessions


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_distinct_raters_within_five_percent(spark, data_root, size):
    sf = os.path.join(data_root, size)
    est = ratings.approx_distinct_users_per_movie(spark, sf)
    exact = ratings.valid_ratings(spark, sf).groupBy("movie_id").agg(F.countDistinct("user_id").alias("n"))
    joined = exact.join(est, "movie_id", "full")
    assert joined.where(F.col("n").isNull() | F.col("estimated_users").isNull()).count() == 0
    assert joined.where(F.abs(F.col("estimated_users") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_heavy_hitters_rule(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    got = {r.movie_id: r.estimated_share for r in ratings.approx_heavy_hitter_movies(spark, sf).collect()}
    valid = ratings.valid_ratings(spark, sf)
    total = valid.count()
    true = {r.movie_id: r.c / total for r in valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert {m for m, s in true.items() if s >= 0.01} <= set(got)
    assert all(true[m] >= 0.005 and abs(s - true[m]) <= 0.002 for m, s in got.items())


def test_duration_quantiles_rank_error(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    q = {r.video_id: r for r in sessions.session_duration_quantiles_per_video(spark, sf).collect()}
    groups = {}
    for r in sessions.sessions_to_parquet(spark, sf).select("VideoId", "Duration").collect():
        groups.setdefault(r.VideoId, []).append(r.Duration)
    for vid, ds in groups.items():
        ds.sort()
        n = len(ds)
        row = q[vid]
        assert row.session_count == n
        for qq, val in ((0.5, row.p50_duration), (0.9, row.p90_duration)):
            ranks = [k + 1 for k, d in enumerate(ds) if d == val]
            assert ranks and min(abs(k - qq * n) for k in ranks) <= 0.01 * n + 1
