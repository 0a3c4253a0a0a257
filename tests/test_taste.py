"""Comparisons of users and movies by their ratings, against plain versions on small tables that the tests make up."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.plans import taste
from recordflow.plans.ratings import genre_sums, rated_together
from tests.conftest import rows


def test_correlations_equal_a_plain_version(spark):
    r = random.Random(7)
    found = {(u, m): r.choice([1, 2, 3, 4, 5, 5, 2**31 - 1 if m == 3 else 4, -(2**31) if m == 4 else 2]) for u in range(40) for m in range(8) if m == 0 or r.random() < 0.7}
    found |= {(u, 9): 3 for u in range(40)}  # always the same rating
    by = defaultdict(dict)
    for (u, m), x in found.items():
        by[m][u] = x
    want = []
    for m in by:
        scored = []
        for o in set(by) - {m}:
            common = by[m].keys() & by[o].keys()
            x, y = ([by[i][u] for u in common] for i in (m, o))
            n, spread = len(common), lambda a, b: len(a) * sum(i * j for i, j in zip(a, b)) - sum(a) * sum(b)
            if n >= 15 and spread(x, x) and spread(y, y):
                scored.append((-round(spread(x, y) / math.sqrt(spread(x, x)) / math.sqrt(spread(y, y)), 6), -n, o))
        want += [(m, i + 1, o, -n, -s) for i, (s, n, o) in enumerate(sorted(x for x in scored if x[0] < 0)[:3])]
    got = taste.most_alike(spark.createDataFrame([(*k, x) for k, x in found.items()], "user_id long, movie_id long, rating int").repartition(4), min_common=15, places=3, block_size=3)
    got = [tuple(r) for r in got.collect()]
    assert sorted(x[:4] for x in got) == sorted(x[:4] for x in want)
    assert [x[4] for x in sorted(got)] == pytest.approx([x[4] for x in sorted(want)], abs=1.1e-6)


def test_fair_ratings_solve_the_least_squares_problem(spark):
    r = random.Random(1)
    found = [(u, m, r.randint(1, 5)) for u in range(15) for m in range(10) if r.random() < (0.9 if m < 3 else 0.2)]
    users, movies = sorted({f[0] for f in found}), sorted({f[1] for f in found})
    mean = sum(f[2] for f in found) / len(found)
    a = np.zeros((len(found), len(users) + len(movies)))
    for i, (u, m, _) in enumerate(found):
        a[i, users.index(u)] = a[i, len(users) + movies.index(m)] = 1
    offsets = np.linalg.solve(a.T @ a + 5 * np.eye(a.shape[1]), a.T @ np.array([f[2] - mean for f in found]))
    got = {r.movie_id: r for r in taste.fair_ratings(spark.createDataFrame(found, "user_id long, movie_id long, rating int")).collect()}
    assert sorted(got) == movies
    for m, c in zip(movies, offsets[len(users) :]):
        own = [f[2] for f in found if f[1] == m]
        assert got[m].fair_rating == pytest.approx(mean + c, rel=1e-3) and (got[m].rating_count, got[m].mean_rating) == (len(own), pytest.approx(sum(own) / len(own)))


@pytest.mark.parametrize("slices, most", [(1, 0), (9, 0), (9, 30), (9, 250_000)])
def test_known_means_never_see_later_arrivals(spark, slices, most):
    r = random.Random(4)
    start = datetime(2025, 1, 1)
    found = []
    for _ in range(120):
        made = start + timedelta(seconds=r.randrange(60))
        found.append((r.randrange(4), 127 if r.random() < 0.6 else r.randrange(3), r.randint(-1, 6), made, made + timedelta(seconds=r.randrange(-3, 30))))
    found += [(*f[:4], f[4] + timedelta(seconds=9)) for f in found[:20]] + found[:5] + [(1, 1, 5, None, start)]
    known = {}
    for *rating, arrived in found:
        if rating[3]:
            known[tuple(rating)] = min(arrived, known.get(tuple(rating), arrived))
    want = []
    for k in known:
        out = []
        for i in (1, 0):
            seen = [o[2] for o, arrived in known.items() if o != k and o[i] == k[i] and arrived < k[3]]
            out += [len(seen), sum(seen) / len(seen) if seen else None]
        want.append((*k, *out))
    df = spark.createDataFrame(found, "user_id long, movie_id long, rating int, rated_at timestamp, arrived_at timestamp").repartition(3)
    assert rows(taste.with_known_means(df, slices, most)) == sorted(want, key=repr)


def test_samples_merge_in_any_grouping(spark):
    start = datetime(2025, 1, 1)
    found = [(u, u % 2 if u < 90 else 2, 3, None, start + timedelta(hours=u % 50)) for u in range(100)] + [(7, 3, 5, None, start)] * 30
    df = spark.createDataFrame(found, "user_id long, movie_id long, rating int, rated_at timestamp, arrived_at timestamp")
    samples = taste.sample_days(df.repartition(5), size=12)
    whole = rows(taste.merge_samples(samples, 12))
    assert Counter(r[1] for r in whole) == {0: 12, 1: 12, 2: 10, 3: 12}
    early, late = (taste.merge_samples(samples.where(f"day {sign} DATE'2025-01-02'"), 12) for sign in ("<", ">="))
    assert rows(taste.merge_samples(late.union(early), 12)) == whole == rows(taste.merge_samples(taste.sample_days(df.coalesce(1), size=12), 12))
    assert rows(taste.merge_samples(taste.sample_days(df, size=12, seed=2), 12)) != whole


def test_every_line_is_equally_likely_to_be_drawn(spark):
    """200 movies with the same 10 users: each user is drawn in about 3 of 10 samples of three."""
    found = [(u, m, 1 + u % 5, None, datetime(2025, 1, 1 + u)) for m in range(200) for u in range(10)]
    df = spark.createDataFrame(found, "user_id long, movie_id long, rating int, rated_at timestamp, arrived_at timestamp")
    drawn = Counter(r.user_id for r in taste.merge_samples(taste.sample_days(df, size=3), 3).collect())
    assert sum(drawn.values()) == 600 and all(35 < n < 88 for n in drawn.values()) and len(drawn) == 10


def test_affinity_is_the_lift_over_the_users_mean(spark):
    ratings = spark.createDataFrame([(1, 1, 5), (1, 1, 4), (1, 2, 1), (1, 3, 2), (2, 3, 3)], "user_id long, movie_id long, rating int")
    genres = spark.createDataFrame([(1, "war"), (1, "drama"), (2, "drama")], "movie_id long, genre string")
    got = {r.user_id: r.affinity for r in taste.genre_affinities(ratings, genres, ["drama", "war", "noir"]).collect()}
    assert got == {1: pytest.approx([10 / 3 - 3, 1.5, 0]), 2: [0, 0, 0]}


def test_taste_groups_hold_alike_users_and_place_new_ones(spark, data_root, tmp_path):
    """Nearly every user stands nearest to the mean of their own group, and groups explain part of the spread."""
    path = f"{tmp_path}/model"
    found = {r.user_id: r.taste_cluster for r in taste.user_taste_clusters(spark, f"{data_root}/sf0.01", path).collect()}
    genres = taste.parse_catalog_genres(taste.read_table(spark, f"{data_root}/sf0.01", "movie_lines")).distinct()
    affinities = taste.genre_affinities(taste.valid_ratings(spark, f"{data_root}/sf0.01"), genres)
    told = affinities.collect()
    x, own = np.array([r.affinity for r in told]), np.array([found[r.user_id] for r in told])
    assert len(told) == len(found) and own.min() >= 0 and own.max() < 8
    centres = np.array([x[own == k].mean(0) if (own == k).any() else np.full(x.shape[1], np.inf) for k in range(8)])
    apart = ((x[:, None] - centres) ** 2).sum(2)
    mine = apart[np.arange(len(x)), own]
    assert (mine <= apart.min(1) + 1e-9).mean() >= 0.95
    assert mine.sum() <= 0.93 * ((x - x.mean(0)) ** 2).sum()
    new = spark.createDataFrame([(-1, told[0].affinity)], "user_id long, affinity array<double>")
    assert rows(taste.assign_taste_groups(new, path)) == [(-1, found[told[0].user_id])]


def test_pairs_of_movies_are_dealt_before_they_are_made(spark):
    """Grouping the pairs shuffles nothing more, and every user's pairs are there once."""
    stars = {(u, m): u * m % 5 for u in range(12) for m in range(1, 12) if u % m < 3}
    rated = spark.createDataFrame([(*k, x) for k, x in stars.items()], "user_id long, movie_id long, rating int")
    pairs = rated_together(rated, 2, ["rating"], block_size=5)
    grouped = pairs.groupBy("part", "movie_a", "movie_b").agg(F.count("*"), F.sum(F.col("rating_a") * 10 + F.col("rating_b")))

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")

    assert exchanges(grouped) == exchanges(pairs)
    expected = {}
    for (u, a), x in stars.items():
        for b in range(a + 1, 12):
            if (u, b) in stars and all(sum(m == c for _, m in stars) >= 2 for c in (a, b)):
                n, s = expected.get((a, b), (0, 0))
                expected[a, b] = n + 1, s + x * 10 + stars[u, b]
    assert sorted(tuple(r)[1:] for r in grouped.collect()) == sorted((*k, *v) for k, v in expected.items())


def test_repeated_ratings_count_once_in_pairs_and_raters(spark):
    rated = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 5), (2, 6), (2, 6), (3, 6), (4, 7)], "user_id long, movie_id long").repartition(3)
    pairs = rated_together(rated, 1, with_itself=True).groupBy("part", "movie_a", "movie_b").count()
    assert rows(pairs, "movie_a", "movie_b", "count") == [(5, 5, 2), (5, 6, 2), (6, 6, 3), (7, 7, 1)]


def test_no_task_holds_two_parts_of_the_pairs(spark):
    rated = spark.createDataFrame([(u, m) for u in range(6) for m in range(40)], "user_id long, movie_id long")
    held = rated_together(rated, 2, block_size=20).select("part", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r.task for r in held}) == len({r.part for r in held}) == len(held) > 4


def test_short_timelines_are_not_cut_into_slices(spark, monkeypatch):
    monkeypatch.setattr(taste, "running_sums", None)
    at = datetime(2025, 1, 1)
    df = spark.createDataFrame([(u, 1, u, at + timedelta(hours=u), at + timedelta(hours=u)) for u in (1, 2, 3)], "user_id long, movie_id long, rating int, rated_at timestamp, arrived_at timestamp")
    assert rows(taste.with_known_means(df), "user_id", "movie_count", "movie_mean", "user_count") == [(1, 0, None, 0), (2, 1, 1.0, 0), (3, 2, 1.5, 0)]


def test_users_are_dealt_to_tasks_before_their_genres_are_added_up(spark):
    ratings = spark.createDataFrame([(1, 1, 4), (1, 2, 1), (2, 1, 5)], "user_id long, movie_id long, rating int")
    genres = spark.createDataFrame([(1, "war"), (1, "war"), (1, "drama")], "movie_id long, genre string")
    for sums in (genre_sums(ratings, genres), taste.genre_affinities(ratings, genres)):
        plan = sums._jdf.queryExecution().executedPlan().toString().split("\n")
        dealt = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(user_id" in line)
        assert sum("HashAggregate(keys=[user_id" in line for line in plan[:dealt]) == 2
