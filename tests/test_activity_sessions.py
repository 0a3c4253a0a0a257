import datetime as dt
import random

from recordflow.plans.ratings import activity_sessions


def brute_force(rows, gap):
    out = []
    by_user = {}
    for u, m, t in rows:
        by_user.setdefault(u, []).append((t, m))
    for u, items in by_user.items():
        items.sort()
        start = prev = None
        movies = set()
        count = 0
        for t, m in items:
            if prev is not None and (t - prev).total_seconds() > gap:
                out.append((u, start, prev, count, len(movies)))
                start, movies, count = None, set(), 0
            if start is None:
                start = t
            movies.add(m)
            count += 1
            prev = t
        out.append((u, start, prev, count, len(movies)))
    return sorted(out)


def test_hot_user_split_across_slices_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = []
    t = base
    for _ in range(600):  # one user holds most rows, with gaps around the threshold
        t += dt.timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 4000]))
        rows.append((1, rnd.randint(1, 30), t))
    for u in (2, 3):
        for _ in range(20):
            rows.append((u, rnd.randint(1, 30), base + dt.timedelta(seconds=rnd.randint(0, 20000))))
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rated_at timestamp")
    got = sorted(tuple(r) for r in activity_sessions(df, 1800, slices=16).collect())
    assert got == brute_force(rows, 1800)
