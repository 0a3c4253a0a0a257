"""Vector codes against plain integer clustering of small vectors that the tests make up."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from recordflow.llm import vector_codes

TOP = 2**63 - 1


def plain_codes(rows, parts, entries, rounds, scale):
    kept = [(k, label, [max(-TOP - 1, min(TOP, math.floor(x * scale))) for x in v]) for k, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    step = -(-max(len(v) for *_, v in kept) // parts)
    kept = [(k, label, v + [0] * (step * parts - len(v))) for k, label, v in kept]
    first = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[2]))[:entries]
    cut = [[v[i * step : (i + 1) * step] for *_, v in kept] for i in range(parts)]
    books = [[v[i * step : (i + 1) * step] for *_, v in first] for i in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            own = [nearest(p, book)[1] for p in cut[i]]
            for j in set(own):
                members = [p for p, o in zip(cut[i], own) if o == j]
                book[j] = [sum(x) // len(members) for x in zip(*members)]
    found = [[nearest(p, book) for p in c] for c, book in zip(cut, books)]
    errors = [sum(f[n][0] for f in found) for n in range(len(kept))]
    labels = Counter()
    for (_, label, _), e in zip(kept, errors):
        labels[label] += min(e, TOP)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return Counter((k, "".join(f"{f[n][1]:02x}" for f in found), min(errors[n], TOP), min(labels[label], TOP), digest) for n, (k, label, _) in enumerate(kept))


@pytest.mark.parametrize("extreme", [False, True])
def test_codes_equal_plain_clustering(spark, extreme):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 7))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=7) / 9], i % 3 or None) for i in range(250)]
    rows += [(300, [1.0, 2.0], 1), (300, [1.0, 2.0], 1), (301, [], 1), (None, [0.5] * 7, 2), (302, None, 1), (303, [float("nan")], 1), (304, [None, 1.0], 2)]
    if extreme:  # whole numbers beyond those that a double holds, and beyond a long
        rows += [(-1, [2e12] * 7, 5), (-2, [2e12 + 1 / 512] * 7, 5), (400, [1e30, -1e30, 3.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = vector_codes.compress_vectors(df, entries=40)
    assert Counter(map(tuple, got.collect())) == plain_codes(rows, 4, 40, 4, 1024.0)


def test_bounds_spare_most_measurements():
    """After entries move a little, only parts near a border are measured against all entries again."""
    rng = np.random.default_rng(2)
    book = rng.integers(-9000, 9000, (64, 8))
    parts = np.repeat(book, 20, 0) + rng.integers(-50, 50, (1280, 8))
    known = vector_codes.Bounds.measured(parts, book, 8)
    measured = []
    original = vector_codes.order_entries
    vector_codes.order_entries = lambda p, *a: measured.append(len(p)) or original(p, *a)
    try:
        known.follow(parts, book + 3, np.full(64, 9.0), 8)
    finally:
        vector_codes.order_entries = original
    assert sum(measured) == 0 and (known.near[:, 0] == np.repeat(np.arange(64), 20)).all()


def test_empty_table(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
