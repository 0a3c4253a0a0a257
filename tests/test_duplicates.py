"""Customers that are registered more than once; all names are made up for the tests."""

import random

from recordflow.operators.graphs import components
from recordflow.plans import customers
from tests.conftest import rows

COLUMNS = "id long, name string, last_name string, city string"


def one_edit(a, b):
    """True when two texts are equal or one character apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_named_cases(spark):
    found = [
        (5, "Ann", "Lee", "Rome"), (3, " ANN ", "Lee", "rome "), (9, "Anne", "Lee", "Rome"), (1, "Annie", "Lee", "Rome"),  # a chain
        (2, "Ann", "Lee", "Oslo"), (4, "Ann", "", "Rome"), (6, None, "Lee", "Rome"), (7, "Ann", "Lee", None), (8, "Ann", "Lee", None),
        (10, "Zoë", "Ray", "Bonn"), (11, "Zoe", "Ray", "Bonn"), (12, "Z\U0001f600e", "Ray", "Bonn"), (13, "Zoe", "Roy", "Bonn"), (14, "Zoo", "Rye", "Bonn"),
        (15, "x" * 90, "y", "Bonn"), (16, "x" * 91, "y", "Bonn"), (17, "x" * 90, "z", "Bonn"), (18, "ab", "cd", "Kiel"), (19, "ba", "cd", "Kiel"),
    ]
    out = customers.same_customers(spark.createDataFrame(found, COLUMNS))
    groups = {1: (1, 3, 5, 9), 10: (10, 11, 12, 13), 15: (15, 16, 17)}
    assert rows(out) == sorted(((g, *c) for g, ids in groups.items() for c in found if c[0] in ids), key=repr)
    assert customers.same_customers(spark.createDataFrame([], COLUMNS)).collect() == []


def test_equals_comparing_all_pairs(spark):
    r = random.Random(4)
    found = [(i, "".join(r.choices("abc", k=r.randint(1, 6))), "".join(r.choices("ab", k=r.randint(1, 4))), r.choice("XY")) for i in range(150)]
    group = {i: i for i, *_ in found}
    changed = True
    while changed:
        changed = False
        for i, *a in found:
            for j, *b in found:
                if group[i] < group[j] and a[2] == b[2] and one_edit(f"{a[0]} {a[1]}", f"{b[0]} {b[1]}"):
                    group[j], changed = group[i], True
                elif group[j] < group[i] and a[2] == b[2] and one_edit(f"{a[0]} {a[1]}", f"{b[0]} {b[1]}"):
                    group[i], changed = group[j], True
    sizes = list(group.values())
    expected = [(group[c[0]], *c) for c in found if sizes.count(group[c[0]]) > 1]
    assert rows(customers.same_customers(spark.createDataFrame(found, COLUMNS))) == sorted(expected, key=repr)


def test_names_are_shuffled_before_they_are_cut(spark):
    """The links need one shuffle, and join all names one edit apart; the names are made up for the test."""
    r = random.Random(5)
    names = sorted({(r.choice("XY"), "".join(r.choices("ab", k=r.randint(3, 9)))) for _ in range(200)} | {("X", "c" * 80), ("X", "c" * 81), ("Y", "c" * 80)})
    df = spark.createDataFrame([(*n, i) for i, n in enumerate(names)], "place string, full string, node long")
    links = customers.one_edit_apart(df, most=50)
    assert links._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    found = {r.node: r.component for r in components(links).collect()}
    for i, (place, a) in enumerate(names):
        near = [j for j, (other, b) in enumerate(names) if j != i and other == place and one_edit(a, b)]
        assert {found[j] for j in near} == ({found[i]} if near else set()) and (i in found) == bool(near)


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 400)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert rows(found) == sorted([(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 400)], key=repr)
