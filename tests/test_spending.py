"""Order amounts and sales classes on small tables that the tests make up."""

import random
from collections import defaultdict
from statistics import median

import pytest

from recordflow.plans import customers, spending
from tests.conftest import rows


def test_unusual_amounts_are_above_ten_times_the_median(spark):
    lines = [f"1,a,b,{x}" for x in (10, 10, 11, 12, 110, 111, 111)] + [f"01,a,b,{x}" for x in (1, 1, 500)] + [f"2,a,b,{x}" for x in (-5, -5, -5, 9, 900)]
    lines += [f"3,a,b,{x}" for x in (1, 2, 3, 4, 26, 25)] + ["3,a", "3,a,b,1.5", ""]
    orders = spending.order_details(spark.createDataFrame([(x,) for x in lines], "value string"))
    # The medians are 12 and 3.5; customers 01 and 2 have too few orders or a negative one.
    assert rows(spending.amounts_above_usual(orders)) == []
    assert rows(spending.amounts_above_usual(orders, times=9.2)) == [("1", "a", "b", 111, 12.0)] * 2
    assert rows(spending.amounts_above_usual(orders, times=7)) == [("1", "a", "b", 110, 12.0), ("1", "a", "b", 111, 12.0), ("1", "a", "b", 111, 12.0), ("3", "a", "b", 25, 3.5), ("3", "a", "b", 26, 3.5)]


@pytest.mark.parametrize("slices", [1, 30])
def test_medians_of_a_hot_customer_span_tasks(spark, slices):
    r = random.Random(2)
    found = [("hot" if r.random() < 0.6 else str(r.randrange(9)), r.choice([r.randrange(-(2**31), 2**31), 5, 6])) for _ in range(500)]
    by = defaultdict(list)
    for c, a in found:
        by[c].append(a)
    got = spending.median_amounts(spark.createDataFrame(found, "customer_id string, amount int").repartition(5), slices)
    assert rows(got) == sorted((c, len(a), float(median(a))) for c, a in by.items())


@pytest.mark.parametrize("slices", [1, 7])
def test_sales_classes_follow_the_running_total(spark, slices):
    totals = [("b", 50), ("a", 50), ("c", 60), ("d", 20), ("e", 10), ("f", 10), ("g", 0), ("h", -9)]
    got = spending.sales_classes(spark.createDataFrame(totals, "customer_id string, total_amount bigint").repartition(3), slices=slices)
    # 200 in all: 'd' starts at exactly 80 percent, 'f' at exactly 95.
    want = [("c", 60, 1, 60, "A"), ("a", 50, 2, 110, "A"), ("b", 50, 3, 160, "A"), ("d", 20, 4, 180, "B"), ("e", 10, 5, 190, "B"), ("f", 10, 6, 200, "C")]
    assert rows(got) == sorted(want)
    assert spending.sales_classes(spark.createDataFrame([], "customer_id string, total_amount bigint")).collect() == []


def test_customer_history_keeps_states_that_come_back(spark):
    found = [("f1", "A", "X", "Rome"), ("f1", "A", "X", "Oslo"), ("f2", "A", "X", "Rome"), ("f3", "A", "X", "rome"), ("f4", "A", "X", "Rome"), ("f4", "A", "X", "Rome")]
    lines = [(f"7,{n},{last},{c}", f) for f, n, last, c in found] + [("Id,Name,LastName,City", "f1"), ("x,A,X,Rome", "f5"), ("8,,,", "f2")]
    typed = customers.typed_customers(spark.createDataFrame(lines * 2, "value string, source_file string").repartition(3))
    assert rows(customers.customer_versions(typed)) == [
        (7, 1, "A", "X", "Rome", "f1", "f3"), (7, 2, "A", "X", "rome", "f3", "f4"), (7, 3, "A", "X", "Rome", "f4", None), (8, 1, "", "", "", "f2", None),
    ]
