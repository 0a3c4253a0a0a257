"""Property tests: round trips and partition laws on generated rows."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions import to_bigint, to_int
from recordflow.operators import route
from recordflow.plans.customers import customer_text
from recordflow.plans.layouts import parse_customers, parse_ratings

# Field text free of the delimiter, CR and line breaks.
field_text = st.text(alphabet=st.characters(blacklist_characters=",\r\n", blacklist_categories=("Cs",)), max_size=12)
customers = st.lists(
    st.tuples(st.integers(-(2**63), 2**63 - 1), field_text, field_text, field_text), min_size=1, max_size=25
)


@settings(max_examples=10, deadline=None)
@given(customers)
def test_export_then_ingest_is_identity(spark, rows_):
    df = spark.createDataFrame(rows_, "id long, name string, last_name string, city string")
    back = parse_customers(customer_text(df)).valid.select("id", "name", "last_name", "city")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows_, key=repr)


raw_lines = st.lists(
    st.one_of(
        st.text(alphabet="0123456789-\t \r+xé", max_size=20),
        st.builds(lambda a, b, c: f"{a}\t{b}\t{c}", st.integers(-10, 10**20), st.integers(-5, 999), st.integers(-3, 2**31 + 5)),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None)
@given(raw_lines)
def test_valid_and_quarantine_partition_the_input(spark, lines):
    import datetime as dt

    df = spark.createDataFrame([(v, dt.datetime(2025, 1, 1), "f") for v in lines], "value string, arrived_at timestamp, source_file string")
    parsed = parse_ratings(df)
    valid, bad = parsed.valid.count(), parsed.quarantine.count()
    assert valid + bad == len(lines)
    expected_valid = 0
    for v in lines:
        line = v[:-1] if v.endswith("\r") else v
        f = line.split("\t")
        ok = len(f) >= 3 and all(re.fullmatch(r"-?[0-9]+", x) for x in f[:3])
        ok = ok and -(2**63) <= int(f[0]) < 2**63 and -(2**63) <= int(f[1]) < 2**63 and -(2**31) <= int(f[2]) < 2**31
        expected_valid += ok
    assert valid == expected_valid


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789- +a", max_size=22), min_size=1, max_size=20))
def test_strict_integers_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r.b, r.i) for r in df.select(to_bigint("v").alias("b"), to_int("v").alias("i")).collect()]
    for v, (b, i) in zip(values, got):
        n = int(v) if re.fullmatch(r"-?[0-9]+", v) else None
        assert b == (n if n is not None and -(2**63) <= n < 2**63 else None)
        assert i == (n if n is not None and -(2**31) <= n < 2**31 else None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["Los Angeles", "Phoenix", "Phoenix ", "los angeles", "", "Reno"]), min_size=1, max_size=30))
def test_routing_is_disjoint_and_covers(spark, cities):
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    routed = route(df, "city", ["Los Angeles", "Phoenix"])
    counts = {r.bucket: r.n for r in routed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(counts.values()) == len(cities)
    assert counts.get(0, 0) == cities.count("Los Angeles") and counts.get(1, 0) == cities.count("Phoenix")
