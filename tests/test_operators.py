import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.operators import (
    combine_by_key,
    count_rows,
    map_cogroups,
    map_column,
    map_groups,
    map_with_resource,
    mean_state,
    merge_means,
    recode,
    route,
    union_all,
)
from tests.conftest import rows


def test_route_is_a_partition(spark):
    df = spark.createDataFrame(
        [("Los Angeles",), ("Phoenix",), ("Phoenix ",), ("los angeles",), ("",), (None,), ("Reno",)], "city string"
    )
    routed = route(df, "city", ["Los Angeles", "Phoenix"]).collect()
    assert [r.bucket for r in routed] == [0, 1, 2, 2, 2, 2, 2]


def test_recode_passes_unknown_codes(spark):
    df = spark.createDataFrame([("1",), ("2",), ("0",), ("Sex",), ("",), (None,)], "sex string")
    assert [r.sex for r in recode(df, "sex", {"1": "M", "2": "F"}).collect()] == ["M", "F", "0", "Sex", "", None]


def test_count_rows_of_empty_input_is_zero(spark):
    assert count_rows(spark.createDataFrame([], "v string")).first()[0] == 0


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([("x",)], "v string")
    assert union_all([a, a, a]).count() == 3


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 10)), min_size=1, max_size=40), st.integers(1, 4))
def test_merged_mean_states_equal_direct_mean(spark, data, parts):
    df = spark.createDataFrame(data, "k int, v int")
    splits = df.randomSplit([1.0] * parts, seed=7)
    states = union_all([mean_state(s, "k", "v") for s in splits])
    merged = {r.k: r.mean for r in merge_means(states, "k").collect()}
    direct = {r.k: r.m for r in df.groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert merged.keys() == direct.keys()
    for k in direct:
        assert merged[k] == pytest.approx(direct[k])


def test_map_column_is_vectorised(spark):
    df = spark.createDataFrame([("ab",), ("c",)], "v string")
    out = map_column(df, lambda s: s.str.len(), "v", "n", "long")
    assert rows(out, "v", "n") == [("ab", 2), ("c", 1)]


class FakeClient:
    """A made-up in-process key-value client for the test."""

    closed = []

    def __init__(self):
        self.data = {1: "one", 2: "two"}

    def mget(self, keys):
        return [self.data.get(k) for k in keys]

    def close(self):
        FakeClient.closed.append(True)


def test_map_with_resource_opens_and_closes_per_partition(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "k long").coalesce(1)

    def look(client, batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(v=client.mget(batch["k"].tolist()))

    out = map_with_resource(df, FakeClient, look, "k long, v string", lambda c: c.close())
    assert rows(out) == [(1, "one"), (2, "two"), (3, None)]


def test_combine_by_key_mean(spark):
    df = spark.createDataFrame([(1, 2), (1, 4), (2, 5), (1, 6)], "k long, v long").repartition(3)

    def create(b):
        g = b.groupby("k")["v"].agg(["sum", "count"]).reset_index()
        return g.rename(columns={"sum": "s", "count": "c"})

    def merge(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "s": [pdf["s"].sum()], "c": [pdf["c"].sum()]})

    def finish(pdf):
        return pd.DataFrame({"k": pdf["k"], "mean": pdf["s"] / pdf["c"]})

    out = combine_by_key(df, "k", create, merge, "k long, s long, c long", "k long, mean double", finish)
    assert rows(out) == [(1, 4.0), (2, 5.0)]


def test_combine_by_key_merges_many_states_in_levels(spark):
    """No call of merge sees more than a few states, though one key has hundreds."""
    df = spark.range(0, 300, 1, 60).selectExpr("0L AS k", "id AS v")
    most = 8

    def merge(pdf):
        assert len(pdf) <= 2 * most, "too many states at once"
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "v": [pdf["v"].sum()]})

    out = combine_by_key(df, "k", lambda b: b, merge, "k long, v long", "k long, v long", lambda s: s, most_states=most)
    assert rows(out) == [(0, 300 * 299 // 2)]


def test_map_groups_and_cogroups(spark):
    a = spark.createDataFrame([(1, 10), (1, 20), (2, 5)], "k long, v long")
    b = spark.createDataFrame([(1, "x"), (3, "y")], "k long, n string")
    sums = map_groups(a, "k", lambda pdf: pd.DataFrame({"k": [pdf.k.iloc[0]], "t": [pdf.v.sum()]}), "k long, t long")
    assert rows(sums) == [(1, 30), (2, 5)]

    def both(l, r):
        k = l.k.iloc[0] if len(l) else r.k.iloc[0]
        return pd.DataFrame({"k": [k], "nl": [len(l)], "nr": [len(r)]})

    out = map_cogroups(a, b, "k", both, "k long, nl long, nr long")
    assert rows(out) == [(1, 2, 1), (2, 1, 0), (3, 0, 1)]


def test_drop_header_anywhere(spark):
    from recordflow.operators import drop_header

    df = spark.createDataFrame([("H",), ("a",), ("H",), ("H\r",)], "value string")
    assert [r.value for r in drop_header(df, "H").collect()] == ["a", "H\r"]


def test_ingest_where_types_only_selected_lines(spark):
    from recordflow.operators import Field, ingest_where

    # Made-up lines: the header and unselected bad ids must never be checked.
    lines = ["Id,Name,LastName,City", "1,A,B,LA", "x,C,D,LA", "y,E,F,SF", "2,G,H"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    parsed = ingest_where(df, ",", 4, "LA", [Field("id", 1, "bigint"), Field("city", 4)], 4)
    assert rows(parsed.valid) == [(1, "LA")]
    assert [r.value for r in parsed.quarantine.collect()] == ["x,C,D,LA"]
