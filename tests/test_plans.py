"""Plan checks: no Python in the jobs, partial aggregation, pushdown to the scan."""

import os

import pytest

from recordflow.plans import customers, orders, products, ratings, sessions


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        ratings.mean_rating_per_movie_with_title,
        ratings.co_rated_movie_pairs,
        ratings.latest_rating_per_user_movie,
        customers.latest_customer_snapshot,
        orders.cogroup_orders_users,
        sessions.daily_viewers_by_sex,
    ],
)
def test_jobs_stay_in_the_jvm(spark, sf, job):
    p = plan(job(spark, sf))
    assert "Python" not in p and "ArrowEval" not in p


def test_sums_aggregate_partially_before_the_shuffle(spark, sf):
    df = orders.order_total_per_customer(spark, sf)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in p


def test_means_aggregate_before_the_title_join(spark, sf):
    p = plan(ratings.mean_rating_per_movie_with_title(spark, sf))
    assert p.index("partial_avg") > p.index("Join")


def test_name_filter_reaches_the_scan(spark, sf):
    p = plan(products.product_extract_by_name(spark, sf))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,red widget)]" in p
    assert "ReadSchema: struct<name:string,city:string,currency:string>" in p


def test_scan_reads_only_needed_columns(spark, sf):
    p = plan(ratings.distinct_rating_lines(spark, sf))
    assert "ReadSchema: struct<value:string>" in p
