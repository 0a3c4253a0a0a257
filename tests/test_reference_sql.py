"""Each job against its DuckDB reference SQL, on the small and the odd tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from recordflow.plans import (
    customers,
    customers_sql,
    orders,
    orders_sql,
    products,
    products_sql,
    ratings,
    ratings_sql,
    sessions,
    sessions_sql,
    text_lines,
    text_lines_sql,
)

TABLES = ["rating_feed", "movie_lines", "customer_lines", "user_lines", "order_lines", "return_lines",
          "session_lines", "stored_sessions", "products"]

CASES = [
    (customers.ingest_customer_lines, customers_sql.INGEST_CUSTOMER_LINES_SQL),
    (customers.customers_in_city, customers_sql.CUSTOMERS_IN_CITY_SQL),
    (customers.customers_in_city_with_header, customers_sql.CUSTOMERS_IN_CITY_WITH_HEADER_SQL),
    (customers.merge_customer_files, customers_sql.MERGE_CUSTOMER_FILES_SQL),
    (customers.route_customers_by_city, customers_sql.ROUTE_CUSTOMERS_BY_CITY_SQL),
    (customers.latest_customer_snapshot, customers_sql.LATEST_CUSTOMER_SNAPSHOT_SQL),
    (customers.upsert_customer_table, customers_sql.LATEST_CUSTOMER_SNAPSHOT_SQL),
    (customers.customers_per_city, customers_sql.CUSTOMERS_PER_CITY_SQL),
    (customers.customer_version_conflicts, customers_sql.CUSTOMER_VERSION_CONFLICTS_SQL),
    (customers.export_customers_delimited, customers_sql.EXPORT_CUSTOMERS_DELIMITED_SQL),
    (customers.customer_file_quality_report, customers_sql.CUSTOMER_FILE_QUALITY_REPORT_SQL),
    (orders.order_total_per_customer, orders_sql.ORDER_TOTAL_PER_CUSTOMER_SQL),
    (orders.order_amounts_grouped, orders_sql.ORDER_AMOUNTS_GROUPED_SQL),
    (orders.order_amount_stats_per_customer, orders_sql.ORDER_AMOUNT_STATS_PER_CUSTOMER_SQL),
    (orders.count_order_lines, orders_sql.COUNT_ORDER_LINES_SQL),
    (orders.distinct_order_lines, orders_sql.DISTINCT_ORDER_LINES_SQL),
    (orders.orders_with_users, orders_sql.ORDERS_WITH_USERS_SQL),
    (orders.orders_left_join_users, orders_sql.ORDERS_LEFT_JOIN_USERS_SQL),
    (orders.users_right_join_orders, orders_sql.USERS_RIGHT_JOIN_ORDERS_SQL),
    (orders.cogroup_orders_users, orders_sql.COGROUP_ORDERS_USERS_SQL),
    (orders.orders_without_returns, orders_sql.ORDERS_WITHOUT_RETURNS_SQL),
    (orders.orders_of_returning_customers, orders_sql.ORDERS_OF_RETURNING_CUSTOMERS_SQL),
    (orders.users_without_orders, orders_sql.USERS_WITHOUT_ORDERS_SQL),
    (orders.orders_with_user_and_return_flag, orders_sql.ORDERS_WITH_USER_AND_RETURN_FLAG_SQL),
    (ratings.rating_feed_quality_report, ratings_sql.RATING_FEED_QUALITY_REPORT_SQL),
    (ratings.rating_quarantine_lines, ratings_sql.RATING_QUARANTINE_LINES_SQL),
    (ratings.catalog_quarantine_lines, ratings_sql.CATALOG_QUARANTINE_LINES_SQL),
    (ratings.mean_rating_per_genre_month, ratings_sql.MEAN_RATING_PER_GENRE_MONTH_SQL),
    (ratings.user_genre_affinity, ratings_sql.USER_GENRE_AFFINITY_SQL),
    (ratings.movie_rating_drift, ratings_sql.MOVIE_RATING_DRIFT_SQL),
    (sessions.watch_time_per_day, sessions_sql.WATCH_TIME_PER_DAY_SQL),
    (orders.order_lines_quality_report, orders_sql.ORDER_LINES_QUALITY_REPORT_SQL),
    (ratings.monthly_mean_rating_per_movie, ratings_sql.MONTHLY_MEAN_RATING_PER_MOVIE_SQL),
    (ratings.daily_movie_ratings_rolling_7day, ratings_sql.DAILY_MOVIE_RATINGS_ROLLING_7DAY_SQL),
    (ratings.top_movies_by_mean_rating, ratings_sql.TOP_MOVIES_BY_MEAN_RATING_SQL),
    (ratings.movie_popularity_rank, ratings_sql.MOVIE_POPULARITY_RANK_SQL),
    (ratings.user_rating_summary, ratings_sql.USER_RATING_SUMMARY_SQL),
    (ratings.latest_rating_per_user_movie, ratings_sql.LATEST_RATING_PER_USER_MOVIE_SQL),
    (ratings.mean_rating_latest_only, ratings_sql.MEAN_RATING_LATEST_ONLY_SQL),
    (ratings.mean_rating_per_genre, ratings_sql.MEAN_RATING_PER_GENRE_SQL),
    (ratings.mean_rating_per_release_year, ratings_sql.MEAN_RATING_PER_RELEASE_YEAR_SQL),
    (ratings.co_rated_movie_pairs, ratings_sql.CO_RATED_MOVIE_PAIRS_SQL),
    (ratings.title_word_counts, ratings_sql.TITLE_WORD_COUNTS_SQL),
    (ratings.distinct_rating_lines, ratings_sql.DISTINCT_RATING_LINES_SQL),
    (ratings.ingest_rating_lines, ratings_sql.INGEST_RATING_LINES_SQL),
    (ratings.ingest_movie_catalog, ratings_sql.INGEST_MOVIE_CATALOG_SQL),
    (ratings.mean_rating_per_movie_with_title, ratings_sql.MEAN_RATING_PER_MOVIE_WITH_TITLE_SQL),
    (ratings.enrich_ratings_with_title, ratings_sql.ENRICH_RATINGS_WITH_TITLE_SQL),
    (ratings.mean_rating_partial_states, ratings_sql.MEAN_RATING_PARTIAL_STATES_SQL),
    (ratings.catalog_duplicate_ids, ratings_sql.CATALOG_DUPLICATE_IDS_SQL),
    (ratings.rated_movies_missing_from_catalog, ratings_sql.RATED_MOVIES_MISSING_FROM_CATALOG_SQL),
    (ratings.catalog_movies_never_rated, ratings_sql.CATALOG_MOVIES_NEVER_RATED_SQL),
    (ratings.rating_histogram_per_movie, ratings_sql.RATING_HISTOGRAM_PER_MOVIE_SQL),
    (ratings.hourly_rating_counts_event_time, ratings_sql.HOURLY_RATING_COUNTS_EVENT_TIME_SQL),
    (ratings.late_rating_report, ratings_sql.LATE_RATING_REPORT_SQL),
    (ratings.user_activity_sessions, ratings_sql.USER_ACTIVITY_SESSIONS_SQL),
    (sessions.recode_session_log, sessions_sql.RECODE_SESSION_LOG_SQL),
    (sessions.sessions_to_parquet, sessions_sql.SESSIONS_TO_PARQUET_SQL),
    (sessions.parquet_sessions_to_text, sessions_sql.PARQUET_SESSIONS_TO_TEXT_SQL),
    (sessions.watch_time_per_video, sessions_sql.WATCH_TIME_PER_VIDEO_SQL),
    (sessions.daily_viewers_by_sex, sessions_sql.DAILY_VIEWERS_BY_SEX_SQL),
    (sessions.session_id_conflicts, sessions_sql.SESSION_ID_CONFLICTS_SQL),
    (sessions.late_session_lines, sessions_sql.LATE_SESSION_LINES_SQL),
    (sessions.stored_sessions_null_report, sessions_sql.STORED_SESSIONS_NULL_REPORT_SQL),
    (sessions.viewer_watch_summary, sessions_sql.VIEWER_WATCH_SUMMARY_SQL),
    (text_lines.uppercase_lines, text_lines_sql.UPPERCASE_LINES_SQL),
    (text_lines.lines_keyed_by_length, text_lines_sql.LINES_KEYED_BY_LENGTH_SQL),
    (products.product_extract_by_name, products_sql.PRODUCT_EXTRACT_BY_NAME_SQL),
    (products.products_per_city_currency, products_sql.PRODUCTS_PER_CITY_CURRENCY_SQL),
    (products.products_snapshot_to_parquet, products_sql.PRODUCTS_SNAPSHOT_TO_PARQUET_SQL),
]


def _norm(v):
    if v is None or isinstance(v, (bool, int, str)):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return tuple(_norm(x) for x in v)


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    path, con = folder
    assert _bag(job(spark, path).collect()) == _bag(con.execute(sql).fetchall())
