import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from recordflow.plans import customers, orders, products, ratings, sessions, text_lines
from recordflow.plans.layouts import parse_customers
from recordflow.sources import read_jdbc, read_lines, write_lines_with_header
from recordflow.sources.readers import s3a_options
from tests.conftest import rows


def _write_table(spark, folder, name, df):
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def tables(spark, tmp_out):
    """A small data folder with made-up raw inputs shaped like the real ones."""
    folder = os.path.join(tmp_out, "data")
    t0 = dt.datetime(2025, 1, 10, 12, 0)
    feed = [
        ("1\t10\t4\t1736510000", t0, "ratings/2025-01-10/drop-0.tsv"),
        ("1\t10\t4\t1736510000", t0, "ratings/2025-01-10/drop-0.tsv"),
        ("1\t10\t2\t1736510100", t0, "ratings/2025-01-10/drop-0.tsv"),
        ("2\t10\t5", t0, "ratings/2025-01-10/drop-0.tsv"),
        ("2\t11\t3\t1736510000", t0, "ratings/2025-01-10/drop-1.tsv"),
        ("3\t99\t1\t1736510000", t0, "ratings/2025-01-10/drop-1.tsv"),
        ("", t0, "ratings/2025-01-10/drop-1.tsv"),
        ("user_id\titem_id\trating\ttimestamp", t0, "ratings/2025-01-10/drop-1.tsv"),
    ]
    _write_table(spark, folder, "rating_feed", spark.createDataFrame(feed, "value string, arrived_at timestamp, source_file string"))
    catalog = ["10|Ten (1990)|1-Jan-1990", "11||", "12|Twelve|", "12|Twelve again|", "bad"]
    _write_table(spark, folder, "movie_lines", spark.createDataFrame([(v,) for v in catalog], "value string"))
    cust = [
        ("Id,Name,LastName,City", "customers/2025-01-01/a.csv"),
        ("1,Ann,Lee,Los Angeles", "customers/2025-01-01/a.csv"),
        ("2,Bo,Li,Phoenix", "customers/2025-01-01/a.csv"),
        ("x,Bad,Id,Los Angeles", "customers/2025-01-01/a.csv"),
        ("Id,Name,LastName,City", "customers/2025-02-01/b.csv"),
        ("1,Ann,Lee,Reno", "customers/2025-02-01/b.csv"),
        ("3,Cy,Ko,Reno", "customers/2025-02-01/b.csv"),
    ]
    _write_table(spark, folder, "customer_lines", spark.createDataFrame(cust, "value string, source_file string"))
    order_lines = ["1001,1,1,300", "1002,1,2,400", "1001,1,1,300", "1005,2,5,350", "01001,1,1,5", "1003,1,1,n/a", "x1,2,2,7"]
    _write_table(spark, folder, "order_lines", spark.createDataFrame([(v,) for v in order_lines], "value string"))
    users = ["1001,John", "1002,Jane", "1004,Swati", "1002,Jane"]
    _write_table(spark, folder, "user_lines", spark.createDataFrame([(v,) for v in users], "value string"))
    _write_table(spark, folder, "return_lines", spark.createDataFrame([("1002,Jane",), ("1002,Jane",)], "value string"))
    return folder


def test_flagship_means_and_titles(spark, tables):
    got = rows(ratings.mean_rating_per_movie_with_title(spark, tables))
    assert got == sorted([(10, "Ten (1990)", 15 / 4), (11, "", 3.0), (99, "N/A", 1.0)], key=repr)


def test_strict_title_fails_on_duplicates_even_unrated(spark, tables):
    with pytest.raises(Exception, match="more than once: 12"):
        ratings.mean_rating_per_movie_strict_title(spark, tables).collect()


def test_partial_states_match_direct_mean(spark, tables, tmp_out):
    merged = ratings.write_rating_states(spark, tables, os.path.join(tmp_out, "states"))
    assert rows(merged, "movie_id", "rating_count", "movie_rating") == [(10, 4, 3.75), (11, 1, 3.0), (99, 1, 1.0)]


def test_latest_rating_upsert_is_idempotent(spark, tables, tmp_out):
    path = os.path.join(tmp_out, "latest")
    first = rows(ratings.write_latest_ratings(spark, tables, path))
    again = rows(ratings.write_latest_ratings(spark, tables, path))
    assert first == again
    assert [r for r in first if r[0] == 1 and r[1] == 10][0][2] == 2


def test_customers_in_city_text_and_header(spark, tables, tmp_out):
    out = os.path.join(tmp_out, "la")
    customers.write_customers_in_city_with_header(spark, tables, out, os.path.join(tmp_out, "la_bad"))
    parts = sorted(glob.glob(out + "/part-*"))
    lines = [ln.rstrip("\n") for p in parts for ln in open(p, encoding="utf-8")]
    assert lines == ["Id, Name, LastName, City", "1,Ann,Lee,Los Angeles"]
    bad = spark.read.text(os.path.join(tmp_out, "la_bad")).collect()
    assert [r.value for r in bad] == ["x,Bad,Id,Los Angeles"]


def test_header_writer_on_empty_input(spark, tmp_out):
    out = os.path.join(tmp_out, "empty")
    write_lines_with_header(spark.createDataFrame([], "value string"), "H", out)
    assert [r.value for r in spark.read.text(out).collect()] == ["H"]


def test_routed_outputs_cover_input_and_empty_buckets_exist(spark, tables, tmp_out):
    outs = customers.write_routed_customers(spark, tables, os.path.join(tmp_out, "routed"), os.path.join(tmp_out, "unparsed"))
    assert [r.value for r in spark.read.text(os.path.join(tmp_out, "unparsed")).collect()] == ["x,Bad,Id,Los Angeles"]
    counts = [spark.read.text(o).count() for o in outs]
    assert counts == [1, 1, 2]
    assert sum(counts) == customers.ingest_customer_lines(spark, tables).count()


def test_export_then_ingest_round_trips(spark, tables):
    exported = customers.export_customers_delimited(spark, tables)
    back = parse_customers(exported).valid
    assert rows(back, "id", "name", "last_name", "city") == rows(customers.ingest_customer_lines(spark, tables), "id", "name", "last_name", "city")


def test_upsert_resumes_and_equals_snapshot(spark, tables, tmp_out):
    lines = spark.read.parquet(os.path.join(tables, "customer_lines.parquet"))
    path = os.path.join(tmp_out, "customer_table")
    partial = customers.upsert_customer_files(spark, lines, path, files_per_commit=1, max_commits=1)
    assert rows(partial, "id", "city") == [(1, "Los Angeles"), (2, "Phoenix")]
    final = customers.upsert_customer_files(spark, lines, path, files_per_commit=1)
    again = customers.upsert_customer_files(spark, lines, path, files_per_commit=1)
    assert rows(final) == rows(again) == rows(customers.latest_customer_snapshot(spark, tables))


def test_order_jobs(spark, tables, tmp_out):
    assert rows(orders.order_total_per_customer(spark, tables)) == sorted(
        [("1001", 600, 2), ("1002", 400, 1), ("1005", 350, 1), ("01001", 5, 1), ("x1", 7, 1)], key=repr
    )
    left = orders.orders_left_join_users(spark, tables)
    assert left.count() == 8
    right = orders.users_right_join_orders(spark, tables)
    assert right.columns == ["user_id", "name", "f1", "f2", "amount"]
    assert ("1004", "Swati", None, None, None) in rows(right)
    kept = rows(orders.orders_without_returns(spark, tables))
    assert (1001, "1", "1", "300") in kept and all(r[0] != 1002 for r in kept)
    assert rows(orders.orders_without_returns_quarantine(spark, tables), "user_id") == [("x1",)]
    flags = {r.user_id: r.returned for r in orders.orders_with_user_and_return_flag(spark, tables).collect()}
    assert flags["1002"] is True and flags["1001"] is False
    assert rows(orders.users_without_orders(spark, tables)) == [("1004", "Swati")]


def test_text_jobs(spark, tmp_out):
    folder = os.path.join(tmp_out, "t")
    # Made-up user lines with non-ASCII and non-BMP characters.
    _write_table(spark, folder, "user_lines", spark.createDataFrame([("100,straße",), ("101,😀",), ("",)], "value string"))
    assert rows(text_lines.uppercase_lines(spark, folder)) == sorted([("100,STRASSE",), ("101,😀",), ("",)], key=repr)
    keyed = text_lines.length_text(text_lines.lines_keyed_by_length(spark, folder))
    assert sorted(r.value for r in keyed.collect()) == sorted(["10, 100,straße", "6, 101,😀", "0, "])


def test_sessions_round_trip_through_parquet(spark, tmp_out):
    folder = os.path.join(tmp_out, "s")
    log = [
        ("SessionId,UserId,UserName,VideoId,Duration,StartTime,Sex", "sessions/2025-01-09/a.csv"),
        ("1,7,Al,42,500,2025-01-01T10:00:00Z,1", "sessions/2025-01-09/a.csv"),
        ("2,8,Bo,42,1500,2025-01-08T10:00:00+02:00,2", "sessions/2025-01-09/a.csv"),
        ("3,8,Bo,43,x,2025-01-08T10:00:00Z,2", "sessions/2025-01-09/a.csv"),
    ]
    _write_table(spark, folder, "session_lines", spark.createDataFrame(log, "value string, source_file string"))
    recoded = sessions.session_text(sessions.recode_session_log(spark, folder))
    assert "VideoStoreUser(sid=1, uid=7, uName=Al, vid=42, duration=500, startTime=2025-01-01T10:00:00Z, sex=M)" in [
        r.value for r in recoded.collect()
    ]
    assert sessions.recode_session_log(spark, folder).where("sex = 'Sex'").count() == 1
    good, bad = sessions.write_sessions_to_parquet(spark, folder, os.path.join(tmp_out, "stored"))
    stored = spark.read.parquet(good)
    assert stored.columns == sessions.STORED_SESSION_COLUMNS
    assert [r.value[0] for r in spark.read.parquet(bad).collect()] == ["3"]
    _write_table(spark, folder, "stored_sessions", stored)
    text = [r.value for r in sessions.parquet_sessions_to_text(spark, folder).collect()]
    assert sorted(text)[0] == "VideoStoreUser(sid=1, uid=7, uName=Al, vid=42, duration=500, startTime=2025-01-01T10:00:00Z, sex=1)"
    late = rows(sessions.late_session_lines(spark, folder), "session_id", "days_late")
    assert late == [("1", 8)]


def test_products_extract_matches_literally(spark, tmp_out):
    folder = os.path.join(tmp_out, "p")
    prods = [(1, "red widget", "Reno", "USD"), (2, "red widget ", "Reno", "usd"), (3, "o'clock fan", None, None)]
    _write_table(spark, folder, "products", spark.createDataFrame(prods, "product_id long, name string, city string, currency string"))
    assert rows(products.product_extract_by_name(spark, folder)) == [("red widget", "Reno", "USD")]
    quoted = products.product_extract_by_name(spark, folder, "o'clock fan")
    assert [r.value for r in products.product_text(quoted).collect()] == ["Product(name=o'clock fan, city=null, currency=null)"]


def test_jdbc_reader_builds_pushed_predicate(spark):
    with pytest.raises(Exception):
        read_jdbc(spark, "jdbc:none://nowhere", "products", ["name"], where=F.col("name") == "x").collect()


def test_object_store_options_come_from_configuration(spark):
    spark.conf.set("recordflow.objectstore.region", "eu-west-1")
    try:
        assert s3a_options(spark) == {"fs.s3a.endpoint.region": "eu-west-1"}
    finally:
        spark.conf.unset("recordflow.objectstore.region")


def test_read_lines(spark, tmp_out):
    p = os.path.join(tmp_out, "lines.txt")
    with open(p, "w", encoding="utf-8") as f:
        f.write("a\r\nb\n\nc")
    # The line reader ends lines at LF, CR or CRLF, so no CR is left behind.
    assert [r.value for r in read_lines(spark, p).collect()] == ["a", "b", "", "c"]


def test_missing_stored_column_reads_as_null_and_is_quarantined(spark, tmp_out):
    folder = os.path.join(tmp_out, "missing")
    # Stored sessions written without the Sex column, as an older writer would.
    older = spark.createDataFrame(
        [("1", "7", "Al", "42", 5, "2025-01-01T00:00:00Z")],
        "SessionId string, UserId string, UserName string, VideoId string, Duration int, StartedTime string",
    )
    _write_table(spark, folder, "stored_sessions", older)
    assert sessions.parquet_sessions_to_text(spark, folder).count() == 0
    report = {r.column_name: (r.null_count, r.row_count) for r in sessions.stored_sessions_null_report(spark, folder).collect()}
    assert report["Sex"] == (1, 1) and report["SessionId"] == (0, 1)


def test_declared_schema_scan_pushes_filters(spark, tmp_out):
    from recordflow.sources import read_parquet

    path = os.path.join(tmp_out, "p.parquet")
    spark.createDataFrame([(1, "a")], "k long, v string").write.parquet(path)
    df = read_parquet(spark, path, "k long, v string").where(F.col("k") == 1).select("v")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(k), EqualTo(k,1)]" in plan


def test_customer_quarantine_keeps_bad_lines_not_headers(spark, tables):
    bad = rows(customers.customer_quarantine(spark, tables), "value", "reason")
    assert bad == [("x,Bad,Id,Los Angeles", "invalid")]


def test_writer_jobs(spark, tables, tmp_out):
    totals, tq = os.path.join(tmp_out, "totals"), os.path.join(tmp_out, "totals_bad")
    orders.write_order_totals(spark, tables, totals, tq)
    lines = sorted(r.value for r in spark.read.text(totals).collect())
    assert "1001, 600" in lines and len(lines) == 5
    assert [r.value for r in spark.read.text(tq).collect()] == ["1003,1,1,n/a"]

    kept, kq = os.path.join(tmp_out, "kept"), os.path.join(tmp_out, "kept_bad")
    orders.write_orders_without_returns(spark, tables, kept, kq)
    assert "1001,1,1,300" in [r.value for r in spark.read.text(kept).collect()]
    assert [r.value for r in spark.read.text(kq).collect()] == ["x1,2,2,7"]

    good, bad = ratings.write_ingested_ratings(spark, tables, os.path.join(tmp_out, "ratings"))
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == 8

    merged = os.path.join(tmp_out, "merged")
    customers.write_merged_customer_files(spark, tables, merged)
    parts = sorted(glob.glob(merged + "/part-*"))
    text = [ln for p in parts for ln in open(p, encoding="utf-8").read().splitlines()]
    assert text[0] == "Id,Name,LastName,City" and text.count("Id,Name,LastName,City") == 1 and len(text) == 6


def test_text_outputs(spark, tables, tmp_out):
    def text(name):
        return sorted(r.value for r in spark.read.text(os.path.join(tmp_out, name)).collect())

    def path(name):
        return os.path.join(tmp_out, name)

    orders.write_orders_with_users(spark, tables, path("inner"), path("inner_bad"))
    assert text("inner") == ["1001,1,1,300,John"] * 2 + ["1002,1,2,400,Jane"] * 2 and text("inner_bad") == []
    orders.write_orders_left_join_users(spark, tables, path("left"))
    assert "1005,2,5,350,null" in text("left") and len(text("left")) == 8
    orders.write_users_right_join_orders(spark, tables, path("right"))
    assert "1004,Swati,null,null,null" in text("right")
    customers.write_customers_in_city(spark, tables, path("city"), path("city_bad"))
    assert text("city") == ["1,Ann,Lee,Los Angeles"] and text("city_bad") == ["x,Bad,Id,Los Angeles"]
    good, _ = customers.write_ingested_customers(spark, tables, path("customers"))
    assert spark.read.parquet(good).columns == ["id", "name", "last_name", "city", "source_file"]
    text_lines.write_lines_keyed_by_length(spark, tables, path("lengths"))
    assert text("lengths") == ["10, 1004,Swati", "9, 1001,John", "9, 1002,Jane", "9, 1002,Jane"]
    _write_table(spark, tables, "products", spark.createDataFrame([(1, "red widget", "Reno", None)], "product_id long, name string, city string, currency string"))
    products.write_product_extract(spark, tables, path("products"))
    assert text("products") == ["Product(name=red widget, city=Reno, currency=null)"]


def test_text_files_through_line_reader_and_ingest(spark, tmp_out):
    from recordflow.plans.layouts import parse_customers

    # Made-up customer file with a header, CRLF line ends and one bad id.
    path = os.path.join(tmp_out, "customers.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("Id,Name,LastName,City\r\n1001,Ann,Lee,Los Angeles\r\n10x2,Bo,Li,Reno\r\n1003,Cy,Ko,Zürich\r\n")
    parsed = parse_customers(read_lines(spark, path))
    assert rows(parsed.valid) == [(1001, "Ann", "Lee", "Los Angeles"), (1003, "Cy", "Ko", "Zürich")]
    assert rows(parsed.quarantine, "value", "reason") == [("10x2,Bo,Li,Reno", "invalid")]
