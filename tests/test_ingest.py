import datetime as dt

from pyspark.sql import functions as F

from recordflow.plans.layouts import parse_catalog, parse_customers, parse_ratings, parse_sessions


def test_ratings_classification(spark):
    # Made-up feed lines covering every dirty case of the rating drops.
    lines = [
        "5\t127\t4\t1735689600",
        "5\t127\t4\t1735689600",
        "6\t128\t10",
        "7\t129\t-1\tnot-a-time\textra",
        "8\t130\t4.5\t1",
        "9\t131\tfive",
        "",
        "\r",
        "user_id\titem_id\trating\ttimestamp",
        " 10\t1\t3\t1",
        "11\t1",
        "99999999999999999999\t1\t3\t1",
        "12,1,3,1",
        "13\t1\t3\t1\r",
    ]
    ts = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(v, ts, "ratings/2025-01-01/drop-0.tsv") for v in lines], "value string, arrived_at timestamp, source_file string")
    parsed = parse_ratings(df)
    valid = parsed.valid.collect()
    quarantine = parsed.quarantine.collect()
    assert len(valid) + len(quarantine) == len(lines)
    assert sorted(r.user_id for r in valid) == [5, 5, 6, 7, 13]
    by_user = {r.user_id: r for r in valid}
    assert by_user[5].rated_at == dt.datetime(2025, 1, 1)
    assert by_user[6].rated_at is None and by_user[6].rating == 10
    assert by_user[7].rated_at is None and by_user[7].rating == -1
    reasons = sorted(r.reason for r in quarantine)
    assert reasons.count("blank") == 2 and reasons.count("header") == 1
    assert all(r.source_file and r.arrived_at for r in quarantine)


def test_write_puts_typed_rows_and_quarantine_side_by_side(spark, tmp_out):
    df = spark.createDataFrame([("1\t2\t3\t4",), ("bad",)], "value string").withColumn(
        "arrived_at", F.current_timestamp()
    ).withColumn("source_file", F.lit("f"))
    good, bad = (spark.read.parquet(p) for p in parse_ratings(df).write(tmp_out + "/ratings"))
    assert good.columns == ["user_id", "movie_id", "rating", "rated_at", "source_file", "arrived_at"]
    assert [r.user_id for r in good.collect()] == [1]
    assert bad.columns == ["value", "source_file", "arrived_at", "reason"]
    assert [r.value for r in bad.collect()] == ["bad"]


def test_quarantine_exists_without_bad_lines(spark, tmp_out):
    lines = spark.createDataFrame([("Id,Name,LastName,City", "a"), ("1,Ann,Lee,Reno", "a")], "value string, source_file string")
    good, bad = parse_customers(lines).write(tmp_out + "/customers")
    assert spark.read.parquet(good).count() == 1
    assert spark.read.parquet(bad).count() == 0


def test_catalog_lines(spark):
    # Made-up catalog lines: pipes inside titles shift the date field.
    lines = [
        "1|Alpha (1994)|7-Mar-1994||url|0|1|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0",
        "2||||",
        "3|Beta|  |x",
        "4|Gamma|31-Feb-1990",
        "5|Delta|07-MAR-1994",
        "6|Eps|ilon (1990)|7-Mar-1990",
        "7|Zeta",
        "",
        "x|Eta|7-Mar-1994",
        "8|Straße 😀 (2001)|1-Jan-2001\r",
    ]
    parsed = parse_catalog(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = {r.movie_id: (r.movie_title, r.release_date) for r in parsed.valid.collect()}
    assert got == {
        1: ("Alpha (1994)", dt.date(1994, 3, 7)),
        2: ("", None),
        3: ("Beta", None),
        4: ("Gamma", dt.date(1990, 2, 28)),
        8: ("Straße 😀 (2001)", dt.date(2001, 1, 1)),
    }
    assert parsed.quarantine.count() == 5


def test_customers_header_anywhere_and_shifted_quotes(spark):
    # Made-up customer lines.
    lines = [
        ("Id,Name,LastName,City", "a"),
        ("1,Ann,Lee,Los Angeles", "a"),
        ("Id,Name,LastName,City", "a"),
        ('2,"Ann, Jr",Lee,Phoenix', "a"),
        ("3,Bo,Li", "a"),
        ("4,Cy,Ko,", "a"),
        (" 5,Di,Wu,Reno", "a"),
        ("6a,Ed,Ng,Reno", "a"),
        ("", "a"),
        ("7,,Xu,Reno\r", "a"),
    ]
    parsed = parse_customers(spark.createDataFrame(lines, "value string, source_file string"))
    got = {r.id: (r.name, r.last_name, r.city) for r in parsed.valid.collect()}
    assert got == {1: ("Ann", "Lee", "Los Angeles"), 2: ('"Ann', ' Jr"', "Lee"), 4: ("Cy", "Ko", ""), 7: ("", "Xu", "Reno")}
    reasons = sorted(r.reason for r in parsed.quarantine.collect())
    assert reasons == ["blank", "invalid", "invalid", "invalid"]


def test_sessions_stored_schema(spark):
    lines = [
        "SessionId,UserId,UserName,VideoId,Duration,StartTime,Sex",
        "1,2,Al,42,500,2025-01-01T00:00:00Z,1",
        "2,2,Al,42,-5,2025-01-01T00:00:00Z,9,extra",
        "3,2,Al,42,1h,2025-01-01T00:00:00Z,1",
        "4,2,Al,42,500",
        "5,2,Al,42,99999999999,x,1",
    ]
    parsed = parse_sessions(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = sorted((r.SessionId, r.Duration, r.Sex) for r in parsed.valid.collect())
    assert got == [("1", 500, "1"), ("2", -5, "9")]
    assert sorted(r.value[0] for r in parsed.quarantine.collect()) == ["3", "4", "5"]
