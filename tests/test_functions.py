import datetime as dt

from pyspark.sql import functions as F

from recordflow.functions import (
    day_month_year_date,
    export_delimited,
    int_text,
    iso_instant,
    labelled,
    strip_cr,
    to_bigint,
    to_int,
    upper_full,
    utc_date,
    utf16_length,
)


def test_strict_integers(spark):
    values = ["12", "-7", "0100345", " 12", "12 ", "+1", "1.5", "3e2", "", "n/a", "9223372036854775807",
              "9223372036854775808", "2147483648", "-2147483648", "12\n", "١٢"]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    got = {r.v: (r.b, r.i, r.ok) for r in df.select("v", to_bigint("v").alias("b"), to_int("v").alias("i"), int_text("v").alias("ok")).collect()}
    assert got["12"] == (12, 12, True)
    assert got["-7"] == (-7, -7, True)
    assert got["0100345"] == (100345, 100345, True)
    for bad in [" 12", "12 ", "+1", "1.5", "3e2", "", "n/a", "12\n", "١٢"]:
        assert got[bad] == (None, None, False), bad
    assert got["9223372036854775807"][0] == 9223372036854775807
    assert got["9223372036854775808"] == (None, None, False)
    assert got["2147483648"] == (2147483648, None, True)
    assert got["-2147483648"][1] == -2147483648
    assert got[None] == (None, None, False)


def test_release_dates(spark):
    cases = {
        "7-Mar-1994": dt.date(1994, 3, 7),
        "07-Mar-1994": dt.date(1994, 3, 7),
        "31-Feb-1990": dt.date(1990, 2, 28),
        "30-Feb-1992": dt.date(1992, 2, 29),
        "31-Apr-2001": dt.date(2001, 4, 30),
        "07-MAR-1994": None,
        "0-Jan-1990": None,
        "32-Jan-1990": None,
        "unknown": None,
        "1990": None,
        "1990-03-01": None,
        "7-Mar-94": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.x for r in df.select("d", day_month_year_date("d").alias("x")).collect()}
    assert got == cases


def test_instants_and_utc_dates(spark):
    df = spark.createDataFrame(
        [("2025-03-04T10:00:00Z",), ("2025-03-04T01:30:00+02:00",), ("2025-02-30T10:00:00Z",), ("yesterday",),
         ("2025-03-04",), ("2025-03-04T10:00:00",), ("",)],
        "s string",
    )
    got = {r.s: (r.t, r.d) for r in df.select("s", iso_instant("s").alias("t"), utc_date(iso_instant("s")).alias("d")).collect()}
    assert got["2025-03-04T10:00:00Z"] == (dt.datetime(2025, 3, 4, 10, 0), dt.date(2025, 3, 4))
    assert got["2025-03-04T01:30:00+02:00"] == (dt.datetime(2025, 3, 3, 23, 30), dt.date(2025, 3, 3))
    for bad in ["2025-02-30T10:00:00Z", "yesterday", "2025-03-04", "2025-03-04T10:00:00", ""]:
        assert got[bad] == (None, None)


def test_utc_date_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1735689600 + 3600,)], "s long")
        assert df.select(utc_date(F.timestamp_seconds("s"))).first()[0] == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_text_helpers(spark):
    # Made-up names for the test, with characters outside ASCII and the BMP.
    df = spark.createDataFrame([("straße 😀\r",), ("a,,b,",), ("",)], "v string")
    out = df.select(
        strip_cr("v").alias("s"), upper_full(strip_cr("v")).alias("u"), utf16_length(strip_cr("v")).alias("n")
    ).collect()
    assert out[0].s == "straße 😀" and out[0].u == "STRASSE 😀" and out[0].n == 9
    assert out[1].n == 5 and out[2].n == 0


def test_export_and_labelled_print_null(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, b string, c string")
    r = df.select(export_delimited(["a", "b", "c"]).alias("e"), labelled("T", [("a", "a"), ("b", "b")]).alias("l")).first()
    assert r.e == "1,null,x"
    assert r.l == "T(a=1, b=null)"
