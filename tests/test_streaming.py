import datetime as dt
import os

from recordflow.plans.layouts import parse_order_amounts, parse_ratings
from recordflow.streaming import (
    read_mean_rating_per_movie,
    read_order_totals,
    stream_ingest_ratings,
    stream_mean_rating_per_movie,
    stream_order_totals,
)
from tests.conftest import rows


def _feed(spark, lines, day):
    t = dt.datetime(2025, 1, day)
    return spark.createDataFrame([(v, t, f"ratings/2025-01-{day:02d}/d.tsv") for v in lines], "value string, arrived_at timestamp, source_file string")


WAVE1 = ["1\t10\t4\t1736510000", "1\t10\t4\t1736510000", "bad", "2\t11\t5"]
WAVE2 = ["3\t10\t1\t1736510000", "", "4\t12\t2\t1"]


def test_ingest_survives_restarts_without_repeats(spark, tmp_out):
    landing, out, bad, ckpt = (os.path.join(tmp_out, n) for n in ("landing", "out", "bad", "ckpt"))
    _feed(spark, WAVE1, 1).repartition(2).write.parquet(landing)
    stream_ingest_ratings(spark, landing, out, bad, ckpt, max_files_per_trigger=1)
    _feed(spark, WAVE2, 2).write.mode("append").parquet(landing)
    stream_ingest_ratings(spark, landing, out, bad, ckpt)
    stream_ingest_ratings(spark, landing, out, bad, ckpt)
    batch = parse_ratings(_feed(spark, WAVE1, 1).unionByName(_feed(spark, WAVE2, 2)))
    cols = ["user_id", "movie_id", "rating", "rated_at", "source_file", "arrived_at"]
    written = spark.read.parquet(out)
    assert written.columns == cols
    assert rows(written) == rows(batch.valid, *cols)
    assert rows(spark.read.parquet(bad)) == rows(batch.quarantine) != []


def test_running_means_and_totals_equal_batch_after_restart(spark, tmp_out):
    landing, table, ckpt = (os.path.join(tmp_out, n) for n in ("landing", "table", "ckpt"))
    _feed(spark, WAVE1, 1).write.parquet(landing)
    stream_mean_rating_per_movie(spark, landing, table, ckpt)
    _feed(spark, WAVE2, 2).write.mode("append").parquet(landing)
    stream_mean_rating_per_movie(spark, landing, table, ckpt)
    stream_mean_rating_per_movie(spark, landing, table, ckpt)
    assert rows(read_mean_rating_per_movie(spark, table)) == [(10, 3, 3.0), (11, 1, 5.0), (12, 1, 2.0)]

    landing2, totals, quarantine, ckpt2 = (os.path.join(tmp_out, n) for n in ("l2", "totals", "q", "c2"))
    lines1 = ["100001,1,1,5", "100001,1,1,5", "7,1,1,x"]
    lines2 = ["100001,1,1,2147483647", "0100001,1,1,1"]
    spark.createDataFrame([(v,) for v in lines1], "value string").write.parquet(landing2)
    stream_order_totals(spark, landing2, totals, quarantine, ckpt2)
    spark.createDataFrame([(v,) for v in lines2], "value string").write.mode("append").parquet(landing2)
    stream_order_totals(spark, landing2, totals, quarantine, ckpt2)
    stream_order_totals(spark, landing2, totals, quarantine, ckpt2)
    expected = parse_order_amounts(spark.createDataFrame([(v,) for v in lines1 + lines2], "value string")).valid
    want = rows(expected.groupBy("customer_id").agg({"amount": "sum", "*": "count"}))
    assert rows(read_order_totals(spark, totals), "customer_id", "total_amount", "order_count") == want
    assert want[1] == ("100001", 2147483657, 3)
    from recordflow.streaming import read_batch_outputs

    assert [r.value for r in read_batch_outputs(spark, quarantine).collect()] == ["7,1,1,x"]


def test_hourly_counts_stream_equals_batch_rule(spark, tmp_out):
    import datetime as dt

    from recordflow.plans.ratings import hourly_rating_counts_event_time
    from recordflow.streaming import read_hourly_rating_counts, stream_hourly_rating_counts

    folder, landing, table, ckpt = (os.path.join(tmp_out, n) for n in ("data", "landing", "table", "ckpt"))
    base = 1736510400  # 2025-01-10T12:00:00Z
    rows_ = []
    for i in range(40):
        arrived = dt.datetime(2025, 1, 10, 12) + dt.timedelta(hours=i)
        rows_.append((f"{i}\t7\t{i % 5 + 1}\t{base + i * 3600 - 60}", arrived, "d"))
        rows_.append((f"{i}\t8\t3\t{base + i * 3600 - 3 * 86400}", arrived, "d"))  # over 48 hours late
    # A rating dated a year ahead must not cost any later line.
    rows_[1] = (f"1\t9\t5\t{base + 365 * 86400}", rows_[1][1], "d")
    df = spark.createDataFrame(rows_, "value string, arrived_at timestamp, source_file string")
    df.write.parquet(os.path.join(folder, "rating_feed.parquet"))
    for lo in range(0, 80, 20):
        spark.createDataFrame(rows_[lo : lo + 20], df.schema).coalesce(1).write.mode("append").parquet(landing)
        stream_hourly_rating_counts(spark, landing, table, ckpt)
    got = rows(read_hourly_rating_counts(spark, table))
    assert got == rows(hourly_rating_counts_event_time(spark, folder))
    assert sum(r[2] for r in got) == 41


def test_session_stream_drops_headers_and_keeps_bad_lines_apart(spark, tmp_out):
    from recordflow.plans.layouts import SESSION_HEADER
    from recordflow.streaming import stream_sessions_to_parquet

    landing, out, bad, ckpt = (os.path.join(tmp_out, n) for n in ("landing", "out", "bad", "ckpt"))
    spark.createDataFrame([(SESSION_HEADER, "a"), ("bad", "a"), (SESSION_HEADER, "b")], "value string, source_file string").write.parquet(landing)
    stream_sessions_to_parquet(spark, landing, out, bad, ckpt)
    assert [r.value for r in spark.read.parquet(bad).collect()] == ["bad"]
    assert spark.read.parquet(out).count() == 0
