import glob
import os

from pyspark.sql import functions as F

from recordflow.sources import from_values, preview, write_lines, write_lines_with_header, write_parquet


def test_write_lines_with_shards(spark, tmp_out):
    df = spark.range(100).select(F.col("id").cast("string").alias("value"))
    out = os.path.join(tmp_out, "sharded")
    write_lines(df, out, shards=3)
    assert len(glob.glob(out + "/part-*")) == 3
    assert spark.read.text(out).count() == 100


def test_header_first_with_many_data_partitions(spark, tmp_out):
    df = spark.range(50).repartition(5).select(F.col("id").cast("string").alias("value"))
    out = os.path.join(tmp_out, "headed")
    write_lines_with_header(df, "HEADER", out)
    parts = sorted(glob.glob(out + "/part-*"))
    first = open(parts[0], encoding="utf-8").read().splitlines()
    assert first == ["HEADER"]
    lines = [ln for p in parts for ln in open(p, encoding="utf-8").read().splitlines()]
    assert lines.count("HEADER") == 1 and len(lines) == 51


def test_write_parquet_partitioned(spark, tmp_out):
    df = from_values(spark, [(1, "a"), (2, "b"), (3, "a")], "k long, g string")
    out = os.path.join(tmp_out, "pq")
    write_parquet(df, out, partition_by=["g"])
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["_SUCCESS", "g=a", "g=b"]
    assert spark.read.parquet(out).where("g = 'a'").count() == 2


def test_preview_is_bounded_and_unchanged(spark):
    df = from_values(spark, [(i, "x" * 50) for i in range(30)], "k long, v string")
    rows = preview(df, 20).collect()
    assert len(rows) == 20 and all(r.v == "x" * 50 for r in rows)
