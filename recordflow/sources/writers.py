"""Sinks: text lines, headed text, routed text, columnar files and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, column: str = "value", shards: int | None = None, mode: str = "error") -> None:
    """Write one string column as text lines, in parallel part files.

    With 'shards', the output is spread over exactly that many files.
    """
    out = df.select(F.col(column).alias("value"))
    if shards is not None:
        out = out.repartition(shards)
    out.write.mode(mode).text(path)


def write_lines_with_header(df: DataFrame, header: str, path: str, column: str = "value", mode: str = "error") -> None:
    """Write text lines under a literal header line.

    The header is a one-row input placed ahead of the data in the union, so it
    lands in the first part file (part-00000) and the data parts follow in
    parallel. Read in file-name order, the output starts with the header,
    also when the data is empty.
    """
    head = header_row(df.sparkSession, header)
    head.union(df.select(F.col(column).alias("value"))).write.mode(mode).text(path)


def header_row(spark, header: str) -> DataFrame:
    """A one-partition, one-row 'value' table, to be placed first in a union."""
    return spark.createDataFrame([(header,)], "value string").coalesce(1)


def write_parquet(df: DataFrame, path: str, shards: int | None = None, mode: str = "error", partition_by: list[str] | None = None) -> None:
    """Write columnar files, optionally as a fixed number of shards."""
    out = df.repartition(shards) if shards is not None else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_routed(df: DataFrame, bucket_column: str, n_buckets: int, path: str, column: str = "value", mode: str = "error") -> list[str]:
    """Write each bucket to its own text output in one pass over the input.

    Output i is '<path>/<bucket_column>=<i>'. A bucket that received no row is
    written as an empty output, so every one of the n outputs exists.
    """
    df.select(F.col(column).alias("value"), F.col(bucket_column)).write.mode(mode).partitionBy(bucket_column).text(path)
    spark = df.sparkSession
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    outputs = []
    for i in range(n_buckets):
        out = f"{path.rstrip('/')}/{bucket_column}={i}"
        jpath = jvm.org.apache.hadoop.fs.Path(out)
        if not jpath.getFileSystem(conf).exists(jpath):
            spark.createDataFrame([], "value string").write.text(out)
        outputs.append(out)
    return outputs


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """A bounded preview: at most n existing rows, all columns unchanged.

    Use show_preview to print them in full.
    """
    return df.limit(n)


def show_preview(df: DataFrame, n: int = 20) -> None:
    """Print at most n rows with values in full, not truncated."""
    df.show(n, truncate=False)
