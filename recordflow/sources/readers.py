"""Readers for the inputs the jobs consume."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as '<data_dir>/<name>.parquet'."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Parquet scan, optionally against a declared schema.

    With a declared schema, columns missing from the files read as null, so a
    later conform step can reject them; filters and projections on the result
    still reach the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line, in column 'value'; no header or quote handling."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths))


def from_values(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


# Hadoop S3A keys for credentials and region.
_S3A_KEYS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "region": "fs.s3a.endpoint.region",
}


def s3a_options(spark: SparkSession, conf_prefix: str = "recordflow.objectstore.") -> dict[str, str]:
    """S3A options taken from session configuration entries under a prefix.

    Entries '<prefix>access_key', '<prefix>secret_key' and '<prefix>region' map to
    the S3A keys. Values are returned for the reader only; they are never logged.
    Entries that are not set are left to Hadoop's credential provider chain.
    """
    out = {}
    for name, key in _S3A_KEYS.items():
        value = spark.conf.get(conf_prefix + name, None)
        if value:
            out[key] = value
    return out


def read_object_store(spark: SparkSession, location: str, conf_prefix: str = "recordflow.objectstore.") -> DataFrame:
    """Line scan of text objects under an object-store location.

    Credentials and region come from session configuration (see s3a_options)
    and are passed as per-read Hadoop options for 's3a://' locations.
    """
    reader = spark.read
    if location.startswith("s3a://") or location.startswith("s3://"):
        for key, value in s3a_options(spark, conf_prefix).items():
            reader = reader.option(key, value)
    return reader.text(location)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    where: Column | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read columns of a database table, with an optional column predicate.

    Values are passed as column predicates, which Spark pushes to the database
    as escaped literals; they are never formatted into SQL text. With a
    partition column and bounds, the table is read by parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    if where is not None:
        df = df.where(where)
    return df.select(*columns)
