"""Jobs over the operational product table.

The table is read through a source function: from a database by JDBC
(read_products_jdbc), or from its columnar copy. The name filter is a column
predicate that Spark pushes to the database as an escaped literal, so a quote
in a name is matched literally and never interpreted as SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import labelled
from recordflow.sources.readers import read_jdbc, read_table
from recordflow.sources.writers import write_lines

PRODUCT_COLUMNS = ["product_id", "name", "city", "currency"]


def products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def read_products_jdbc(
    spark: SparkSession, url: str, table: str = "products", name: str | None = None,
    num_partitions: int = 8, lower_bound: int | None = None, upper_bound: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Products from a database table, read in parallel ranges of product_id when bounds are given."""
    where = (F.col("name") == F.lit(name)) if name is not None else None
    part = "product_id" if lower_bound is not None and upper_bound is not None else None
    return read_jdbc(
        spark, url, table, PRODUCT_COLUMNS, where=where, partition_column=part,
        lower_bound=lower_bound, upper_bound=upper_bound, num_partitions=num_partitions, properties=properties,
    )


def extract_by_name(products: DataFrame, name: str) -> DataFrame:
    return products.where(F.col("name") == F.lit(name)).select("name", "city", "currency")


def product_extract_by_name(spark: SparkSession, data_dir: str, name: str = "red widget") -> DataFrame:
    """Products whose name equals the parameter exactly, with city and currency."""
    return extract_by_name(products_table(spark, data_dir), name)


def product_text(df: DataFrame) -> DataFrame:
    """'Product(name=…, city=…, currency=…)' lines with null printed as 'null'."""
    return df.select(labelled("Product", [("name", "name"), ("city", "city"), ("currency", "currency")]).alias("value"))


def write_product_extract(spark: SparkSession, data_dir: str, out_path: str, name: str = "red widget") -> None:
    """Write the products of that name as labelled text lines."""
    write_lines(product_text(product_extract_by_name(spark, data_dir, name)), out_path)


def products_per_city_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per exact (city, currency) pair; nulls form their own groups."""
    return products_table(spark, data_dir).groupBy("city", "currency").agg(F.count(F.lit(1)).alias("product_count"))


def products_snapshot_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product rows, unchanged."""
    return products_table(spark, data_dir).select(*PRODUCT_COLUMNS)


def write_products_snapshot(products: DataFrame, out_path: str) -> None:
    """Copy the product table to columnar files, each task writing its own range."""
    products.select(*PRODUCT_COLUMNS).write.mode("error").parquet(out_path)
