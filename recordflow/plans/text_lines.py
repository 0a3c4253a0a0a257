"""Line-level text jobs: upper-casing and keying lines by length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import upper_full, utf16_length
from recordflow.sources.readers import read_table
from recordflow.sources.writers import write_lines


def uppercase(df: DataFrame, column: str = "value") -> DataFrame:
    """Full, locale-free Unicode upper-casing of every line ('ß' becomes 'SS')."""
    return df.select(upper_full(column).alias(column))


def uppercase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased user lines, one per input line."""
    return uppercase(read_table(spark, data_dir, "user_lines").select("value"))


def keyed_by_length(df: DataFrame, column: str = "value") -> DataFrame:
    """Each line with its length in UTF-16 code units."""
    return df.select(utf16_length(column).alias("length"), F.col(column).alias("line"))


def lines_keyed_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user line keyed by its UTF-16 length."""
    return keyed_by_length(read_table(spark, data_dir, "user_lines"))


def length_text(df: DataFrame) -> DataFrame:
    """'<length>, <line>' lines."""
    return df.select(F.concat_ws(", ", F.col("length").cast("string"), F.col("line")).alias("value"))


def write_lines_keyed_by_length(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write every user line after its length."""
    write_lines(length_text(lines_keyed_by_length(spark, data_dir)), out_path)
