"""Projections, filters, recoding, routing, unions and deduplication."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def recode(df: DataFrame, column: str, mapping: Mapping[str, str], output: str | None = None) -> DataFrame:
    """Map listed codes to new values; any other value passes through unchanged."""
    c = F.col(column)
    expr: Column | None = None
    for code, new in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(new)) if expr is None else expr.when(c == F.lit(code), F.lit(new)))
    result = c if expr is None else expr.otherwise(c)
    return df.withColumn(output or column, result)


def route(df: DataFrame, column: str, values: Sequence[str], bucket: str = "bucket") -> DataFrame:
    """Bucket i for rows whose column equals values[i], len(values) for the rest.

    Buckets are disjoint and together cover the input; a null value goes to
    the last bucket.
    """
    c = F.col(column)
    expr = None
    for i, v in enumerate(values):
        expr = F.when(c == F.lit(v), F.lit(i)) if expr is None else expr.when(c == F.lit(v), F.lit(i))
    return df.withColumn(bucket, expr.otherwise(F.lit(len(values))).cast("int"))


def key_by(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Attach a computed key, keeping every column."""
    return df.select(key.alias(name), *df.columns)


def key_value(df: DataFrame, key: str | Column, values: Sequence[str], key_name: str = "key") -> DataFrame:
    """Project a key and one or more value columns."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.alias(key_name), *values)


def project_as_text(df: DataFrame, renames: Sequence[tuple[str, str]]) -> DataFrame:
    """Pick columns by name, rename them and turn each into a string."""
    return df.select(*[F.col(src).cast("string").alias(dst) for src, dst in renames])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates kept."""
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows, comparing all columns."""
    return df.distinct()


def count_rows(df: DataFrame, name: str = "line_count") -> DataFrame:
    """One-row table with the number of rows; 0 for empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def conform(df: DataFrame, schema: str, required: Sequence[str] = ()) -> DataFrame:
    """The table in the order of a declared schema ('name type, ...'), checked instead of converted.

    A missing column or one of another type is refused at once. A null in a
    required column stops the job that reads or writes the result.
    """
    declared = StructType.fromDDL(schema)
    for field in declared:
        found = df.schema[field.name].dataType if field.name in df.columns else None
        if found != field.dataType:
            raise TypeError(f"column {field.name} must be {field.dataType.simpleString()}, not {found.simpleString() if found else 'missing'}")

    def checked(name: str) -> Column:
        stop = F.raise_error(F.lit(f"null in required column {name}")).cast(declared[name].dataType)
        return F.coalesce(F.col(name), stop).alias(name) if name in required else F.col(name)

    return df.select(*[checked(f.name) for f in declared])


def null_rows(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when any of the columns is null."""
    return functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def drop_header(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Drop every line exactly equal to the header, wherever it occurs."""
    return lines.where(F.col(column) != F.lit(header))
