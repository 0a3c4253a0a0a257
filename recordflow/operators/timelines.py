"""Running totals and neighbours in sorted order, for keys and timelines of any size.

Rows are range-partitioned in order, so one key's rows may span many tasks. Each
slice works on its own rows; a summary with one row per key and slice then says
what the slices before it (or after it) hold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.storage import materialize


def in_slices(df: DataFrame, columns: Sequence[str], slices: int | None = None) -> DataFrame:
    """The rows in sorted slices, numbered by '_slice'; rows equal in 'columns' share one.

    The slices are written once, as another run could draw other borders.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *columns).withColumn("_slice", F.spark_partition_id()), "slices")


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Mapping[str, str | Column], slices: int | None = None) -> DataFrame:
    """Append sums over all rows of the same keys up to and with each row.

    'sums' maps new columns to the values to add up. 'order' must tell the rows
    of a key apart, and keys are never null. Without keys, the whole table is one
    timeline.
    """
    valued = df.select("*", *[(F.col(v) if isinstance(v, str) else v).alias(f"_{name}") for name, v in sums.items()])
    sliced = in_slices(valued, [*keys, *order], slices)
    so_far = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = sliced.groupBy("_slice", *keys).agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in sums])
    # One row per key and slice.
    earlier = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_slice", *keys, *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums])
    local = sliced.select("_slice", *df.columns, *[F.sum(f"_{n}").over(so_far).alias(f"_{n}") for n in sums])
    return local.join(before, ["_slice", *keys]).select(*df.columns, *[(F.col(f"_{n}") + F.col(f"_before_{n}")).alias(n) for n in sums])


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, slices: int | None = None) -> DataFrame:
    """Append the value that the next row of the same keys holds, null after the last.

    'order' must tell the rows of a key apart; keys and values are never null.
    """
    sliced = in_slices(df, [*keys, *order], slices)
    inside = Window.partitionBy("_slice", *keys).orderBy(*order)
    firsts = sliced.groupBy("_slice", *keys).agg(F.min_by(value, F.struct(*order)).alias("_first"))
    after = firsts.select("_slice", *keys, F.lead("_first").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_after"))
    return sliced.withColumn(name, F.lead(value).over(inside)).join(after, ["_slice", *keys]).select(*df.columns, F.coalesce(name, "_after").alias(name))
