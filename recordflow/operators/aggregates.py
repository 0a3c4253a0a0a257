"""Aggregations. Native aggregates combine map-side before the shuffle, so a
hot key costs one partial row per task, not one row per input line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, total: str = "total", count: str | None = None) -> DataFrame:
    """Exact 64-bit sum per key (and optionally the number of rows)."""
    aggs = [F.sum(F.col(value).cast("bigint")).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(key).agg(*aggs)


def mean_by_key(df: DataFrame, key: str | Sequence[str], value: str, mean: str = "mean", count: str | None = None) -> DataFrame:
    """Unrounded arithmetic mean per key."""
    aggs = [F.avg(F.col(value).cast("double")).alias(mean)]
    if count:
        aggs.insert(0, F.count(F.lit(1)).alias(count))
    return df.groupBy(key).agg(*aggs)


def group_values(df: DataFrame, key: str, value: str, output: str = "values") -> DataFrame:
    """All values of each key as one ascending array, duplicates kept.

    collect_list aggregates partially on each task, so a hot key's array is
    assembled from per-task pieces rather than from single rows.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(output))


def mean_state(df: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """Mergeable mean state per key: (sum as 64-bit, count)."""
    return df.groupBy(key).agg(
        F.sum(F.col(value).cast("bigint")).alias("state_sum"),
        F.count(F.lit(1)).alias("state_count"),
    )


def merge_means(states: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Merge mean states of any split of the input and finish the mean.

    Adding sums and counts is associative and commutative, so the order and
    split of the states never changes the result.
    """
    return (
        states.groupBy(key)
        .agg(F.sum("state_sum").alias("state_sum"), F.sum("state_count").alias("state_count"))
        .withColumn("mean", F.try_divide(F.col("state_sum").cast("double"), F.col("state_count")))
    )
