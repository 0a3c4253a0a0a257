"""Hooks for user-supplied logic.

The library's own jobs never need these: every step of them is a column
expression or a join. They exist so a user can bring a function of their own
to a table. All of them are vectorised through Arrow batches; none is a
row-at-a-time Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from recordflow.sources.storage import materialize


def map_column(df: DataFrame, fn: Callable[[pd.Series], pd.Series], column: str, output: str, return_type: DataType | str) -> DataFrame:
    """One output value per input value, from a vectorised function on pandas Series."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(output, udf(F.col(column)))


def flat_map(df: DataFrame, values: Column, output: str) -> DataFrame:
    """Zero or more output rows per input row, from an array-valued expression."""
    return df.select("*", F.explode(values).alias(output))


def map_with_resource(
    df: DataFrame,
    open_resource: Callable[[], object],
    fn: Callable[[object, pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    close_resource: Callable[[object], None] | None = None,
) -> DataFrame:
    """Map batches of rows with a client opened once per partition.

    open_resource runs on the executor at the start of each partition; the
    client is passed to fn with every Arrow batch and closed in a finally
    block when the partition ends, also on failure.
    """

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if close_resource is not None:
                close_resource(resource)

    return df.mapInPandas(per_partition, schema)


def combine_by_key(
    df: DataFrame,
    key: str,
    create: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    state_schema: StructType | str,
    output_schema: StructType | str,
    finish: Callable[[pd.DataFrame], pd.DataFrame],
    most_states: int = 1000,
) -> DataFrame:
    """A user-defined mergeable aggregate: partial states, then merge and finish.

    create turns one Arrow batch into partial state rows per key (run
    map-side, before any shuffle); merge folds any partial states of one key
    into one state; finish turns merged states into results. Only partial
    states cross the shuffle, so a hot key sends one state per batch.

    A key with more than most_states states is merged in levels: its states are
    dealt to groups of about that size, whose merged states meet again. So no
    call of merge holds more of them, however many batches there are.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield create(batch)

    states = materialize(df.mapInPandas(partial, state_schema), "states")
    most = states.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    while most > most_states:
        groups = -(-most // most_states)
        dealt = states.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        states = materialize(dealt.groupBy(key, "_group").applyInPandas(lambda pdf: merge(pdf.drop(columns="_group")), state_schema), "states")
        most = groups

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        return finish(merge(pdf))

    return states.groupBy(key).applyInPandas(final, output_schema)


def map_groups(df: DataFrame, key: str, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """The user function sees all rows of one key at once.

    The whole group is held in memory on one task: use it only when the
    group itself is the unit of work, never for sums or joins.
    """
    return df.groupBy(key).applyInPandas(fn, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """The user function sees all rows of one key from two inputs."""
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(fn, schema)
