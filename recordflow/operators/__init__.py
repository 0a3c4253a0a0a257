"""Composable DataFrame operators."""

from recordflow.operators.aggregates import group_values, mean_by_key, mean_state, merge_means, sum_by_key
from recordflow.operators.ingest import Field, Parsed, ingest_delimited, ingest_where
from recordflow.operators.relational import (
    conform,
    count_rows,
    distinct_rows,
    drop_header,
    filter_equals,
    key_by,
    key_value,
    project_as_text,
    recode,
    route,
    union_all,
)
from recordflow.operators.user_functions import (
    combine_by_key,
    flat_map,
    map_cogroups,
    map_column,
    map_groups,
    map_with_resource,
)

__all__ = [
    "Field", "Parsed", "combine_by_key", "conform",
    "count_rows", "distinct_rows", "drop_header", "filter_equals", "flat_map",
    "group_values", "ingest_delimited", "ingest_where", "key_by", "key_value",
     "map_cogroups", "map_column", "map_groups", "map_with_resource",
    "mean_by_key", "mean_state", "merge_means", "project_as_text", "recode",
    "route", "sum_by_key", "union_all",
]
