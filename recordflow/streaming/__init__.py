"""Structured Streaming jobs: continuous ingest and running aggregates.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any point and restarted any number of times without losing or repeating rows.
"""

from recordflow.streaming.jobs import (
    read_batch_outputs,
    read_hourly_rating_counts,
    read_mean_rating_per_movie,
    read_order_totals,
    stream_hourly_rating_counts,
    stream_ingest_ratings,
    stream_mean_rating_per_movie,
    stream_order_totals,
    stream_sessions_to_parquet,
)

__all__ = [
    "read_batch_outputs",
    "read_hourly_rating_counts",
    "read_mean_rating_per_movie",
    "read_order_totals",
    "stream_hourly_rating_counts",
    "stream_ingest_ratings",
    "stream_mean_rating_per_movie",
    "stream_order_totals",
    "stream_sessions_to_parquet",
]
