"""Streaming jobs over landing folders of rating drops, session files and order lines.

Sources are folders where new columnar files land (the raw-line schemas of
the batch tables). Two sink patterns give exactly-once results:

* File sink: Spark's file sink records each finished batch in its metadata
  log; a restarted query replays an unfinished batch and readers of the sink
  folder only see committed files. Typed rows and the quarantine are two
  tables, each written by a query with its own progress.
* Partial sums: each batch writes only its own sums and counts as a folder
  'v=<batch id>-<token>'. Readers add up one complete folder per batch, so a
  replayed batch counts once and a batch costs no more as the table ages.

No job deletes or overwrites a folder: every write attempt goes to a fresh one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.parse import hour_window
from recordflow.operators.ingest import Parsed
from recordflow.plans.layouts import parse_order_amounts, parse_ratings, parse_sessions

RATING_FEED_SCHEMA = "value string, arrived_at timestamp, source_file string"
LINE_FILE_SCHEMA = "value string, source_file string"
LINE_SCHEMA = "value string"


def _source(spark: SparkSession, folder: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _append(df: DataFrame, table: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _append_parsed(parsed: Parsed, table: str, quarantine: str, checkpoint: str, once: bool) -> list[StreamingQuery]:
    """Append typed rows to one table and rejected lines to another; waits for both with once=True."""
    queries = [
        _append(parsed.valid, table, f"{checkpoint}/typed", once),
        _append(parsed.quarantine, quarantine, f"{checkpoint}/quarantine", once),
    ]
    if not once:
        return queries
    for query in queries:
        _run(query)
    return []


def stream_ingest_ratings(
    spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None, once: bool = True
) -> list[StreamingQuery]:
    """Ingest rating drops continuously into the typed ratings table and its quarantine.

    With once=True both tables take in what has landed and the job stops (a
    scheduled run); otherwise it keeps running and the caller owns the two queries.
    """
    parsed = parse_ratings(_source(spark, landing, RATING_FEED_SCHEMA, max_files_per_trigger))
    return _append_parsed(parsed, table, quarantine, checkpoint, once)


def stream_sessions_to_parquet(
    spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None, once: bool = True
) -> list[StreamingQuery]:
    """Convert session files to the typed session table as they land; rejected lines go to the quarantine."""
    parsed = parse_sessions(_source(spark, landing, LINE_FILE_SCHEMA, max_files_per_trigger))
    return _append_parsed(parsed, table, quarantine, checkpoint, once)


def _fs_and_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _new_version_path(table: str, batch_id: int) -> str:
    """A fresh folder for one write attempt of a batch; no earlier folder is touched."""
    return f"{table}/v={batch_id}-{uuid.uuid4().hex[:12]}"


def _committed_versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every complete version, oldest first.

    A version is complete when its writer left '_SUCCESS'. A replayed batch
    may leave several complete folders with the same id and the same rows;
    any of them serves.
    """
    fs, root = _fs_and_path(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((int(name[2:].split("-")[0]), f"{table}/{name}"))
    return sorted(out)


def _read_parts(spark: SparkSession, table: str, keys: list[str], sums: list[str]) -> DataFrame | None:
    """The sums of all batches by key, from one complete folder per batch."""
    parts = dict(_committed_versions(spark, table))
    if not parts:
        return None
    return spark.read.parquet(*parts.values()).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def stream_mean_rating_per_movie(
    spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None, once: bool = True
) -> StreamingQuery | None:
    """Add up ratings per movie as drops land; read_mean_rating_per_movie gives the means so far."""
    ratings = parse_ratings(_source(spark, landing, RATING_FEED_SCHEMA, max_files_per_trigger)).valid

    def write_part(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"), F.sum(F.col("rating").cast("bigint")).alias("rating_sum"))
        part.write.parquet(_new_version_path(table, batch_id))

    writer = ratings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_part)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        _run(query)
        return None
    return query


def read_mean_rating_per_movie(spark: SparkSession, table: str) -> DataFrame | None:
    """Count and mean rating per movie over all batches."""
    total = _read_parts(spark, table, ["movie_id"], ["rating_count", "rating_sum"])
    return total and total.select("movie_id", "rating_count", (F.col("rating_sum") / F.col("rating_count")).alias("movie_rating"))


def stream_order_totals(
    spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> StreamingQuery | None:
    """Add up orders per customer as order lines land; read_order_totals gives the totals so far.

    Invalid lines of a batch go to '<quarantine>/batch=<batch id>-<token>'; read
    them through read_batch_outputs, which keeps one complete folder per batch.
    """
    lines = _source(spark, landing, LINE_SCHEMA, max_files_per_trigger)

    def write_part(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_order_amounts(batch)
        parsed.quarantine.write.parquet(f"{quarantine}/batch={batch_id}-{uuid.uuid4().hex[:12]}")
        part = parsed.valid.groupBy("customer_id").agg(
            F.sum(F.col("amount").cast("bigint")).alias("total_amount"), F.count(F.lit(1)).alias("order_count")
        )
        part.write.parquet(_new_version_path(table, batch_id))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_part)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        _run(query)
        return None
    return query


def read_order_totals(spark: SparkSession, table: str) -> DataFrame | None:
    """Total amount and number of orders per customer over all batches."""
    return _read_parts(spark, table, ["customer_id"], ["total_amount", "order_count"])


def stream_hourly_rating_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, allowed_lateness_hours: int = 48,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> StreamingQuery | None:
    """Count and sum ratings per UTC clock hour of event time as drops land.

    A line more than allowed_lateness_hours behind its own arrival is left
    out, line by line; there is no watermark that one rating dated ahead could
    move past later lines. Each batch writes only its own sums and counts as
    version 'v=<batch id>'; read_hourly_rating_counts adds the versions up.
    """
    from recordflow.plans.ratings import on_time_ratings

    ratings = parse_ratings(_source(spark, landing, RATING_FEED_SCHEMA, max_files_per_trigger)).valid
    kept = on_time_ratings(ratings, allowed_lateness_hours * 3600)

    def write_part(batch: DataFrame, batch_id: int) -> None:
        start, end = hour_window("rated_at")
        part = batch.groupBy(start.alias("window_start"), end.alias("window_end")).agg(
            F.count(F.lit(1)).alias("rating_count"), F.sum(F.col("rating").cast("bigint")).alias("rating_sum")
        )
        part.write.parquet(_new_version_path(table, batch_id))

    writer = kept.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_part)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        _run(query)
        return None
    return query


def read_hourly_rating_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """Windows with their count and mean over all batches of the hourly table."""
    total = _read_parts(spark, table, ["window_start", "window_end"], ["rating_count", "rating_sum"])
    return total and total.select("window_start", "window_end", "rating_count", (F.col("rating_sum") / F.col("rating_count")).alias("mean_rating"))


def read_batch_outputs(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of per-batch outputs '<folder>/batch=<id>-<token>', one complete folder per batch id."""
    fs, root = _fs_and_path(spark, folder)
    if not fs.exists(root):
        return None
    chosen: dict[int, str] = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            chosen.setdefault(int(name[6:].split("-")[0]), f"{folder}/{name}")
    if not chosen:
        return None
    return spark.read.parquet(*chosen.values())
