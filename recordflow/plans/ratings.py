"""Jobs over the rating feed and the movie catalog.

Ratings arrive as raw tab-separated lines in drop files; the catalog is a
pipe-separated list of movies. Every job parses them with the strict parsers
of recordflow.plans.layouts, so invalid lines are set aside, never fatal
(except where a job's purpose is to stop on bad reference data).

Aggregations run before joins wherever the result allows it: means, counts
and sums are computed per movie with map-side partial aggregation, and only
the per-movie rows meet the catalog. The hot movie thus never reaches a join.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.parse import hour_window, utc_date
from recordflow.functions.text import utf16_length
from recordflow.operators.aggregates import mean_state, merge_means
from recordflow.operators.joins import enrich, enrich_aggregate, one_value_per_key
from recordflow.plans.layouts import GENRES, RATING_HEADER, parse_catalog, parse_catalog_genres, parse_ratings
from recordflow.sources.readers import read_table
from recordflow.sources.storage import materialize
from recordflow.sources.writers import preview, show_preview


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed")


def _catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(_feed(spark, data_dir)).valid


def valid_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_catalog(_catalog_lines(spark, data_dir)).valid


# ---------------------------------------------------------------- ingest


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings: one row per valid feed line, repeats kept."""
    return valid_ratings(spark, data_dir)


def rating_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that do not parse, with value, source_file, arrived_at and reason."""
    return parse_ratings(_feed(spark, data_dir)).quarantine


def catalog_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines that do not parse, with the raw line and reason."""
    return parse_catalog(_catalog_lines(spark, data_dir)).quarantine


def write_ingested_ratings(spark: SparkSession, data_dir: str, out_path: str) -> tuple[str, str]:
    """Write the typed ratings table and its quarantine."""
    return parse_ratings(_feed(spark, data_dir)).write(out_path)


def ingest_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog: movie_id, movie_title, release_date per valid line."""
    return valid_catalog(spark, data_dir).select("movie_id", "movie_title", "release_date")


def write_ingested_catalog(spark: SparkSession, data_dir: str, out_path: str) -> tuple[str, str]:
    """Write the typed catalog and its quarantine."""
    return parse_catalog(_catalog_lines(spark, data_dir)).write(out_path)


def rating_feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop file: line, valid, blank, header and other invalid counts."""
    checked = parse_ratings(_feed(spark, data_dir)).checked

    def n(status: str):
        return F.count(F.when(F.col("status") == status, F.lit(1)))

    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        n("valid").alias("valid_count"),
        n("blank").alias("blank_count"),
        n("header").alias("header_count"),
        n("invalid").alias("other_invalid_count"),
    )


def distinct_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw feed lines, compared exactly; valid or not."""
    return _feed(spark, data_dir).select("value").distinct()


# ------------------------------------------------------- means and titles


def movie_titles(catalog: DataFrame) -> DataFrame:
    """One title per catalog movie id; of several different titles, the smallest."""
    return one_value_per_key(catalog.select("movie_id", "movie_title"), "movie_id", "movie_title")


def mean_rating_per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.avg(F.col("rating").cast("double")).alias("movie_rating"))


def mean_rating_per_movie_with_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of every rated movie with its catalog title, 'N/A' when absent.

    Means are aggregated first (one row per movie), then meet one title per
    movie; an empty catalog title stays empty.
    """
    titles = movie_titles(valid_catalog(spark, data_dir))
    means = enrich_aggregate(valid_ratings(spark, data_dir), titles, "movie_id", "movie_title", "rating", "movie_rating")
    return means.select("movie_id", "movie_title", "movie_rating")


def mean_rating_per_movie_strict_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per movie with its title; the job fails on bad reference data.

    It fails when the catalog lists a movie id on more than one valid line, or
    when a rated movie has no valid catalog line, naming the id. The check is
    one predicate over the full outer join of per-movie means and per-movie
    catalog counts, so every catalog id and every rated id is checked, and no
    row is returned from a failing run.
    """
    means = mean_rating_per_movie(valid_ratings(spark, data_dir))
    cat = valid_catalog(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("movie_title").alias("movie_title")
    )
    joined = means.join(cat, "movie_id", "full")
    verdict = (
        F.when(
            F.col("_lines") > 1,
            F.raise_error(F.concat(F.lit("catalog lists movie_id more than once: "), F.col("movie_id").cast("string"))),
        )
        .when(F.col("movie_rating").isNull(), F.lit(False))
        .when(
            F.col("_lines").isNull(),
            F.raise_error(F.concat(F.lit("rated movie_id missing from catalog: "), F.col("movie_id").cast("string"))),
        )
        .otherwise(F.lit(True))
    )
    return joined.where(verdict).select("movie_id", "movie_title", "movie_rating")


def enrich_ratings_with_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating line with its movie title, 'N/A' when the catalog lacks it.

    The join is Spark's choice by the measured size of the per-movie titles;
    in a shuffle join, adaptive execution splits the hot movie's lines.
    """
    ratings = valid_ratings(spark, data_dir)
    titles = movie_titles(valid_catalog(spark, data_dir))
    return enrich(ratings, titles, "movie_id", "movie_title").select("movie_id", "movie_title", "user_id", "rating")


def rating_states_per_day(ratings: DataFrame) -> DataFrame:
    """Mergeable state per movie and UTC arrival date: (state_sum, state_count)."""
    return mean_state(ratings.withColumn("arrival_date", utc_date("arrived_at")), ["movie_id", "arrival_date"], "rating")


def merge_rating_states(states: DataFrame) -> DataFrame:
    """Final means from any set of stored per-day states."""
    return merge_means(states, "movie_id").select(
        "movie_id",
        F.col("state_sum").alias("rating_sum"),
        F.col("state_count").alias("rating_count"),
        F.col("mean").alias("movie_rating"),
    )


def mean_rating_partial_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per movie merged from per-day partial states."""
    return merge_rating_states(rating_states_per_day(valid_ratings(spark, data_dir)))


def write_rating_states(spark: SparkSession, data_dir: str, states_path: str) -> DataFrame:
    """Store the per-day state table, then merge the stored states into means."""
    rating_states_per_day(valid_ratings(spark, data_dir)).write.mode("error").parquet(states_path)
    return merge_rating_states(spark.read.parquet(states_path))


# ------------------------------------------------------ catalog checks


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids on two or more valid catalog lines, with distinct title counts."""
    return (
        valid_catalog(spark, data_dir)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.countDistinct("movie_title").alias("title_count"))
        .where(F.col("line_count") >= 2)
    )


def rated_movies_missing_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids with no valid catalog line, with their rating counts."""
    counts = valid_ratings(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    ids = valid_catalog(spark, data_dir).select("movie_id")
    return counts.join(ids, "movie_id", "left_anti")


def catalog_movies_never_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog movie ids that no valid rating line refers to."""
    ids = valid_catalog(spark, data_dir).select("movie_id").distinct()
    rated = valid_ratings(spark, data_dir).select("movie_id").distinct()
    return ids.join(rated, "movie_id", "left_anti")


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated title word, with its UTF-16 length.

    Words are maximal runs of non-white-space characters (Unicode white space);
    case, punctuation and symbols are kept.
    """
    titles = valid_catalog(spark, data_dir).select("movie_title")
    words = titles.select(F.explode(F.split(F.col("movie_title"), r"(?U)\s+")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")).select(
        "word", utf16_length("word").alias("word_length"), "occurrences"
    )


# ------------------------------------------------------------ reports


def rating_histogram_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per movie and rating value."""
    return valid_ratings(spark, data_dir).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rating_count"))


def monthly_mean_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean per movie and UTC calendar month of the rating time."""
    timed = valid_ratings(spark, data_dir).where(F.col("rated_at").isNotNull())
    return (
        timed.withColumn("month", F.trunc(utc_date("rated_at"), "month"))
        .groupBy("movie_id", "month")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    )


def daily_movie_ratings_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per movie and the total over the trailing seven calendar days.

    Lines are first counted per movie and day; the range window then runs
    over those daily rows only (at most one per day per movie), so the hot
    movie's window holds days, not lines.
    """
    timed = valid_ratings(spark, data_dir).where(F.col("rated_at").isNotNull())
    daily = timed.withColumn("day", utc_date("rated_at")).groupBy("movie_id", "day").agg(
        F.count(F.lit(1)).alias("daily_count")
    )
    w = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7day_count", F.sum("daily_count").over(w))


def top_movies_by_mean_rating(spark: SparkSession, data_dir: str, n: int = 20, min_ratings: int = 50) -> DataFrame:
    """The n best movies by mean rating among those with at least min_ratings lines.

    Ties: more ratings first, then the smaller movie id. The limit is the
    feature: each task keeps its own top n before the final merge.
    """
    stats = valid_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg(F.col("rating").cast("double")).alias("movie_rating")
    )
    order = [F.col("movie_rating").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    top = stats.where(F.col("rating_count") >= min_ratings).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "movie_id", "movie_rating", "rating_count"
    )


def movie_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of every rated movie by its number of ratings, most first.

    The rank of a count is one plus the number of distinct larger counts. The
    distinct counts are few (k distinct counts need at least k(k+1)/2 lines,
    so at most sqrt(2N) of them), so only they are ranked in one window and
    joined back; the movies themselves are never gathered in one task.
    """
    counts = valid_ratings(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    levels = counts.select("rating_count").distinct()
    ranked = levels.select(
        "rating_count", F.dense_rank().over(Window.orderBy(F.col("rating_count").desc())).cast("int").alias("popularity_rank")
    )
    return counts.join(ranked, "rating_count").select("movie_id", "rating_count", "popularity_rank")


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, mean, lowest and highest rating, first and last rating time."""
    return valid_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's winning rating of each movie.

    The winner has the latest rated_at (null loses), then the latest
    arrived_at, then the highest rating. The maximum of that ordered struct is
    a partial aggregate, so re-sent lines of a hot pair combine map-side.
    Re-reading any part of the input leaves the result unchanged.
    """
    best = F.max(F.struct("rated_at", "arrived_at", "rating")).alias("w")
    return ratings.groupBy("user_id", "movie_id").agg(best).select(
        "user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at"), F.col("w.arrived_at").alias("arrived_at")
    )


def latest_rating_per_user_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserted ratings: one winning row per (user_id, movie_id)."""
    return latest_ratings(valid_ratings(spark, data_dir))


def write_latest_ratings(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the upserted ratings table, merging with what the table already holds.

    Merging takes the same maximum over the stored rows and the new lines, so
    applying the same input twice leaves the table unchanged. The new version
    is written into a fresh folder beside the old one and becomes current
    when complete; nothing is overwritten.
    """
    fresh = valid_ratings(spark, data_dir).select("user_id", "movie_id", "rating", "rated_at", "arrived_at")
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(conf)
    versions = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                versions.append((int(name[2:].split("-")[0]), f"{table_path}/{name}"))
    current = max(versions) if versions else None
    if current is not None:
        fresh = fresh.unionByName(spark.read.parquet(current[1]))
    nxt = 0 if current is None else current[0] + 1
    folder = f"{table_path}/v={nxt}-{uuid.uuid4().hex[:12]}"
    latest_ratings(fresh).write.parquet(folder)
    return spark.read.parquet(folder)


def mean_rating_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per movie over each user's winning rating only."""
    return latest_rating_per_user_movie(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rater_count"), F.avg(F.col("rating").cast("double")).alias("movie_rating")
    )


def _movie_sums(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.sum(F.col("rating").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("c")
    )


def mean_rating_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of ratings per catalog genre; a rating counts in each genre of its movie.

    Ratings are reduced to (sum, count) per movie before they meet the
    (movie, genre) pairs, so the join is per movie, not per line.
    """
    sums = _movie_sums(valid_ratings(spark, data_dir))
    genres = parse_catalog_genres(_catalog_lines(spark, data_dir)).distinct()
    return (
        sums.join(genres, "movie_id")
        .groupBy("genre")
        .agg(F.sum("c").alias("rating_count"), (F.sum("s") / F.sum("c")).alias("mean_rating"))
    )


def mean_rating_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of ratings per release year of movies listed exactly once.

    Exact repeated catalog lines count as one listing; a movie listed with
    different contents is left out, as are movies missing from the catalog.
    A null release date forms its own group.
    """
    cat = valid_catalog(spark, data_dir).select("movie_id", "movie_title", "release_date").distinct()
    single = cat.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("release_date").alias("release_date")
    ).where(F.col("_n") == 1)
    sums = _movie_sums(valid_ratings(spark, data_dir))
    return (
        sums.join(single, "movie_id")
        .withColumn("release_year", F.year("release_date"))
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum("c").alias("rating_count"),
            (F.sum("s") / F.sum("c")).alias("mean_rating"),
        )
    )


def rated_together(rated: DataFrame, min_common: int, carry: Sequence[str] = (), block_size: int = 2000, with_itself: bool = False) -> DataFrame:
    """Every pair of movies (movie_a < movie_b) that one user rated, a row per user.

    'rated' holds user_id and movie_id, and equal rows count once; columns in 'carry'
    have one value per user and movie and come along as '<name>_a' and '<name>_b'.
    Movies with fewer than min_common rows are left out, as no pair of theirs can
    have as many users. 'with_itself' also pairs each movie with itself, so that its
    raters can be counted along with the pairs.

    All rows of a pair stand in one 'part', chosen by its movie with fewer raters,
    so a movie that everybody rated burdens no part. Group by the part and both
    movies: the rows are dealt by part already, and only users' lists of movies
    are shuffled, never the pairs. A part has about block_size squared rows at most,
    and every part has a task of its own.
    """
    # Written first, so that Spark knows its size when it joins the ratings.
    raters = materialize(rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_common), "raters")
    entry = F.struct("_n", "movie_id", *carry)
    lists = rated.join(raters, "movie_id").groupBy("user_id").agg(F.sort_array(F.collect_set(entry)).alias("_list"))
    columns = ["movie_id", *carry]
    lists = materialize(lists.where(F.size("_list") > (0 if with_itself else 1)).select(*[F.col(f"_list.{c}").alias(c) for c in columns]), "movie_lists")
    size = F.size("movie_id").cast("bigint")
    pairs = lists.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    parts = max(int(rated.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / block_size**2))

    def part(movie):
        return F.pmod(F.xxhash64(movie), F.lit(parts)).cast("int")

    # A part needs a user's list from the first movie that it is responsible for.
    dealt = lists.withColumn("_parts", F.transform("movie_id", part)).withColumn("part", F.explode(F.array_distinct("_parts")))
    first = F.array_position("_parts", F.col("part")).cast("int")
    dealt = dealt.select("part", *[F.slice(c, first, F.size(c)).alias(c) for c in columns]).repartitionById(parts, "part")
    one = dealt.select("*", F.posexplode("movie_id").alias("_at", "_movie")).where(part(F.col("_movie")) == F.col("part"))
    others = F.slice(F.arrays_zip(*columns), F.col("_at") + (1 if with_itself else 2), F.size("movie_id"))
    both = one.select("part", F.col("_movie"), *[F.col(c)[F.col("_at")].alias(f"_{c}") for c in carry], F.explode(others).alias("_other"))
    smaller = F.col("_movie") < F.col("_other.movie_id")
    sides = [(F.col("_movie"), F.col("_other.movie_id"), "movie"), *[(F.col(f"_{c}"), F.col(f"_other.{c}"), c) for c in carry]]
    return both.select(
        "part",
        *[F.when(smaller, x).otherwise(y).alias(f"{name}_a") for x, y, name in sides],
        *[F.when(smaller, y).otherwise(x).alias(f"{name}_b") for x, y, name in sides],
    )


def co_rated_movie_pairs(spark: SparkSession, data_dir: str, min_common: int = 25, block_size: int = 2000) -> DataFrame:
    """Movie pairs whose rater sets share at least min_common users, with Jaccard similarity."""
    rated = materialize(valid_ratings(spark, data_dir).select("user_id", "movie_id"), "rated_pairs")
    together = rated_together(rated, min_common, block_size=block_size, with_itself=True).groupBy("part", "movie_a", "movie_b").agg(
        F.count(F.lit(1)).alias("common_users")
    ).where(F.col("common_users") >= min_common)
    counted = materialize(together.drop("part"), "common_users")
    common = counted.where("movie_a < movie_b")
    raters = counted.where("movie_a = movie_b")
    ra = raters.select("movie_a", F.col("common_users").alias("na"))
    rb = raters.select("movie_b", F.col("common_users").alias("nb"))
    return (
        common.join(ra, "movie_a")
        .join(rb, "movie_b")
        .select(
            "movie_a",
            "movie_b",
            "common_users",
            (F.col("common_users") / (F.col("na") + F.col("nb") - F.col("common_users"))).alias("jaccard"),
        )
    )


# --------------------------------------------------- event time, lateness


def late_rating_report(spark: SparkSession, data_dir: str, late_seconds: int = 172800) -> DataFrame:
    """Per UTC arrival date: timed lines, late lines and the largest lateness in seconds."""
    timed = valid_ratings(spark, data_dir).where(F.col("rated_at").isNotNull())
    lateness = F.unix_seconds("arrived_at") - F.unix_seconds("rated_at")
    return (
        timed.select(utc_date("arrived_at").alias("arrival_date"), lateness.alias("lateness"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("timed_count"),
            F.count(F.when(F.col("lateness") > late_seconds, F.lit(1))).alias("late_count"),
            F.max("lateness").alias("max_lateness_seconds"),
        )
    )


def on_time_ratings(ratings: DataFrame, allowed_lateness_seconds: int = 172800) -> DataFrame:
    """Timed lines whose rating time is within the allowed lateness of their arrival."""
    return ratings.where(
        F.col("rated_at").isNotNull()
        & (F.unix_micros("rated_at") >= F.unix_micros("arrived_at") - F.lit(allowed_lateness_seconds * 1_000_000))
    )


def hourly_rating_counts_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean per UTC clock hour of event time, leaving out lines over 48 hours late."""
    kept = on_time_ratings(valid_ratings(spark, data_dir))
    start, end = hour_window("rated_at")
    return kept.groupBy(start.alias("window_start"), end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )


def activity_sessions(timed: DataFrame, gap_seconds: int = 1800, slices: int | None = None) -> DataFrame:
    """Gap-separated sessions of (user_id, movie_id, rated_at) rows, exact and skew-proof.

    Rows are range-partitioned on (user_id, rated_at), so one user's timeline
    may span many slices and no task holds a whole heavy user. Inside each
    (slice, user) piece a window finds the gaps; a per-slice summary (first
    and last time, number of gaps) then stitches pieces in time order: the
    first row of a piece opens a session when the previous piece of that
    user ended more than the gap before it. Session numbers are offsets from
    those summaries plus running counts inside the piece. The sliced rows are
    written once and read back, so every branch sees the same slices.
    """
    spark = timed.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap = gap_seconds
    rows_ = timed.select("user_id", "movie_id", "rated_at", F.unix_seconds("rated_at").alias("_t"))
    sliced = materialize(rows_.repartitionByRange(n, "user_id", "_t").withColumn("_slice", F.spark_partition_id()), "rating_slices")
    w = Window.partitionBy("_slice", "user_id").orderBy("_t")
    prev = F.lag("_t").over(w)
    flagged = sliced.withColumn("_gap", F.when(prev.isNotNull() & (F.col("_t") - prev > gap), 1).otherwise(0))
    flagged = flagged.withColumn("_local", F.sum("_gap").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = flagged.groupBy("user_id", "_slice").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.sum("_gap").alias("_gaps")
    )
    ws = Window.partitionBy("user_id").orderBy("_slice")
    prev_last = F.lag("_last").over(ws)
    pieces = pieces.withColumn("_opens", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), 1).otherwise(0))
    before = F.coalesce(F.sum(F.col("_opens") + F.col("_gaps")).over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("user_id", "_slice", (before + F.col("_opens")).alias("_base"))
    numbered = flagged.join(pieces, ["user_id", "_slice"]).withColumn("_session", F.col("_base") + F.col("_local"))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("rated_at").alias("session_start"),
        F.max("rated_at").alias("session_end"),
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("movie_id").alias("movie_count"),
    ).drop("_session")


def user_activity_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per user: a gap of more than gap_seconds starts a new one."""
    timed = valid_ratings(spark, data_dir).where(F.col("rated_at").isNotNull())
    return activity_sessions(timed, gap_seconds)


# ------------------------------------------------------------ sketches


def approx_distinct_users_per_movie(spark: SparkSession, data_dir: str, log_registers: int = 14) -> DataFrame:
    """Estimate of distinct raters per movie from a sketch that is exact for few raters (0.8% standard error)."""
    return valid_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)).cast("double").alias("estimated_users")
    )


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Movies drawing at least min_share of all valid rating lines, with their share.

    Counts per movie are combined map-side, so each task ships one partial
    count per movie it saw; the total is a scalar subquery over the same
    per-movie counts. Shares are exact, well within the allowed error.
    """
    counts = valid_ratings(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    total = counts.select(F.sum("c")).scalar()
    return counts.select("movie_id", (F.col("c") / total).alias("estimated_share")).where(
        F.col("estimated_share") >= min_share
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """At most n rows of the rating feed, unchanged."""
    return preview(_feed(spark, data_dir), n)


def print_rating_lines(spark: SparkSession, data_dir: str, n: int = 20) -> None:
    """Print at most n rows of the rating feed in full."""
    show_preview(_feed(spark, data_dir), n)


def mean_rating_per_genre_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of timed ratings per catalog genre and UTC month of rating time.

    Ratings are first reduced to (sum, count) per movie and month, so only
    those rows meet the (movie, genre) pairs.
    """
    timed = valid_ratings(spark, data_dir).where(F.col("rated_at").isNotNull())
    monthly = timed.withColumn("month", F.trunc(utc_date("rated_at"), "month")).groupBy("movie_id", "month").agg(
        F.sum(F.col("rating").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("c")
    )
    genres = parse_catalog_genres(_catalog_lines(spark, data_dir)).distinct()
    return (
        monthly.join(genres, "movie_id")
        .groupBy("genre", "month")
        .agg(F.sum("c").alias("rating_count"), (F.sum("s") / F.sum("c")).alias("mean_rating"))
    )



def genre_sums(ratings: DataFrame, movie_genres: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """(user_id, mean, sums): a user's overall mean and, for each genre in turn, the sum and the count of their ratings.

    Both are null for a genre that they rated no movie of. Lines are added up per
    user and movie before they meet the catalog. Users are dealt to partitions
    before they are grouped, so a task holds sums of its own users only; sums made
    before the shuffle would hold most users in every task.
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.sum(F.col("rating").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("c"))
    flags = movie_genres.groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))
    rated = pairs.join(flags, "movie_id", "left").select("user_id", "s", "c", "genres").repartition("user_id")
    has = [F.coalesce(F.array_contains("genres", g), F.lit(False)) for g in genres]
    sums = [F.sum(F.when(h, F.col(c))) for h in has for c in ("s", "c")]
    return rated.groupBy("user_id").agg((F.sum("s") / F.sum("c")).alias("mean"), F.array(*sums).alias("sums"))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and catalog genre: ratings, mean, and the mean's lift over the user's overall mean.

    A rating counts once in every genre of its movie.
    """
    users = genre_sums(valid_ratings(spark, data_dir), parse_catalog_genres(_catalog_lines(spark, data_dir)))
    each = [F.struct(F.lit(g).alias("genre"), F.col("sums")[2 * i].alias("s"), F.col("sums")[2 * i + 1].alias("rating_count")) for i, g in enumerate(GENRES)]
    rated = users.select("user_id", "mean", F.inline(F.array(*each))).where("rating_count IS NOT NULL")
    rated = rated.withColumn("mean_rating", F.col("s") / F.col("rating_count"))
    return rated.select("user_id", "genre", "rating_count", "mean_rating", (F.col("mean_rating") - F.col("mean")).alias("affinity"))


def movie_rating_drift(spark: SparkSession, data_dir: str, days: int = 30, min_drift: float = 1.0) -> DataFrame:
    """Movies whose recent mean rating moved more than min_drift stars from their all-time mean.

    Recent means the `days` days up to the newest arrival in the feed (a
    scalar subquery), so the report is reproducible on a fixed input and a
    rating dated ahead can't move it. Only timed lines count, in both means.
    """
    timed = valid_ratings(spark, data_dir).where(F.col("rated_at").isNotNull())
    latest = timed.select(F.max(F.unix_micros("arrived_at"))).scalar()
    recent = F.unix_micros("rated_at") > latest - F.lit(days * 86_400_000_000)
    r = F.col("rating").cast("double")
    stats = timed.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("all_count"),
        F.avg(r).alias("all_mean"),
        F.count(F.when(recent, F.lit(1))).alias("recent_count"),
        F.avg(F.when(recent, r)).alias("recent_mean"),
    )
    return stats.where(F.col("recent_count") > 0).select(
        "movie_id", "recent_count", "recent_mean", "all_count", "all_mean", (F.col("recent_mean") - F.col("all_mean")).alias("drift")
    ).where(F.abs(F.col("drift")) > min_drift)


__all__ = [name for name in dir() if not name.startswith("_")] + ["RATING_HEADER"]
