"""Jobs that compare users and movies by their ratings: taste groups, similar movies, fair and known means, samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.parse import utc_date
from recordflow.operators.timelines import running_sums
from recordflow.plans.layouts import GENRES, parse_catalog_genres
from recordflow.plans.ratings import genre_sums, latest_rating_per_user_movie, rated_together, valid_ratings
from recordflow.sources.readers import read_table
from recordflow.sources.storage import materialize, scratch_path

# --------------------------------------------------------- taste groups


def genre_affinities(ratings: DataFrame, movie_genres: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Per user an array with, for each genre, how far their mean rating of it lies above their overall mean.

    A genre they rated no movie of has 0. 'movie_genres' holds (movie_id, genre).
    """
    means = genre_sums(ratings, movie_genres, genres)
    lift = [F.coalesce(F.col("sums")[2 * i] / F.col("sums")[2 * i + 1] - F.col("mean"), F.lit(0.0)) for i in range(len(genres))]
    return means.select("user_id", F.array(*lift).alias("affinity"))


def learn_taste_groups(affinities: DataFrame, model_path: str, groups: int = 8, seed: int = 1) -> KMeansModel:
    """Find groups of users with similar affinities and save their centres under 'model_path'."""
    model = KMeans(k=groups, seed=seed, maxIter=100, tol=1e-4, featuresCol="features").fit(affinities.select(array_to_vector("affinity").alias("features")))
    model.save(model_path)
    return model


def assign_taste_groups(affinities: DataFrame, model_path: str) -> DataFrame:
    """The group with the nearest saved centre for each user, those unknown to the model included."""
    model = KMeansModel.load(model_path)
    found = model.transform(affinities.select("user_id", array_to_vector("affinity").alias("features")))
    return found.select("user_id", F.col("prediction").alias("taste_cluster"))


def user_taste_clusters(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Eight groups of users by genre affinity, so users with few ratings can be offered what their group likes.

    Without a path, the centres are saved in a fresh folder under the session's
    shared checkpoint folder.
    """
    genres = parse_catalog_genres(read_table(spark, data_dir, "movie_lines")).distinct()
    affinities = materialize(genre_affinities(valid_ratings(spark, data_dir), genres), "affinities")
    path = model_path or scratch_path(spark, "taste_groups")
    if affinities.isEmpty():
        return affinities.select("user_id", F.lit(0).alias("taste_cluster"))
    learn_taste_groups(affinities, path)
    return assign_taste_groups(affinities, path)


# -------------------------------------------------------- similar movies


def most_alike(latest: DataFrame, min_common: int = 25, places: int = 10, block_size: int = 1000) -> DataFrame:
    """Per movie, the movies with the highest correlation of ratings over their common users.

    'latest' has one rating per user and movie. Sums of products are exact for
    any 32-bit ratings: each product is added up in two halves, and the halves
    meet as decimals once per pair. So a pair scores the same from both sides.

    A task keeps these sums for up to block_size squared pairs, as many as its part
    has rows: where ratings are sparse, hardly any two users share a pair.
    """
    x, y = F.col("rating_a").cast("bigint"), F.col("rating_b").cast("bigint")
    products = {"xx": x * x, "yy": y * y, "xy": x * y}
    halves = [F.sum(f(p)).alias(f"{name}_{half}") for name, p in products.items() for half, f in (("high", lambda p: F.shiftright(p, 32)), ("low", lambda p: p.bitwiseAND(F.lit(0xFFFFFFFF))))]
    sums = rated_together(latest, min_common, ["rating"], block_size).groupBy("part", "movie_a", "movie_b").agg(
        F.count("*").alias("common_users"), F.sum(x).alias("x"), F.sum(y).alias("y"), *halves
    ).where(F.col("common_users") >= min_common)

    def whole(c: str):
        return F.col(c).cast("decimal(19,0)")

    def spread(name: str, a: str, b: str):
        """Count times sum of products, less the product of sums."""
        total = (whole(f"{name}_high") * F.lit(1 << 32).cast("decimal(10,0)") + whole(f"{name}_low")).cast("decimal(27,0)")
        return (total * F.col("common_users").cast("decimal(10,0)") - whole(a) * whole(b)).cast("double")

    scored = sums.select("movie_a", "movie_b", "common_users", spread("xy", "x", "y").alias("xy"), spread("xx", "x", "x").alias("xx"), spread("yy", "y", "y").alias("yy"))
    scored = scored.where("xx > 0 AND yy > 0").withColumn("similarity", F.round(F.col("xy") / (F.sqrt("xx") * F.sqrt("yy")), 6)).where("similarity > 0")
    # Each pair is listed under both of its movies.
    sides = F.inline(F.array(*[F.struct(F.col(m).alias("movie_id"), F.col(o).alias("similar_movie_id")) for m, o in (("movie_a", "movie_b"), ("movie_b", "movie_a"))]))
    rank = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("common_users"), "similar_movie_id"))
    both = scored.select("common_users", "similarity", sides)
    return both.withColumn("rank", rank).where(F.col("rank") <= places).select("movie_id", "rank", "similar_movie_id", "common_users", "similarity")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for every movie that its raters judge most alike."""
    latest = latest_rating_per_user_movie(spark, data_dir).select("user_id", "movie_id", "rating")
    return most_alike(materialize(latest, "latest_ratings"))


# ------------------------------------------------------------ fair means


def fair_ratings(ratings: DataFrame, weight: float = 5.0, accuracy: float = 2e-4, most_rounds: int = 200) -> DataFrame:
    """Movie means corrected for lenient and strict users and for few ratings.

    Every user and movie gets an offset from the overall mean, held back by
    'weight' as if that many ratings were average. Users' and movies' offsets are
    computed in turn from each other until no movie moves by 'accuracy'; the
    movies come last, so their own sums hold exactly.
    """
    rows = materialize(ratings.select("user_id", "movie_id", F.col("rating").cast("double").alias("r")), "scale_ratings")
    mean = rows.agg(F.avg("r")).first()[0] or 0.0
    # A movie's own sum and count don't change; only its users' offsets do.
    movies = materialize(rows.groupBy("movie_id").agg(F.count("*").alias("rating_count"), F.avg("r").alias("mean_rating"), F.lit(0.0).alias("c")), "movie_offsets")
    for _ in range(most_rounds):
        left = F.col("r") - mean - F.col("c")
        users = rows.join(movies.select("movie_id", "c"), "movie_id").groupBy("user_id").agg((F.sum(left) / (F.count("*") + weight)).alias("b"))
        sums = rows.join(users, "user_id").groupBy("movie_id").agg(F.sum(F.col("r") - mean - F.col("b")).alias("s"))
        moved = movies.withColumnRenamed("c", "before").join(sums, "movie_id").withColumn("c", F.col("s") / (F.col("rating_count") + weight))
        movies = materialize(moved.select("movie_id", "rating_count", "mean_rating", "c", F.abs(F.col("c") - F.col("before")).alias("moved")), "movie_offsets")
        if (movies.agg(F.max("moved")).first()[0] or 0.0) < accuracy:
            break
    return movies.select("movie_id", "rating_count", "mean_rating", (F.col("c") + mean).alias("fair_rating"))


def fair_movie_ratings(spark: SparkSession, data_dir: str, lowest: int = 1, highest: int = 5) -> DataFrame:
    """Each movie's rating as an average user would give it, from the latest ratings within the scale."""
    return fair_ratings(latest_rating_per_user_movie(spark, data_dir).where(F.col("rating").between(lowest, highest)))


# ----------------------------------------------------------- known means


def with_known_means(ratings: DataFrame, slices: int | None = None, most: int = 250_000) -> DataFrame:
    """Every distinct rating with the mean of its movie and of its user as known when it was made.

    On each movie's and each user's timeline, a rating stands twice: where it was
    made, and where it first arrived. Running sums over the arrivals give what was
    known before. A rating dated after its own arrival doesn't count itself.

    A timeline of up to 'most' ratings is sorted whole in one task; only longer ones
    are cut into slices, which takes more shuffles.
    """
    rating = ["user_id", "movie_id", "rating", "rated_at"]
    known = ratings.where("rated_at IS NOT NULL").groupBy(*rating).agg(F.min("arrived_at").alias("arrived_at"))
    out = materialize(known, "known_ratings")
    # At most one key per 'most' ratings.
    long = {key: materialize(out.groupBy(f"{key}_id").count().where(F.col("count") > most).select(f"{key}_id"), "long_timelines") for key in ("movie", "user")}
    own = F.col("arrived_at") < F.col("rated_at")
    for key in ("movie", "user"):
        # At equal times a rating is made (0) before others arrive (1).
        stands = [F.struct(F.col("rated_at").alias("at"), F.lit(0).alias("kind")), F.struct(F.col("arrived_at").alias("at"), F.lit(1).alias("kind"))]
        parts = {how: out.join(F.broadcast(long[key]), f"{key}_id", how) for how in ("left_anti", "left_semi")}
        whole, cut = (df.select("*", F.inline(F.array(*stands))) for df in (parts["left_anti"].repartition(f"{key}_id"), parts["left_semi"]))
        value = F.when(F.col("kind") == 1, F.col("rating").cast("bigint")).otherwise(0)
        order = ["at", "kind", *[c for c in rating if c != f"{key}_id"]]
        so_far = Window.partitionBy(f"{key}_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        summed = whole.select("*", F.sum("kind").over(so_far).alias("n"), F.sum(value).over(so_far).alias("s"))
        if not long[key].isEmpty():
            summed = summed.unionByName(running_sums(cut, [f"{key}_id"], order, {"n": "kind", "s": value}, slices))
        summed = summed.where("kind = 0")
        count = F.col("n") - F.when(own, 1).otherwise(0)
        total = F.col("s") - F.when(own, F.col("rating").cast("bigint")).otherwise(0)
        out = summed.withColumn(f"{key}_count", count).withColumn(f"{key}_mean", F.when(F.col(f"{key}_count") > 0, total / F.col(f"{key}_count"))).drop("at", "kind", "n", "s")
        if key == "movie":
            out = materialize(out, "movie_means")
    return out.select(*rating, "movie_count", "movie_mean", "user_count", "user_mean")


def ratings_with_known_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with the means known at their time, as features for models that must not see the future."""
    return with_known_means(valid_ratings(spark, data_dir))


# --------------------------------------------------------------- samples

def lowest_draws(lines: DataFrame, size: int, keys: Sequence[str]) -> DataFrame:
    """The rows with the 'size' lowest draws of each key; applied to parts in any order it gives the same rows.

    Each task keeps its own lowest draws before rows are shuffled.
    """
    order = Window.partitionBy(*keys).orderBy("draw", "user_id", "rating", "rated_at", "arrived_at", "copy")
    return lines.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).drop("_place")


def sample_days(ratings: DataFrame, size: int = 100, seed: int = 1) -> DataFrame:
    """A mergeable random sample of at most 'size' lines per movie and UTC day of arrival.

    Each line draws a number from its content, the seed and, among equal lines,
    its own count; the lowest draws stay. The order of the input has no say.
    """
    columns = ["user_id", "movie_id", "rating", "rated_at", "arrived_at"]
    counted = ratings.groupBy(*columns).agg(F.count("*").alias("n"))
    lines = counted.select(*columns, utc_date("arrived_at").alias("day"), F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    return lowest_draws(lines.withColumn("draw", F.xxhash64(F.lit(seed), *columns, "copy")), size, ["movie_id", "day"])


def merge_samples(samples: DataFrame, size: int = 100) -> DataFrame:
    """One sample per movie from stored samples of any days, as if drawn from all their lines at once."""
    return lowest_draws(samples, size, ["movie_id"])


def rating_sample_per_movie(spark: SparkSession, data_dir: str, samples_path: str | None = None, size: int = 100, seed: int = 1) -> DataFrame:
    """A random sample of 100 rating lines per movie, merged from the stored samples of all days."""
    path = samples_path or scratch_path(spark, "rating_samples")
    sample_days(valid_ratings(spark, data_dir), size, seed).write.parquet(path)
    return merge_samples(spark.read.parquet(path), size).select("user_id", "movie_id", "rating", "rated_at", "arrived_at")
