"""Exact top-k search by inner product over vectors that are split by position.

Every vector is cut into slices of neighbouring positions, and each slice scores
all pairs of a query and a candidate by its own part of the sum. Three phases
find the k best totals without adding up every pair:

1. Each slice returns its best few candidates per query. Their exact totals give
   a cutoff that the true k-th total can't be below.
2. The cutoff goes back to the slices. A total at the cutoff needs one slice with
   at least an equal share of it, so each slice returns all pairs above that share.
3. The pairs that came back are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.storage import materialize

LONG = np.iinfo(np.int64)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; missing positions of shorter vectors are 0."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def exact_type(a: np.ndarray, b: np.ndarray, times: int = 1) -> type:
    """The fastest number type in which 'times' every inner product of rows of a and b is exact."""
    largest = [max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) for x in (a, b)]
    bound = largest[0] * largest[1] * max(1, a.shape[1]) * times
    return np.float64 if bound < 1 << 53 else np.int64 if bound < 1 << 63 else object


def clamped(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, LONG.min, LONG.max).astype(np.int64)


def best_matches(
    vectors: DataFrame, is_query, k: int = 5, scale: float = 256.0, slices: int = 2, key: str = "vec_id", vector: str = "embedding",
    query_block: int = 65_536, block: int = 8192,
) -> DataFrame:
    """(query_id, rank, <key>, score): the k rows with the highest scores for each query row.

    'is_query' is a condition that names the query rows; every other row is a
    candidate, and so are the other queries. A component x counts as
    floor(scale * x). Ties go to the smaller key. Null vectors and vectors with
    null or non-finite components take no part; of vectors of unequal length the
    shorter ends in zeros. Scores beyond a long are clamped. Rows that repeat a
    key are candidates each, but never for their own key.

    Equal vectors are searched once, with the few smallest keys they stand for,
    so a vector shared by many rows costs no more than one.
    """
    most = k + 1
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(finite).select(F.col(key).alias("id"), parts.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    few = rows.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= most)
    known = materialize(few.groupBy("v").agg(F.min("id").alias("c"), F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    asked = materialize(rows.where("asks").join(known, "v").select(F.col("id").alias("query_id"), F.col("c").alias("q")).distinct(), "queries")
    queries = known.join(asked.select(F.col("q").alias("c")).distinct(), "c", "left_semi").select(F.col("c").alias("q"), "v")
    sizes = known.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = max(1, sizes.width or 0)
    across, down = math.ceil(max(1, sizes.n) / block), math.ceil(max(1, queries.count()) / query_block)
    step = math.ceil(width / slices)
    cut = F.explode(F.array(*[F.struct(F.lit(i).alias("slice"), F.slice("v", i * step + 1, step).alias("part")) for i in range(slices)]))

    def dealt(df: DataFrame, name: str, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each slice of each vector, for every block of the other side."""
        # Both sides need block numbers of one type: equal numbers of different types hash apart.
        placed = df.withColumn(own, F.pmod(F.xxhash64(name), F.lit(count)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return placed.withColumn("cut", cut).select("*", "cut.*").drop("v", "cut", "ids")

    def entries(cutoffs: DataFrame | None) -> DataFrame:
        """Pairs (q, c) that the slices return: their best few, or all above a share of the cutoff."""

        first_phase = cutoffs is None

        def scan(asks: pa.Table, has: pa.Table) -> pa.Table:
            q, c = matrix(asks["part"], step), matrix(has["part"], step)
            kind = exact_type(q, c, slices)
            q, c = q.astype(kind), c.astype(kind)
            left, right = [], []
            for i in range(0, len(q) if len(c) else 0, 512):
                scores = q[i : i + 512] @ c.T
                if first_phase:
                    if len(c) > most:
                        best = np.argpartition(scores, len(c) - most, axis=1)[:, -most:] if kind is not object else np.argsort(scores, axis=1)[:, -most:]
                    else:
                        best = np.tile(np.arange(len(c)), (len(scores), 1))
                    a, b = np.repeat(np.arange(len(scores)), best.shape[1]), best.ravel()
                else:
                    limit = asks["cutoff"].to_numpy()[i : i + 512, None]
                    # Dividing would round; a share is reached if 'slices' times the part reaches the whole.
                    a, b = np.nonzero(scores * slices >= limit.astype(kind))
                left.append(a + i)
                right.append(b)
            none = [np.zeros(0, np.int64)]
            return pa.table({"q": asks["q"].take(pa.array(np.concatenate(left or none))), "c": has["c"].take(pa.array(np.concatenate(right or none)))})

        asks = queries if first_phase else queries.join(cutoffs, "q")
        grid = ["slice", "row", "column"]
        one = dealt(asks, "q", "row", down, "column", across).groupBy(*grid)
        id_type = known.schema["c"].dataType.simpleString()
        return one.cogroup(dealt(known, "c", "column", across, "row", down).groupBy(*grid)).applyInArrow(scan, f"q {id_type}, c {id_type}").distinct()

    def totals(pairs: DataFrame) -> DataFrame:
        """The exact scores of pairs, and of each query's pairs the best few."""

        def score(batches):
            for batch in batches:
                a, b = matrix(batch.column("a"), width), matrix(batch.column("b"), width)
                kind = exact_type(a, b)
                yield pa.RecordBatch.from_arrays([batch.column("q"), batch.column("c"), pa.array(clamped((a.astype(kind) * b.astype(kind)).sum(1)))], names=["q", "c", "score"])

        both = pairs.join(queries.withColumnRenamed("v", "a"), "q").join(known.select("c", F.col("v").alias("b")), "c").select("q", "c", "a", "b")
        id_type = known.schema["c"].dataType.simpleString()
        scored = both.mapInArrow(score, f"q {id_type}, c {id_type}, score long")
        best = Window.partitionBy("q").orderBy(F.desc("score"), "c")
        return scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= most)

    first = totals(entries(None))
    cutoffs = first.groupBy("q").agg(F.when(F.count("*") == most, F.min("score")).otherwise(LONG.min).alias("cutoff"))
    found = totals(entries(materialize(cutoffs, "cutoffs")))
    ranked = found.join(known.select("c", "ids"), "c").groupBy("q").agg(
        F.sort_array(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("minus"), i.alias("id")))))).alias("best")
    )
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, k)
    return asked.join(ranked, "q").select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(key), (-F.col("hit.minus")).alias("score")
    )
