"""Compressed vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned by rounds of assignment and averaging. A part's nearest
entries change little from round to round, so each keeps bounds on its distances
(Drake and Hamerly, 2012): an upper bound to its own entry, lower bounds to the
few next ones in order, and one outer bound for all others. After a round the
bounds are moved as far as the entries moved. Only parts whose bounds no longer
prove their entry are measured again, first against the few, then against all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.vector_search import LONG, matrix
from recordflow.sources.storage import materialize

# Relative error that no computed distance or bound exceeds.
SLACK = 2.0**-40


def exact_distance(part: np.ndarray, entry: np.ndarray) -> int:
    return sum((int(a) - int(b)) ** 2 for a, b in zip(part, entry))


def distances(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all parts to all entries, and each part's largest possible error.

    The error is 0 where every intermediate value is a whole number that a double holds.
    """
    x, c = parts.astype(float), book.astype(float)
    xx, cc = (x * x).sum(1), (c * c).sum(1)
    scale = 4 * (xx + cc.max(initial=0))
    return np.maximum(xx[:, None] + cc - 2 * (x @ c.T), 0), np.where(scale < 1 << 53, 0, scale * SLACK)


def order_entries(parts: np.ndarray, book: np.ndarray, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Entries by distance from each part, ties to the lower number, and lower bounds of the distances.

    'among' limits each part to a row of entries. Where rounding leaves the
    nearest entry open, whole numbers decide.
    """
    squared, error = distances(parts, book)
    if among is not None:
        among = np.sort(among, axis=1)
        squared = np.take_along_axis(squared, among, 1)
    order = np.argsort(squared, axis=1, kind="stable")
    squared = np.take_along_axis(squared, order, 1)
    names = order if among is None else np.take_along_axis(among, order, 1)
    for i in np.flatnonzero(error > 0):
        close = np.flatnonzero(squared[i] <= squared[i, 0] + 2 * error[i])
        best = min(close, key=lambda j: (exact_distance(parts[i], book[names[i, j]]), names[i, j]))
        first = [best, *[j for j in range(len(names[i])) if j != best]]
        names[i], squared[i] = names[i, first], squared[i, first]
    return names, np.floor(np.sqrt(np.maximum(squared - error[:, None], 0)) * (1 - SLACK))


def own_distance(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each part to one entry, at most the largest long."""
    off = parts.astype(float) - entries.astype(float)
    out = (off * off).sum(1)
    large = np.flatnonzero(~(out + np.abs(parts).max(1, initial=0) + np.abs(entries).max(1, initial=0) < 1 << 52))
    whole = np.where(np.isin(np.arange(len(out)), large), 0, out).astype(np.int64)
    whole[large] = [min(exact_distance(parts[i], entries[i]), LONG.max) for i in large]
    return whole


class Bounds:
    """What is known of one part position of a batch: its nearest entries and bounds on their distances."""

    def __init__(self, near: np.ndarray, low: np.ndarray, high: np.ndarray, outer: np.ndarray):
        self.near, self.low, self.high, self.outer = near, low, high, outer

    @classmethod
    def measured(cls, parts: np.ndarray, book: np.ndarray, keep: int) -> Bounds:
        near, low = order_entries(parts, book)
        outer = low[:, keep] if low.shape[1] > keep else np.full(len(parts), np.inf)
        out = cls(near[:, :keep], low[:, :keep], np.zeros(len(parts)), outer)
        out.tighten(np.arange(len(parts)), parts, book)
        return out

    def tighten(self, rows: np.ndarray, parts: np.ndarray, book: np.ndarray) -> None:
        squared = own_distance(parts[rows], book[self.near[rows, 0]]).astype(float)
        self.high[rows] = np.where(squared < LONG.max, np.ceil(np.sqrt(squared) * (1 + SLACK)), np.inf)

    def follow(self, parts: np.ndarray, book: np.ndarray, moved: np.ndarray, keep: int) -> int:
        """Assign the parts after entries moved by at most 'moved'; returns the farthest place an entry came from."""
        if self.near.shape[1] > keep:
            self.outer = np.minimum(self.outer, self.low[:, keep:].min(1))
            self.near, self.low = self.near[:, :keep], self.low[:, :keep]
        self.high = self.high + moved[self.near[:, 0]]
        self.low = np.floor((self.low - moved[self.near]) * (1 - np.sign(self.low) * SLACK))
        self.outer = self.outer - moved.max(initial=0)

        def open_rows(rest: np.ndarray) -> np.ndarray:
            return np.flatnonzero(~(self.high < rest))

        others = np.minimum(self.low[:, 1:].min(1, initial=np.inf), self.outer)
        rows = open_rows(others)
        self.tighten(rows, parts, book)
        rows = rows[~(self.high[rows] < others[rows])]
        before = self.near[rows]
        self.near[rows], self.low[rows] = order_entries(parts[rows], book, before)
        self.tighten(rows, parts, book)
        place = (before == self.near[rows, :1]).argmax(1).max(initial=0)
        rows = rows[~(self.high[rows] < self.outer[rows])]
        if len(rows):
            fresh = Bounds.measured(parts[rows], book, self.near.shape[1])
            self.near[rows], self.low[rows], self.high[rows], self.outer[rows] = fresh.near, fresh.low, fresh.high, fresh.outer
        return int(place)


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: float = 1024.0, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Codes of all vectors under codebooks learned from all of them.

    A component x counts as floor(scale * x), at most the range of a long. The
    codebook of each part starts as that part of the vectors with the smallest
    keys. Each round moves every entry to the rounded-down mean of the parts
    nearest to it; ties go to the lower entry, and unused entries stay.

    Returns key, code (two hex digits per part), error (squared distance to the
    coded vector), label_error (errors added up per label, null being one) and
    codebooks_sha256; errors end at the largest long. Null vectors and vectors
    with null or non-finite components are left out. Shorter vectors end in
    zeros, up to a length that all parts divide. Repeated rows count each, null
    keys come last, and an empty table gives an empty result.

    Vectors and bounds are written once a round. Only codebooks reach the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256, as a code has two hex digits per part")
    spark = vectors.sparkSession
    whole = F.transform(f"`{vector}`", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(f"`{vector}`", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    rows = vectors.where(F.col(f"`{vector}`").isNotNull()).where(finite).select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label"), whole.alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    step = -(-width // parts)
    # The limit is written before it is collected: a collected one takes this many rows from every task.
    starts = materialize(rows.select("key", "v").orderBy(F.asc_nulls_last("key"), "v").limit(entries), "first-vectors").toArrow()
    first = matrix(starts["v"], step * parts)[np.lexsort([*matrix(starts["v"], step * parts).T[::-1], starts["key"].fill_null(LONG.max).to_numpy()])] if starts.num_rows else np.zeros((0, step * parts), np.int64)
    books = [first[:, i * step : (i + 1) * step] for i in range(parts)]
    moved = [np.zeros(len(first)) for _ in books]
    keep = max(1, entries // 16)
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    state = ["near", "low", "high", "outer"]
    columns = ["key", "label", "v", *state, "part", "entry", "place", "n", "sums", "farthest"]
    schema = f"key {types['key']}, label {types['label']}, v array<long>, near array<int>, low array<double>, high array<double>, outer array<double>, part int, entry int, place int, n long, sums array<long>, farthest int"

    def listed(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        """Rows of a matrix as lists."""
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel(), kind))

    def assign(batch: pa.RecordBatch, books, moved, keep) -> tuple[np.ndarray, list[Bounds], int]:
        """Every part's bounds under these codebooks, from those of the round before if there are any."""
        v = matrix(batch.column("v"), step * parts)
        old = {c: np.hsplit(batch.column(c).flatten().to_numpy().reshape(len(v), -1).copy(), parts) for c in state} if "near" in batch.schema.names else None
        out, farthest = [], 0
        for i, book in enumerate(books):
            part = v[:, i * step : (i + 1) * step]
            if old is None:
                out.append(Bounds.measured(part, book, keep))
            else:
                out.append(Bounds(old["near"][i], old["low"][i], old["high"][i][:, 0], old["outer"][i][:, 0]))
                farthest = max(farthest, out[-1].follow(part, book, moved[i], keep))
        return v, out, farthest

    def learn(books, moved, keep):
        def run(batches):
            """Rows with their new bounds; then sums of the parts at each entry, in two halves that can't overflow."""
            sums, n, farthest = np.zeros((2, parts, entries, step), np.int64), np.zeros((parts, entries), np.int64), 0
            for batch in batches:
                if not batch.num_rows:
                    continue
                v, known, place = assign(batch, books, moved, keep)
                farthest = max(farthest, place)
                for i, b in enumerate(known):
                    part = v[:, i * step : (i + 1) * step]
                    n[i] += np.bincount(b.near[:, 0], minlength=entries)
                    np.add.at(sums[0, i], b.near[:, 0], part >> 32)
                    np.add.at(sums[1, i], b.near[:, 0], part & 0xFFFFFFFF)
                flat = [listed(np.hstack([getattr(b, c).reshape(len(v), -1) for b in known]), pa.int32() if c == "near" else pa.float64()) for c in state]
                none = [pa.nulls(len(v), t) for t in (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32())]
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), batch.column("v"), *flat, *none], names=columns)
                kinds = [batch.column(c).type for c in columns[:3]] + [x.type for x in flat]
            if n.any():
                part, entry = np.nonzero(n)
                for half in (0, 1):
                    totals = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(np.full(len(part), half), pa.int32()), pa.array(n[part, entry]), listed(sums[half, part, entry], pa.int64()), pa.array(np.full(len(part), farthest), pa.int32())]
                    yield pa.RecordBatch.from_arrays([*[pa.nulls(len(part), k) for k in kinds], *totals], names=columns)

        return run

    table = rows
    for turn in range(rounds if len(first) else 0):
        written = materialize(table.mapInArrow(learn(books, moved, keep), schema), "codes")
        table = written.where("part IS NULL").select("key", "label", "v", *state)
        totals = written.where("part IS NOT NULL").select("part", "entry", "place", "n", "farthest", F.posexplode_outer("sums").alias("at", "x"))
        totals = totals.groupBy("part", "entry", "place", "at").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x"), F.max("farthest").alias("farthest"))
        next_books, reached = [b.astype(object) for b in books], 0
        sums: dict[tuple, int] = {}
        for r in totals.collect():  # two numbers per codebook component
            reached = max(reached, r.farthest)
            if r.at is not None:
                spot = (r.part, r.entry, r["at"])
                sums[spot] = sums.get(spot, 0) + (int(r.x) << (0 if r.place else 32))
                next_books[r.part][r.entry, r["at"]] = sums[spot] // r.n
        moved = [np.array([np.ceil(np.sqrt(float(exact_distance(a, b))) * (1 + SLACK)) for a, b in zip(old, new)]) for old, new in zip(books, next_books)]
        books = [b.astype(np.int64) for b in next_books]
        # Fewer bounds are kept as entries settle; the first round has none to judge by.
        keep = keep if turn == 0 else min(keep, max(1, entries // 32, reached + 1))

    def finish(batches):
        for batch in batches:
            if batch.num_rows:
                v, known, _ = assign(batch, books, moved, keep)
                chosen = np.stack([b.near[:, 0] for b in known], 1)
                apart = [own_distance(v[:, i * step : (i + 1) * step], book[chosen[:, i]]).astype(object) for i, book in enumerate(books)]
                error = [min(int(e), LONG.max) for e in sum(apart)]
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array([bytes(c).hex() for c in chosen.astype(np.uint8)], pa.string()), pa.array(error, pa.int64())], names=["key", "label", "code", "error"])

    coded = materialize(table.mapInArrow(finish, f"key {types['key']}, label {types['label']}, code string, error long"), "coded")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(int(LONG.max))).cast("long")
    labels = coded.groupBy(F.col("label").alias("of")).agg(total.alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return joined.select(F.col("key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
