"""Removal of passages of lines that repeat across a collection.

Lines are grouped in chunks whose boundaries depend on the lines themselves: a
rolling hash over two neighbouring line hashes is taken for every gap between
lines, and the least of each few gaps in a row ends a chunk. The same passage is
therefore cut the same way wherever it stands. Chunks found more than once are
compared byte by byte, and all but their first occurrence are removed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from recordflow.llm.texts import filled, steps, undotted
from recordflow.sources.storage import materialize

# Size of a byte range that reaches to the end of its text.
OPEN = (1 << 31) - 1


def roll(a: int, b: int) -> int:
    """An order-dependent hash of two hashes."""
    return xxh3_64_intdigest(a.to_bytes(8) + b.to_bytes(8))


def cut_lines(text: bytes, window: int, long_words: int) -> list[tuple[int, int, int]]:
    """(start, end, key) of the byte runs of one text that may repeat elsewhere.

    Only lines that hold text count as lines; blank ones belong to the gap
    between their neighbours. Of any 'window' gaps in a row the one with the
    least hash ends a chunk, so every passage of more than 'window' lines has a
    boundary inside it that all its copies share. A line with at least
    'long_words' words is a chunk by itself. A chunk counts if it has two lines,
    or a long one. The 'window' lines on both sides of a boundary are runs too,
    each keyed with all bytes from the first line beyond the boundary: they tell
    how far a repeated passage reaches where it begins or ends inside a chunk.
    So every key covers at least two lines with text, or a long one.
    """
    lines, bounds, at = [], [], 0
    for line in text.split(b"\n"):
        if line.strip():
            lines.append(line)
            bounds.append((at, min(len(text), at + len(line) + 1)))
        at += len(line) + 1
    if not lines:
        return []

    def key(a: int, b: int, kind: int) -> int:
        """Hash of lines a to b and the gaps between them."""
        return xxh3_64_intdigest(text[bounds[a][0] : bounds[b][0] + len(lines[b])], kind)

    hashes = [xxh3_64_intdigest(line) for line in lines]
    long = [len(line) >= 2 * long_words - 1 and len(line.split()) >= long_words for line in lines]
    gaps = [roll(a, b) for a, b in zip(hashes, hashes[1:])]
    close = {i for i in range(len(gaps)) if long[i] or long[i + 1]}
    close |= {min(range(i, i + window), key=gaps.__getitem__) for i in range(len(gaps) - window + 1)}
    ends = [i + 1 for i in sorted(close)] + [len(lines)]
    runs = [(bounds[a][0], bounds[b - 1][1], key(a, b - 1, 0)) for a, b in zip([0, *ends], ends) if long[a] or b - a > 1]
    for b in ends[:-1]:
        # A run takes the gap on the boundary's side along, which its key covers.
        runs += [(bounds[i][0], bounds[i + 1][0], key(i, b, 1)) for i in range(max(0, b - window), b)]
        runs += [(bounds[i - 1][1], bounds[i][1], key(b - 1, i, 2)) for i in range(b, min(len(lines), b + window))]
    return runs


def signed(key: int) -> int:
    return key - (1 << 64) if key >> 63 else key


def remove_repeated_passages(docs: DataFrame, window: int = 2, long_words: int = 25, key: str = "doc_id") -> DataFrame:
    """'docs' with repeated passages cut from 'text', and 'removed_bytes' appended.

    The occurrence with the least key and position stays; later ones go, in the
    same text too. Only runs whose bytes are equal in every occurrence of their
    hash are removed. Single short lines are never removed by themselves. Null
    texts stay null. Rows equal in key and text are one document: they keep or
    lose the same lines. An input column 'removed_bytes' is replaced.
    """
    docs = docs.drop("removed_bytes")
    names, docs = docs.columns, docs.toDF(*map(undotted, docs.columns))
    print_ = F.xxhash64("text")
    ids = docs.select(F.col(key).alias("id"), print_.alias("print"), "text").where("text IS NOT NULL")

    def cut(batches):
        for batch in batches:
            for step in steps(batch, "text"):
                found = [(i, *run) for i, text in enumerate(filled(step.column("text")).cast(pa.binary()).to_pylist()) for run in cut_lines(text, window, long_words)]
                row, start, end, run = zip(*found) if found else ((), (), (), ())
                row = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [step.column("id").take(row), step.column("print").take(row), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(map(signed, run), pa.int64())],
                    names=["id", "print", "start", "end", "run"],
                )

    place = f"id {ids.schema['id'].dataType.simpleString()}, print long, start int, end int"
    runs = materialize(ids.mapInArrow(cut, f"{place}, run long"), "runs")
    # Most runs stand once: they are counted by key alone, and only the others keep their places.
    often = materialize(runs.groupBy("run").count().where("count > 1").select("run"), "often")
    repeated = materialize(runs.join(often, "run"), "repeated")

    def texts_of(batches):
        """Each repeated run's bytes, once per step."""
        for batch in batches:
            for step in steps(batch, "text"):
                step = step.filter(step.column("__places").is_valid())
                texts = step.column("text").cast(pa.binary()).to_pylist()
                seen = {(p["run"], text[p["start"] : p["end"]].rstrip(b"\n")) for text, places in zip(texts, step.column("__places").to_pylist()) for p in places}
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in seen], pa.int64()), pa.array([x[1] for x in seen], pa.binary())], names=["run", "bytes"])

    # The texts meet their repeated runs here and their cuts below. Both joins read all
    # columns of 'keyed' and keep its unmatched rows, so that Spark shuffles it only once.
    keyed = docs.withColumns({"__id": F.col(key), "__print": print_})
    placed = repeated.groupBy(F.col("id").alias("__id"), F.col("print").alias("__print")).agg(F.collect_set(F.struct("start", "end", "run")).alias("__places"))
    same = keyed.join(placed, ["__id", "__print"], "left").mapInArrow(texts_of, "run long, bytes binary")
    equal = same.distinct().groupBy("run").count().where("count = 1").select("run")
    first = repeated.groupBy("run").agg(F.min(F.struct("id", "print", "start")).alias("first")).join(equal, "run")
    # Written first, so that Spark can split the join when one passage stands in very many texts.
    first = materialize(first, "first")
    later = repeated.join(first, "run").where(F.struct("id", "print", "start") != F.col("first"))
    cuts = later.groupBy("id", "print").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))

    @F.pandas_udf("array<struct<start: int, size: int>>")
    def between(cuts):
        """The byte ranges that cuts in order leave; the last one is open."""
        import pandas as pd

        out = []
        for ranges in cuts:
            kept, at = [], 0
            for r in ranges:
                if r["start"] > at:
                    kept.append({"start": at, "size": r["start"] - at})
                at = max(at, r["end"])
            out.append([*kept, {"start": at, "size": OPEN}])
        return pd.Series(out)

    def pieces(data):
        return F.array_join(F.transform("__kept", lambda r: F.substring(data, r["start"] + 1, r["size"]).cast("string")), "")

    kept = cuts.select(F.col("id").alias("__id"), F.col("print").alias("__print"), between("cuts").alias("__kept"))
    joined = keyed.join(kept, ["__id", "__print"], "left")
    left = F.transform(F.array(F.col("text").cast("binary")), pieces)[0]
    joined = joined.withColumn("__left", F.when(F.col("__kept").isNotNull(), left).otherwise(F.col("text")))
    removed = F.coalesce(F.octet_length("text") - F.octet_length("__left"), F.lit(0)).cast("long")
    return joined.select(*[F.col("__left").alias(c) if c == "text" else F.col(c) for c in docs.columns], removed.alias("removed_bytes")).toDF(*names, "removed_bytes")
