"""Passages of benchmark items inside documents, by multi-pattern search over words.

The patterns are all windows of consecutive item words. The search reads a text
from window end to window end: a shift table over blocks of words tells how far
it may jump without missing a window, a bucket of windows with the same last
block and first words gives the candidates, and comparing the words confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import quoted, with_columns
from recordflow.sources.storage import materialize

# Every byte as the search sees it: letters in lower case, digits and bytes of other scripts; the rest separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
INVERSE = pow(BASE, -1, 1 << 64)
SHIFT_BITS = 20
# Ends of windows that one scan position may pass before another takes over.
STRETCH = 256


def powers(base: int, n: int) -> np.ndarray:
    """base to the power 0 ... n - 1, modulo 2**64."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


@dataclass
class Words:
    """Words of consecutive texts: their bytes, places, hashes, and how many each text has."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray

    def join(self, first: int, n: int) -> bytes:
        return b" ".join(self.data[a:b] for a, b in zip(self.start[first : first + n].tolist(), self.end[first : first + n].tolist()))


def read_words(texts: pa.Array) -> Words:
    joined = pc.binary_join_element_wise(texts, " ", "")
    data = (joined.buffers()[2] or pa.py_buffer(b"")).to_pybytes().translate(LETTERS)
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], raw != 32, [False]])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(raw * powers(BASE, len(raw)), dtype=np.uint64)])
    hashes = (total[end] - total[start]) * powers(INVERSE, len(raw) + 1)[start]
    text_ends = np.cumsum(pc.binary_length(joined).to_numpy())
    counts = np.diff(np.searchsorted(start, text_ends), prepend=0)
    return Words(data, start, end, (hashes ^ (hashes >> np.uint64(31))) * MIX, counts)


def blocks(hashes: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Hash of the 'size' words up to and with each position in 'end'."""
    out = hashes[end]
    for back in range(1, size):
        out = (out ^ (out >> np.uint64(29))) * MIX + hashes[end - back]
    return out ^ (out >> np.uint64(32))


class Patterns:
    """Search tables for windows that all have 'length' words."""

    def __init__(self, length: int, windows: dict[bytes, list]):
        self.length, self.block = length, min(3, length)
        self.items = windows
        found = read_words(pa.array([w.decode() for w in windows], pa.string()))
        last = np.cumsum(found.counts) - 1
        self.shift = np.full(1 << SHIFT_BITS, length - self.block + 1, np.int16)
        for back in range(length - self.block, -1, -1):
            self.shift[self.slot(blocks(found.hash, last - back, self.block))] = back
        self.buckets = np.unique(self.bucket(found.hash, last))

    @staticmethod
    def slot(block: np.ndarray) -> np.ndarray:
        return (block & np.uint64((1 << SHIFT_BITS) - 1)).astype(np.int64)

    def bucket(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of a window's last block and its first words."""
        first = blocks(hashes, last - self.length + self.block, self.block)
        return blocks(hashes, last, self.block) * MIX + first

    def occurrences(self, text: Words) -> Iterator[tuple[int, list]]:
        """(first word, items) of every occurrence of a window."""
        # Windows end at these words; each stretch of them is read by a scan of its own.
        ends = np.cumsum(text.counts)
        first, last = (ends - text.counts + self.length - 1), ends
        pieces = np.maximum(0, -((first - last) // STRETCH))
        at = np.repeat(first, pieces) + STRETCH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        stop = np.minimum(at + STRETCH, np.repeat(last, pieces))
        found = []
        while len(at):
            jump = self.shift[self.slot(blocks(text.hash, at, self.block))]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            at, stop = at[at < stop], stop[at < stop]
        hits = np.concatenate(found or [np.zeros(0, np.int64)])
        key = self.bucket(text.hash, hits)
        place = np.minimum(np.searchsorted(self.buckets, key), len(self.buckets) - 1)
        for end in hits[self.buckets[place] == key].tolist():
            items = self.items.get(text.join(end - self.length + 1, self.length))
            if items:
                yield end - self.length + 1, items


def pattern_blocks(benchmark: DataFrame, window: int, size: int) -> Iterator[list[Patterns]]:
    """Search tables over at most about 'size' windows each, item by item."""
    held: dict[int, dict[bytes, list]] = {}
    n = 0
    for item, text in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator(prefetchPartitions=True):
        found = text.encode().translate(LETTERS).split()
        length = min(window, len(found))
        for i in range(len(found) - length + 1 if found else 0):
            items = held.setdefault(length, {}).setdefault(b" ".join(found[i : i + length]), [])
            if item not in items[-1:]:
                items.append(item)
            n += 1
        if n >= size:
            yield [Patterns(k, v) for k, v in held.items()]
            held, n = {}, 0
    if held:
        yield [Patterns(k, v) for k, v in held.items()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, keep: list[str] | None = None, block: int = 500_000) -> DataFrame:
    """Append what each whole text shares with 'benchmark' (item_id, text).

    Words are runs of letters, digits and characters beyond ASCII, in lower
    case for A-Z. A window is 'window' consecutive words of an item; a shorter
    item is one window. New columns: n_words; n_hit, words inside any occurrence
    of a window; items, the ids with occurring windows as sorted strings. Null
    texts have no words; repeated rows are searched each; without items nothing
    is hit. The benchmark is a query set: it is read and searched for in blocks of
    about 'block' windows, one after the other, so memory follows the block.
    """
    spark = docs.sparkSession
    keep = docs.columns if keep is None else keep
    blocks = pattern_blocks(benchmark, window, block)
    patterns, following, passes, found = next(blocks, []), next(blocks, None), 0, docs
    while True:
        # The texts go through one block of windows at a time; only the last pass isn't written.
        shared = spark.sparkContext.broadcast(patterns)
        held = [*keep, *([] if following is None or "text" in keep else ["text"]), *[f"__{kind}{i}" for i in range(passes) for kind in ("spans", "items")]]
        added = f"n_words long, __spans{passes} array<struct<start:int,end:int>>, __items{passes} array<string>"
        found = with_columns(found, searcher(shared), added, held)
        passes += 1
        if following is None:
            break
        found = materialize(found, "searched")
        shared.destroy()
        patterns, following = following, next(blocks, None)

    def joined(kind: str):
        return F.array_sort(F.array_distinct(F.concat(*[f"__{kind}{i}" for i in range(passes)])))

    # Spans in order; words up to 'upto' are counted already.
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("upto"))
    count = F.aggregate(joined("spans"), start, lambda s, x: F.struct(
        (s["hit"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["upto"]))).alias("hit"), F.greatest(s["upto"], x["end"]).alias("upto")
    ), lambda s: s["hit"])
    kept = [c for c in keep if c not in ("n_words", "n_hit", "items")]
    return found.select(*quoted(kept), "n_words", count.alias("n_hit"), joined("items").alias("items"))


def searcher(shared):
    """Finds a shared block of windows in texts: their words, the spans of words that windows cover, and the items."""

    def search(texts: pa.Array) -> list[pa.Array]:
        found = read_words(texts)
        begin = np.concatenate([[0], np.cumsum(found.counts)])
        spans: list[list] = [[] for _ in found.counts]
        items: list[set] = [set() for _ in found.counts]
        hits = sorted(((first, p.length, ids) for p in shared.value for first, ids in p.occurrences(found)), key=lambda h: h[:2])
        for text, (first, length, ids) in zip((np.searchsorted(begin, [h[0] for h in hits], side="right") - 1).tolist(), hits):
            start = int(first - begin[text])
            if spans[text] and start <= spans[text][-1]["end"]:
                spans[text][-1]["end"] = max(spans[text][-1]["end"], start + length)
            else:
                spans[text].append({"start": start, "end": start + length})
            items[text].update(map(str, ids))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(found.counts, pa.int64()), pa.array(spans, span), pa.array([sorted(i) for i in items], pa.list_(pa.string()))]

    return search


def is_contaminated():
    """At least one word in twenty lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
