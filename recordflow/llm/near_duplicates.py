"""Near-duplicate texts by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import quoted, sums, with_columns, words
from recordflow.operators.graphs import components
from recordflow.sources.storage import materialize

LOW_BITS = np.uint64(0x0101010101010101)
# Most fingerprints that one task compares with each other.
BLOCK = 16_384


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text's word shingles, repeats included.

    A-Z are lower-cased. A bit is 1 if over half the shingle hashes (XXH64,
    seed 42) have it. A text with fewer words has one shingle, the whole
    sequence; a text without words has fingerprint zero.
    """
    found, counts = words(pc.ascii_lower(texts))
    # One buffer of words with single spaces, in which every shingle is a slice.
    size = pc.binary_length(found).to_numpy().astype(np.int64) + 1
    ends = np.cumsum(size)
    joined = (pc.binary_join_element_wise(found, " ", "").buffers()[2] or pa.py_buffer(b"")).to_pybytes() if len(found) else b""
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    start = np.repeat(np.cumsum(counts) - counts, shingles) + np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = start + np.repeat(np.minimum(counts, shingle), shingles) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip((ends[start] - size[start]).tolist(), (ends[last] - 1).tolist())), np.uint64, len(start))
    out = np.zeros(len(counts), np.uint64)
    for shift in range(8):
        # Bit 'shift' of all eight bytes at once, as eight small numbers.
        lanes = ((hashes >> np.uint64(shift)) & LOW_BITS).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            over = 2 * sums(lanes[:, byte].astype(np.int64), shingles) > shingles
            out |= over.astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def position_sets(matching: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any 'matching' of the 8 positions contain one.

    For four matching bytes these are 20 triples: with the positions in three
    rings, all triples inside a ring, or two of a ring and one of the next.
    Otherwise single sets of that size are listed in full.
    """
    if matching != 4:
        return list(combinations(range(8), min(matching, 3))) if matching else [()]
    rings = [(0, 1, 2), (3, 4, 5), (6, 7)]
    out = [r for r in rings if len(r) == 3]
    for i, ring in enumerate(rings):
        out += [(*two, one) for two in combinations(ring, 2) for one in rings[(i + 1) % 3]]
    return out


def list_links(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each group of equal 'group' values (in order), as a spanning forest.

    Compares every entry with the one 1, 2, 3 ... places on while both are in
    one group. For each pair the shared bytes are tallied; pairs that reach the
    minimum are verified by bit distance. A link whose ends are connected
    already is not returned, so n copies give at most n links.
    """
    ends = np.searchsorted(group, group, side="right")
    root, live, out = np.arange(len(group)), np.arange(len(group)), []

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for ahead in range(1, len(group)):
        live = live[live + ahead < ends[live]]
        if not len(live):
            break
        near = live[root[live] != root[live + ahead]]
        differ = prints[near] ^ prints[near + ahead]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        near, differ = near[shared >= 8 - distance], differ[shared >= 8 - distance]
        for a in near[np.bitwise_count(differ) <= distance].tolist():
            p, q = find(a), find(a + ahead)
            if p != q:
                root[max(p, q)] = min(p, q)
                out.append((a, a + ahead))
        while len(near) and (root[root] != root).any():
            root = root[root]
    a, b = np.array(out, np.int64).reshape(-1, 2).T
    return prints[a].view(np.int64), prints[b].view(np.int64)


def link_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all 'fingerprint' longs within 'distance' (0 to 7) differing bits.

    Differing bits touch at most 'distance' of the 8 bytes, so two linked
    fingerprints share at least 8 - distance bytes at their positions. The
    inverted index lists fingerprints under the values of several positions
    together, chosen so that any such pair meets in a list; lists under single
    bytes would hold a 256th of all fingerprints each. A list longer than
    BLOCK is dealt to several tasks, one for each pair of its parts, so no
    list has to fit one task.
    """
    sets = position_sets(8 - distance)
    value = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    keys = F.array(*[sum((value[p] * F.lit(256**i) for i, p in enumerate(s)), F.lit(k << 32).cast("long")) for k, s in enumerate(sets)])
    listed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("key"))
    parts = listed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = listed.join(parts, "key").select("fingerprint", "key", own.alias("own"), other.alias("other"))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select("fingerprint", pair.alias("list"))

    def run(batches):
        group, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            group = np.concatenate([group, batch.column("list").to_numpy()])
            held = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = np.searchsorted(group, group[-1]) if len(group) else 0  # the last list may go on
            if whole:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in list_links(group[:whole], held[:whole], distance)], names=["a", "b"])
                group, held = group[whole:], held[whole:]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in list_links(group, held, distance)], names=["a", "b"])

    return dealt.repartition("list").sortWithinPartitions("list").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id") -> DataFrame:
    """(key, fingerprint, component_id) per row: texts linked by near-equal fingerprints.

    'component_id' is the least key that can be reached over links between
    fingerprints that differ in at most 'distance' bits. Null texts count as
    empty; texts without words share fingerprint zero. Repeated rows are
    returned as often as they come; an empty table gives an empty result.
    """
    source = docs.select(F.col(key).alias("key"), "text")
    prints = with_columns(source, lambda texts: [pa.array(fingerprints(texts, shingle).view(np.int64))], "fingerprint long", ["key"])
    prints = materialize(prints, "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    linked = components(link_fingerprints(nodes, distance))
    member = nodes.join(linked, nodes.fingerprint == linked.node, "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    member = materialize(member, "members")
    named = member.join(member.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near duplicates, all columns as they are.

    The row with the least doc_id stays; rows without one come last. Of rows
    that share their doc_id and group a single one stays. A row that resembles
    no other always stays.
    """
    # The numbers are written, since a second reading of 'docs' may deal them differently.
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row"))
    groups = near_duplicates(numbered.select(rank.alias("__rank"), "text"), shingle, distance, key="__rank")
    kept = groups.where("__rank.row = component_id.row").select(F.col("__rank.row").alias("__row"))
    return numbered.join(kept, "__row", "left_semi").select(*quoted(docs.columns))
