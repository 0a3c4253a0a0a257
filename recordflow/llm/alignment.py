"""Links between the tokens that two tokenizers cut from the same text.

Both token lists cover the same bytes, so each is a sparse matrix of tokens by
bytes. The product of one with the transpose of the other says how many bytes
two tokens share. Tokens that overlap, directly or through others, form a group:
the shortest stretch at whose ends both lists end a token. A second product, of
token ids by groups, counts how often two ids meet in one group.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import filled, steps, sums
from recordflow.sources.storage import materialize

# Entries that one block of a matrix product may add up at once.
BLOCK = 2 << 20
# Texts that a tokenizer encodes in one call.
CALL = 64
# Bytes of text that are aligned at once; this takes about 150 bytes of memory per byte.
ALIGNED_BYTES = 1 << 20


@dataclass
class Sparse:
    """Matrix in compressed rows: row i holds the values at ptr[i] to ptr[i + 1], in the columns idx names."""

    ptr: np.ndarray
    idx: np.ndarray
    val: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.ptr) - 1), np.diff(self.ptr))


def added(row: np.ndarray, col: np.ndarray, val: np.ndarray, height: int, width: int) -> Sparse:
    """The matrix of these entries; entries at one place add up."""
    at = row * width + col
    if len(at) and (at[1:] < at[:-1]).any():
        order = np.argsort(at, kind="stable")
        at, val = at[order], val[order]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)
    row, col = np.divmod(at[first], max(width, 1))
    return Sparse(np.searchsorted(row, np.arange(height + 1)), col, np.add.reduceat(val, first) if len(at) else val)


def product(a: Sparse, b: Sparse, width: int) -> Sparse:
    """Matrix product by rows: row i is the sum of the rows of b that row i of a names, times its values.

    Rows are worked on in blocks, so memory follows BLOCK and the result.
    """
    size = b.ptr[a.idx + 1] - b.ptr[a.idx]
    total = np.concatenate([[0], np.cumsum(size)])[a.ptr]
    edges, parts = [0], []
    while edges[-1] < len(a.ptr) - 1:
        edges.append(max(edges[-1] + 1, int(np.searchsorted(total, total[edges[-1]] + BLOCK, "right")) - 1))
    for first, last in zip(edges, edges[1:]):
        inside = slice(a.ptr[first], a.ptr[last])
        n, pick = size[inside], a.idx[inside]
        at = np.arange(n.sum()) + np.repeat(b.ptr[pick] - np.cumsum(n) + n, n)
        row = np.repeat(np.repeat(np.arange(last - first), np.diff(a.ptr[first : last + 1])), n)
        parts.append(added(row, b.idx[at], np.repeat(a.val[inside], n) * b.val[at], last - first, width))
    if not parts:
        return Sparse(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    counts = np.concatenate([np.diff(p.ptr) for p in parts])
    return Sparse(np.concatenate([[0], np.cumsum(counts)]), np.concatenate([p.idx for p in parts]), np.concatenate([p.val for p in parts]))


def byte_level_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies.

    Visible signs of Latin-1 stand for themselves; all other bytes take the
    signs from U+0100 on, in order.
    """
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(rest)}


# How texts are cut before merging: English endings, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """A byte-level BPE vocabulary whose ids follow the order of its merges; texts are encoded after one space.

    Special tokens are left out, so their strings are ordinary text.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: token ids must follow the order of the merges")
        signs = byte_level_signs()
        ranks = {bytes(signs[c] for c in token): i for token, i in model["vocab"].items()}
        self.model = Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        spelled = {i: token for token, i in ranks.items()}
        self.bytes = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.binary())
        self.path = path

    @cached_property
    def patient(self):
        """A slower encoder of the same vocabulary, which takes white space of any length."""
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(self.path)
        model.encode_special_tokens = True
        return model

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encode_text(" " + t) for t in texts]

    def encode_text(self, text: str) -> np.ndarray:
        try:
            return self.model.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # the pattern gives up on very long white space
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokens:
    """A SentencePiece vocabulary, whose encoder puts the space before the text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        single = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else None for i in ids]
        self.bytes = pa.array([single[i] or self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids], pa.binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@dataclass
class Aligned:
    """Texts of a step with both token lists, their overlaps and their groups.

    'overlaps' has a row for each first token, a column for each second token,
    and the number of bytes they share. Token ids, the text of each token and
    its group are flat; groups are numbered through all texts.
    """

    ids: list[np.ndarray]
    text: list[np.ndarray]
    group: list[np.ndarray]
    overlaps: Sparse
    texts: int

    @property
    def groups(self) -> np.ndarray:
        """The text of each group."""
        out = np.zeros(self.group[0][-1] + 1 if len(self.group[0]) else 0, np.int64)
        out[self.group[0]] = self.text[0]
        return out


def align(texts: pa.Array, tokenizers: list) -> Aligned:
    """Tokenize whole texts twice and link their tokens.

    A text has no tokens if it is empty or if one of the token lists doesn't
    spell it exactly.
    """
    spelled = pc.binary_join_element_wise(pa.scalar(" "), texts, "")
    want, edge = spelled.buffers()[2].to_pybytes() if len(texts) else b"", np.concatenate([[0], np.cumsum(pc.binary_length(spelled).to_numpy())])
    good, ids, counts, sizes = np.diff(edge) > 1, [], [], []
    words = texts.to_pylist()
    for t in tokenizers:
        lists = [x for i in range(0, len(words), CALL) for x in t.encode(words[i : i + CALL])]
        flat, n = np.concatenate([*lists, np.zeros(0, np.int64)]), np.array([len(x) for x in lists], np.int64)
        tokens = t.bytes.take(pa.array(flat))
        size = pc.binary_length(tokens).to_numpy().astype(np.int64)
        got, ends = tokens.buffers()[2].to_pybytes() if len(flat) else b"", np.concatenate([[0], np.cumsum(sums(size, n))])
        good &= [got[a:b] == want[c:d] for a, b, c, d in zip(ends, ends[1:], edge, edge[1:])] if len(texts) else good
        ids.append(flat)
        counts.append(n)
        sizes.append(size)
    text = [np.repeat(np.arange(len(texts)), n) for n in counts]
    kept = [good[t] for t in text]
    ids, text, sizes = ([x[k] for x, k in zip(xs, kept)] for xs in (ids, text, sizes))
    ends = [np.concatenate([[0], np.cumsum(s)]) for s in sizes]
    every, ones = ends[0][-1], np.ones(ends[0][-1], np.int64)
    by_byte = Sparse(np.arange(every + 1), np.repeat(np.arange(len(ids[1])), sizes[1]), ones)
    overlaps = product(Sparse(ends[0], np.arange(every), ones), by_byte, len(ids[1]))
    # The next group starts where an overlap has neither token of the one before.
    row, col = overlaps.rows, overlaps.idx
    of = np.cumsum((np.diff(row, prepend=-1) > 0) & (np.diff(col, prepend=-1) > 0)) - 1
    group = [np.zeros(len(x), np.int64) for x in ids]
    group[0][row], group[1][col] = of, of
    return Aligned(ids, text, group, overlaps, len(texts))


def id_links(found: Aligned, width: int) -> tuple[Sparse, np.ndarray, np.ndarray]:
    """How often two ids share a group, one row for each text and first id that occurs in it.

    Returns the counts with second ids as columns, then each row's text and first id.
    """
    high = int(found.ids[0].max(initial=0)) + 1
    names, row = np.unique(found.text[0] * high + found.ids[0], return_inverse=True)
    groups = len(found.groups)
    first = added(row, found.group[0], np.ones(len(row), np.int64), len(names), groups)
    second = added(found.group[1], found.ids[1], np.ones(len(found.ids[1]), np.int64), groups, width)
    return product(first, second, width), names // high, names % high


def spell_groups(found: Aligned, sizes: list[int]) -> Iterator[bytes]:
    """Each text's groups as 'a1,a2|b1;a3|b2,b3', with ids in decimal."""
    a, b = found.group
    last = [np.diff(g, append=-1) != 0 for g in found.group]
    end = np.diff(found.text[1], append=-1) != 0
    place = [np.arange(len(a)) + np.searchsorted(b, a), np.arange(len(b)) + np.searchsorted(a, b, "right")]
    signs = pa.array([f"{i}{s}" for n, ends in zip(sizes, (",|", (",", ";", ""))) for s in ends for i in range(n)])
    code = np.zeros(len(a) + len(b), np.int64)
    code[place[0]] = found.ids[0] + sizes[0] * last[0]
    code[place[1]] = found.ids[1] + 2 * sizes[0] + sizes[1] * (last[1].astype(np.int64) + end)
    line = signs.take(pa.array(code))
    data = line.buffers()[2].to_pybytes() if len(code) else b""
    tokens = sum(np.bincount(t, minlength=found.texts) for t in found.text)
    edge = np.concatenate([[0], np.cumsum(sums(pc.binary_length(line).to_numpy().astype(np.int64), tokens))])
    for start, stop in zip(edge, edge[1:]):
        yield data[start:stop]


def token_overlaps(docs: DataFrame, bytes_file: str, pieces_file: str, key: str = "doc_id") -> DataFrame:
    """Per text both lists of token ids and every pair of tokens that share bytes.

    Returns key, a_ids, b_ids and links: structs of a token's place in the first
    list, one's in the second, and the bytes they share. Texts that are null,
    empty or not spelled exactly by both vocabularies have empty lists.
    """
    source = docs.select(F.col(f"`{key}`").alias("key"), "text")

    def run(batches):
        tokenizers = [ByteTokens(bytes_file), PieceTokens(pieces_file)]
        for batch in batches:
            for step in steps(batch, "text", ALIGNED_BYTES):
                found = align(filled(step.column("text")), tokenizers)
                before = [np.searchsorted(t, np.arange(found.texts + 1)).astype(np.int32) for t in found.text]
                row, col = found.overlaps.rows, found.overlaps.idx
                text = found.text[0][row]
                links = pa.StructArray.from_arrays([pa.array((row - before[0][text]).astype(np.int32)), pa.array((col - before[1][text]).astype(np.int32)), pa.array(found.overlaps.val.astype(np.int32))], ["a", "b", "bytes"])
                lists = [pa.ListArray.from_arrays(pa.array(n), pa.array(i.astype(np.int32))) for n, i in zip(before, found.ids)]
                edges = pa.array(np.searchsorted(text, np.arange(found.texts + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([step.column("key"), *lists, pa.ListArray.from_arrays(edges, links)], names=["key", "a_ids", "b_ids", "links"])

    id_type = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {id_type}, a_ids array<int>, b_ids array<int>, links array<struct<a:int,b:int,bytes:int>>").withColumnRenamed("key", key)


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str, key: str = "doc_id") -> DataFrame:
    """Per text, how its tokens in two vocabularies match, weighed by how common the matches are.

    A link is a pair of token occurrences, one of each list, in one group. The
    count of an id pair is the number of texts in which it is linked. Returns
    key, n_a and n_b (tokens), n_groups, n_links, n_best (links whose count is
    the highest that their first id has with any second id, ties included),
    count_sum (counts added over links) and groups_sha256, the hash of all
    groups written as 'a1,a2|b1;a3|b2,b3'.

    Texts that are null, empty or not spelled exactly by both vocabularies have
    zeros and an empty hash. Rows that repeat a key or a text count each. An
    empty table gives an empty result. One text is never split.

    Texts are tokenized once. The id pairs of a step of texts are counted there,
    so the corpus-wide sums join one row per step and pair.
    """
    source = docs.select(F.col(f"`{key}`").alias("key"), "text")
    id_type = source.schema["key"].dataType.simpleString()
    result = ["n_a", "n_b", "n_groups", "n_links"]
    names = ["step", "key", *result, "groups_sha256", "places", "times", "place", "pair", "n"]
    width = PieceTokens(pieces_file).model.get_piece_size()

    def encode(batches):
        tokenizers = [ByteTokens(bytes_file), PieceTokens(pieces_file)]
        sizes = [len(t.bytes) for t in tokenizers]
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for step in steps(batch, "text"):
                number += 1
                pairs, times, per_text = [], [], []
                for part in steps(step, "text", ALIGNED_BYTES):
                    found = align(filled(part.column("text")), tokenizers)
                    links, text, first = id_links(found, width)
                    row = links.rows
                    pairs.append(first[row] * width + links.idx)
                    times.append(links.val.astype(np.int32))
                    hashes = [hashlib.sha256(line).hexdigest() if line else "" for line in spell_groups(found, sizes)]
                    counts = [np.bincount(x, minlength=found.texts) for x in (*found.text, found.groups, text[row])]
                    linked = sums(links.val, counts[3])
                    per_text.append(pa.table([*counts[:3], linked, pa.array(hashes, pa.string()), counts[3]], names=[*result, "hash", "pairs"]))
                pairs, place, n = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
                told = pa.concat_tables(per_text).combine_chunks()
                edge = pa.array(np.concatenate([[0], np.cumsum(told["pairs"].to_numpy())]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edge, pa.array(x.astype(np.int32))) for x in (place, np.concatenate(times))]
                texts = [step.column("key"), *[pa.concat_arrays(c.chunks) for c in told.columns[:5]], *lists]
                listed = [pa.array(np.arange(len(pairs), dtype=np.int32)), pa.array(pairs), pa.array(n)]
                for size, columns in ((step.num_rows, [*texts, *[pa.nulls(step.num_rows, x.type) for x in listed]]), (len(pairs), [*[pa.nulls(len(pairs), x.type) for x in texts], *listed])):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(size, number)), *columns], names=names)

    counted = "n_a long, n_b long, n_groups long, n_links long"
    coded = materialize(source.mapInArrow(encode, f"step long, key {id_type}, {counted}, groups_sha256 string, places array<int>, times array<int>, place int, pair long, n long"), "tokens")
    listed = coded.where("pair IS NOT NULL").select("step", "place", "pair", "n")
    first = F.expr(f"pair div {width}")
    counts = materialize(listed.groupBy("pair").agg(F.sum("n").alias("c")).withColumn("a", first), "pairs")
    # One row per token id of the first vocabulary at most.
    highest = counts.groupBy("a").agg(F.max("c").alias("most"))
    weighed = counts.join(highest, "a").select("pair", "c", (F.col("c") == F.col("most")).alias("best"))
    looked_up = listed.join(weighed, "pair").select(F.col("step").alias("chunk"), "place", "c", "best")
    def weigh(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["place"].to_numpy())
        c, best = known["c"].to_numpy()[order], known["best"].to_numpy()[order].astype(np.int64)
        lists = [x for chunk in texts["places"].chunks for x in [chunk.flatten().to_numpy()]]
        times = [x for chunk in texts["times"].chunks for x in [chunk.flatten().to_numpy()]]
        none = np.zeros(0, np.int64)
        place, times = np.concatenate([none, *lists]).astype(np.int64), np.concatenate([none, *times]).astype(np.int64)
        n = pc.list_value_length(texts["places"]).to_numpy().astype(np.int64)
        return pa.table({
            "key": texts["key"], **{x: texts[x] for x in result}, "n_best": sums(times * best[place], n), "count_sum": sums(times * c[place], n), "groups_sha256": texts["groups_sha256"],
        })

    texts = coded.where("places IS NOT NULL").select("step", "key", *result, "groups_sha256", "places", "times")
    out = texts.groupBy("step").cogroup(looked_up.groupBy("chunk")).applyInArrow(weigh, f"key {id_type}, {counted}, n_best long, count_sum long, groups_sha256 string")
    return out.withColumnRenamed("key", key)
