"""Distinct random segmentations of whole texts with a SentencePiece vocabulary.

All ways to split a text into vocabulary pieces form a lattice. Gumbel noise on
the log probabilities of complete segmentations turns "the k largest" into a
sample of k without replacement. An A-star search finds those k without
visiting the rest: the best value below a branch is drawn from its total
probability, so the search only ever opens the branch that leads to the next sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.texts import filled, steps

SPACE = 0x2581  # stands for a space in pieces
LITERAL = 0x110000  # the same sign in a text, which no piece may stand for
MIX = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text whose lattice is in memory at once; a character takes about a hundred bytes.
STEP_BYTES = 1 << 20


class Vocabulary:
    """Pieces as a trie over characters, with a log weight for each.

    Files of the BPE kind hold ranks instead of probabilities; the piece of rank
    r then gets Zipf's weight 1 / (r + 2). 'sharpness' multiplies all log
    weights: higher values favour few, common pieces.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = range(model.get_piece_size())
        self.byte = np.zeros(256, np.int32)
        plain = {}
        for i in pieces:
            if model.is_byte(i):
                self.byte[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain[model.id_to_piece(i)] = (i, model.get_score(i))
        ranked = min(s for _, s in plain.values()) < -1000
        self.fallback = sharpness * (-np.log(len(plain) + 2) if ranked else min(s for _, s in plain.values()) - 10)
        nodes: dict[tuple[int, int], int] = {}
        piece, weight = [-1], [0.0]
        for text, (i, score) in plain.items():
            # Pieces of several spaces are left out: every space begins a unit of its own.
            if chr(SPACE) in text[1:]:
                continue
            node = 0
            for letter in text:
                node = nodes.setdefault((node, ord(letter)), len(piece))
                if node == len(piece):
                    piece.append(-1)
                    weight.append(0.0)
            piece[node], weight[node] = i, sharpness * (-np.log(2 - score) if ranked else score)
        self.piece, self.weight = np.array(piece, np.int32), np.array(weight)
        # Open hash table from (node, character) to the next node.
        self.bits = int(np.ceil(np.log2(4 * len(nodes) + 4)))
        self.keys, self.next = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int32)
        for (node, letter), to in nodes.items():
            key = node << 21 | letter
            slot = (key * int(MIX) % (1 << 64)) >> (64 - self.bits)
            while self.keys[slot] != -1:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.next[slot] = key, to
        # Bytes of every id, one after the other.
        spelled = [b""] * len(pieces)
        for text, (i, _) in plain.items():
            spelled[i] = text.replace(chr(SPACE), " ").encode()
        for value, i in enumerate(self.byte.tolist()):
            spelled[i] = bytes([value])
        self.size = np.array([len(b) for b in spelled], np.int64)
        self.offset, self.spelling = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(spelled), np.uint8)

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The node after each node and character, 0 where no piece goes on so."""
        key = nodes.astype(np.int64) << 21 | letters
        slot = ((key.view(np.uint64) * MIX) >> np.uint64(64 - self.bits)).astype(np.int64)
        seen = self.keys[slot]
        out = np.where(seen == key, self.next[slot], 0)
        open_ = np.flatnonzero((seen != key) & (seen != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            seen = self.keys[slot[open_]]
            out[open_] = np.where(seen == key[open_], self.next[slot[open_]], 0)
            open_ = open_[(seen != key[open_]) & (seen != -1)]
        return out


@dataclass
class Lattice:
    """Edges from every character of distinct units: a unit is a space and the word after it."""

    letters: np.ndarray
    unit: np.ndarray  # first character of each unit
    first: np.ndarray  # first edge of each character; edges of a character stand together
    count: np.ndarray  # number of edges of each character
    length: np.ndarray
    piece: np.ndarray  # -1: the character's bytes
    share: np.ndarray  # probability of an edge, given its character
    end: np.ndarray  # last character of the unit, plus one, for each character

    @cached_property
    def others(self) -> np.ndarray:
        """For each edge, the share of its character's other edges; added up, since 1 - share would round small ones away."""
        large = self.share > 0.5
        order = np.argsort(self.first, kind="stable")
        order = order[self.count[order] > 0]
        rest = np.add.reduceat(np.where(large, 0.0, self.share), self.first[order]) if len(order) else self.share
        return np.where(large, np.repeat(rest, self.count[order]), 1 - self.share)


def build_lattice(units: pa.Array, vocabulary: Vocabulary) -> Lattice:
    """All pieces that fit at each character, and their share of all segmentations from there on."""
    letters = np.frombuffer("".join(" " + u for u in units.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    # Units hold no spaces but the one before them.
    letters = np.where(letters == SPACE, LITERAL, np.where(letters == 32, SPACE, letters))
    sizes = pc.utf8_length(units).to_numpy().astype(np.int64) + 1
    end_of = np.cumsum(sizes)
    start, end = end_of - sizes, np.repeat(end_of, sizes)
    where = np.arange(len(letters))
    at, node = where, np.zeros(len(letters), np.int32)
    froms, lengths, pieces, weights = [where], [np.ones(len(where), np.int8)], [np.full(len(where), -1, np.int32)], [np.full(len(where), vocabulary.fallback)]
    for length in range(1, 1 << 7):
        inside = at + length <= end[at]
        at, node = at[inside], node[inside]
        node = vocabulary.step(node, letters[at + length - 1])
        at, node = at[node > 0], node[node > 0]
        if not len(at):
            break
        whole = vocabulary.piece[node] >= 0
        froms.append(at[whole])
        lengths.append(np.full(whole.sum(), length, np.int8))
        pieces.append(vocabulary.piece[node[whole]])
        weights.append(vocabulary.weight[node[whole]])
    # A character that is a piece needs no bytes.
    froms[0] = np.setdiff1d(where, froms[1], assume_unique=True) if len(froms) > 1 else where
    lengths[0], pieces[0], weights[0] = (x[0][: len(froms[0])] for x in (lengths, pieces, weights))
    # Edges stand by characters left in the unit, then by character, longest first, since those are the likeliest.
    left = end - where
    ranked = np.argsort(left.astype(np.uint16) if len(left) and left.max() < 1 << 16 else left, kind="stable")
    count = np.bincount(np.concatenate(froms), minlength=len(letters))
    first = np.zeros(len(letters), np.int64)
    first[ranked] = np.cumsum(count[ranked]) - count[ranked]
    source, length = np.zeros(count.sum(), np.int64), np.zeros(count.sum(), np.int64)
    piece, total, free = np.zeros(count.sum(), np.int32), np.zeros(count.sum()), first.copy()
    for at, size, ids, weight in zip(froms[::-1], lengths[::-1], pieces[::-1], weights[::-1]):
        place = free[at]
        source[place], length[place], piece[place], total[place] = at, size, ids, weight
        free[at] += 1
    # Log weight of all segmentations from each character to the end of its unit, last characters first.
    value = np.zeros(len(letters) + 1)
    goal = source + length
    goal[goal == end[source]] = len(letters)
    level = np.cumsum(np.bincount(left))
    for i, j in zip(level[:-1], level[1:]):
        if j > i:
            heads = first[ranked[i:j]]
            a, b = heads[0], heads[-1] + count[ranked[j - 1]]
            total[a:b] += value[goal[a:b]]
            value[ranked[i:j]] = np.logaddexp.reduceat(total[a:b], heads - a)
    share = np.exp(total - value[source])
    return Lattice(letters, start, first, count, length, piece, share, end)


def uniform(seed: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 that depend on nothing but the seed and parts."""
    x = seed.astype(np.uint64)
    for part in parts:
        x = (x ^ np.asarray(part).astype(np.uint64)) * MIX
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


@dataclass
class Steps:
    """Chosen edges in order: the text, word and character they leave from, and the edge."""

    text: np.ndarray
    word: np.ndarray
    at: np.ndarray
    edge: np.ndarray

    def take(self, which: np.ndarray) -> Steps:
        return Steps(self.text[which], self.word[which], self.at[which], self.edge[which])


def draw(lattice: Lattice, seed: np.ndarray, text: np.ndarray, word: np.ndarray, at: np.ndarray, round_: int) -> Steps:
    """Follow one random edge after the other from each start to the end of its unit."""
    out, origin, now = [], np.arange(len(at)), at
    while len(origin):
        u = uniform(seed[text[origin]], word[origin], now, np.full(len(now), round_))
        edge = lattice.first[now].copy()
        u -= lattice.share[edge]
        # Rounding may leave a little of u after the last edge, which then is taken.
        more = np.flatnonzero((u > 1e-12))
        while len(more):
            edge[more] += 1
            u[more] -= lattice.share[edge[more]]
            more = more[u[more] > 1e-12]
        out.append((origin, now, edge))
        now = now + lattice.length[edge]
        inside = now < lattice.end[now - 1]
        origin, now = origin[inside], now[inside]
    if not out:
        none = np.zeros(0, np.int64)
        return Steps(none, none, none, none)
    origin, at, edge = (np.concatenate(x) for x in zip(*out))
    order = np.argsort(origin, kind="stable")
    origin = origin[order]
    return Steps(text[origin], word[origin], at[order], edge[order])


def truncated(mass: np.ndarray, top: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel values with log mass as their location, drawn below 'top'."""
    with np.errstate(over="ignore", divide="ignore"):
        return mass - np.logaddexp(mass - top, np.log(-np.log(u)))


@dataclass
class Ranked:
    """One segmentation for some of the texts, with its log and perturbed log probability."""

    texts: np.ndarray
    path: Steps
    log: np.ndarray


def leave(lattice: Lattice, seed: np.ndarray, text: np.ndarray, word: np.ndarray, unit: np.ndarray, exits: list[tuple], turn: int) -> Steps:
    """Paths that follow an older one to a step, leave it by another edge, and go on at random.

    Each exit is (text, older path, its first step, number of steps shared, new edge).
    """
    parts, after, later = [], [], []
    begin = np.searchsorted(text, np.arange(len(seed) + 1))
    for t, old, first, shared, edge in exits:
        here = old.take(slice(first + shared, first + shared + 1))
        parts += [old.take(slice(first, first + shared)), Steps(here.text, here.word, here.at, np.array([edge]))]
        now, w = int(here.at[0]) + int(lattice.length[edge]), int(here.word[0])
        if now < lattice.end[here.at[0]]:
            after.append((t, w, now))
        later.append(np.arange(begin[t] + w + 1, begin[t + 1]))
    rest = np.concatenate(later)
    parts += [draw(lattice, seed, *np.array(after, np.int64).reshape(-1, 3).T, turn), draw(lattice, seed, text[rest], word[rest], lattice.unit[unit[rest]], turn)]
    joined = Steps(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("text", "word", "at", "edge")))
    return joined.take(np.argsort(joined.text, kind="stable"))


def sample(lattice: Lattice, seed: np.ndarray, text: np.ndarray, unit: np.ndarray, k: int) -> tuple[list[Ranked], np.ndarray]:
    """The k segmentations of each text with the largest perturbed log probability, best first.

    'text' (ascending) and 'unit' name the text and lattice unit of every word.
    Also returns the perturbed value of each text's next segmentation, minus
    infinity if there is none.

    A branch holds the segmentations that follow a known path up to one step and
    leave it there. Its best value is a Gumbel draw from the branch's total
    probability, bounded by the value of the path. The best branch is opened
    next, which gives one new path; its other edges stay as a branch.
    """
    n = len(seed)
    word = np.arange(len(text)) - np.searchsorted(text, text)
    path = draw(lattice, seed, text, word, lattice.unit[unit], 0)
    top = -np.log(-np.log(uniform(seed, np.full(n, 1 << 40))))
    texts, shared, out = np.arange(n), np.full(n, -1), []
    paths, value, owner = [], np.zeros(0), np.zeros(0, np.int64)
    source, at_step, prefix = owner, owner, value
    used: dict[int, list[int]] = {}
    for turn in range(k):
        size = np.bincount(path.text, minlength=n)
        begin = np.cumsum(size) - size
        running = np.concatenate([[0.0], np.cumsum(np.log(np.maximum(lattice.share[path.edge], 1e-300)))])
        before = running[:-1] - np.repeat(running[begin], size)
        out.append(Ranked(texts, path, (running[begin + size] - running[begin])[texts]))
        paths.append((path, begin))
        step = np.arange(len(path.text)) - np.repeat(begin, size)
        left = lattice.others[path.edge]
        new = np.flatnonzero((step > shared[path.text]) & (left > 0))
        mine = path.text[new]
        value = np.concatenate([value, truncated(before[new] + np.log(left[new]), top[mine], uniform(seed[mine], step[new], np.full(len(new), (turn + 1) << 41)))])
        owner, source = np.concatenate([owner, mine]), np.concatenate([source, np.full(len(new), turn)])
        at_step, prefix = np.concatenate([at_step, step[new]]), np.concatenate([prefix, before[new]])
        top = np.full(n, -np.inf)
        np.maximum.at(top, owner, value)
        if turn + 1 == k:
            break
        best = np.flatnonzero((value == top[owner]) & np.isfinite(value))
        texts, place = np.unique(owner[best], return_index=True)
        shared, exits = np.full(n, -1), []
        for branch, t in zip(best[place].tolist(), texts.tolist()):
            old, old_begin = paths[source[branch]]
            first, s = int(old_begin[t]), int(at_step[branch])
            at = int(old.at[first + s])
            gone = used.setdefault(branch, [int(old.edge[first + s])])
            edges = [e for e in range(int(lattice.first[at]), int(lattice.first[at] + lattice.count[at])) if e not in gone]
            share = lattice.share[edges]
            u1, u2 = uniform(np.repeat(seed[t], 2), np.array([branch, branch]), np.array([2 * turn + 1, 2 * turn + 2]) << 20)
            edge = edges[min(len(edges) - 1, int(np.searchsorted(np.cumsum(share), u1 * share.sum())))]
            gone.append(edge)
            exits.append((t, old, first, s, edge))
            shared[t] = s
            remaining = share[np.array(edges) != edge].sum()
            value[branch] = truncated(prefix[branch] + np.log(remaining), top[t], u2) if remaining > 0 else -np.inf
        if not exits:
            break
        path = leave(lattice, seed, text, word, unit, exits, turn + 1)
    return out, top


def piece_ids(lattice: Lattice, vocabulary: Vocabulary, path: Steps, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids along the paths, and their number for each of n texts; characters without a piece give their bytes."""
    ids = lattice.piece[path.edge]
    bare = np.flatnonzero(ids < 0)
    if not len(bare):
        return ids, np.bincount(path.text, minlength=n)
    kinds, kind = np.unique(lattice.letters[path.at[bare]], return_inverse=True)
    spelled = [vocabulary.byte[list((" " if c == SPACE else chr(SPACE) if c == LITERAL else chr(c)).encode())] for c in kinds.tolist()]
    repeat = np.ones(len(ids), np.int64)
    repeat[bare] = np.array([len(b) for b in spelled])[kind]
    out = np.repeat(ids, repeat)
    out[out < 0] = np.concatenate([spelled[j] for j in kind.tolist()])
    return out, np.bincount(path.text, weights=repeat, minlength=n).astype(np.int64)


def decode(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """UTF-8 texts of consecutive groups of 'counts' ids, without the space that encoding puts first."""
    size = vocabulary.size[ids]
    total = np.concatenate([[0], np.cumsum(size)])
    data = vocabulary.spelling[np.repeat(vocabulary.offset[ids] - total[:-1], size) + np.arange(total[-1])].tobytes()
    ends = total[np.cumsum(counts)]
    return [data[a + 1 : b] for a, b in zip(total[np.cumsum(counts) - counts].tolist(), ends.tolist())]


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = 2, sharpness: float = 1.0, key: str = "doc_id") -> DataFrame:
    """(key, n_pieces, pieces, log_probability, inclusion, exact) of every whole text.

    'pieces' holds up to 'samples' distinct lists of piece ids, drawn without
    replacement; 'log_probability' and 'inclusion', the chance to be among the
    samples given the next value, go with them. A text with fewer
    segmentations returns all it has. Null and empty texts have one, a lone
    space. 'n_pieces' counts the first list. 'exact' tells that every list
    decodes to the text. Randomness comes from the row's key alone, so repeated
    rows and repeated runs give the same result. Spaces always begin a unit of
    their own; characters beyond the vocabulary are written as bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file, sharpness))
    source = docs.select(F.col(key).alias(key), F.xxhash64(F.col(key)).alias("__seed"), "text")
    added = "n_pieces long, pieces array<array<int>>, log_probability array<double>, inclusion array<double>, exact boolean"
    schema = T.StructType([source.schema[key], *T.StructType.fromDDL(added)])

    def encode(batches):
        vocabulary = shared.value
        for batch in batches:
            for step in steps(batch, "text", STEP_BYTES):
                texts = filled(step.column("text"))
                n = len(texts)
                split = pc.split_pattern(texts, " ")
                coded = split.flatten().dictionary_encode()
                text = np.repeat(np.arange(n), np.diff(split.offsets.to_numpy()))
                lattice = build_lattice(coded.dictionary, vocabulary)
                ranked, following = sample(lattice, step.column("__seed").to_numpy().view(np.uint64), text, coded.indices.to_numpy().astype(np.int64), samples)
                found = [piece_ids(lattice, vocabulary, r.path, n) for r in ranked]
                exact = np.ones(n, bool)
                plain = texts.cast(pa.binary()).to_pylist()
                for r, (ids, counts) in zip(ranked, found):
                    for t, back in zip(r.texts.tolist(), decode(vocabulary, ids, counts[r.texts])):
                        exact[t] &= back == plain[t]
                # From rank by rank to text by text.
                owner = np.concatenate([r.texts for r in ranked])
                order = np.argsort(owner, kind="stable")
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate([c[r.texts] for r, (_, c) in zip(ranked, found)]))]), pa.int32()), pa.array(np.concatenate([i for i, _ in found])))
                ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]), pa.int32())
                log = np.concatenate([r.log for r in ranked])[order]
                with np.errstate(over="ignore"):
                    inclusion = -np.expm1(-np.exp(log - following[owner[order]]))
                yield pa.RecordBatch.from_arrays(
                    [step.column(key), pa.array(found[0][1], pa.int64())]
                    + [pa.ListArray.from_arrays(ends, x) for x in (lists.take(pa.array(order)), pa.array(log), pa.array(inclusion))]
                    + [pa.array(exact)],
                    names=schema.names,
                )

    return source.mapInArrow(encode, schema)
