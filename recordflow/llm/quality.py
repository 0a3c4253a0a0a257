"""Quality scores from random-indexing word vectors and a small neural network.

Every kind of word has a fixed sparse random index vector. A kind's context
vector is the sum of the index vectors next to it, over the whole collection. A
text is the mean of its words' context vectors with some measures of repetition;
a two-layer network turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import filled, steps, sums, with_columns, words

KINDS, SIZE = 4096, 32
SHAPES = [(r"[A-Z]+", "A"), (r"[a-z]+|[^\x00-\x7f]+", "a"), (r"[0-9]+", "0"), (r"a[a]+", "a")]


def index_vectors() -> np.ndarray:
    """A few random positions of each kind's vector are 1 or -1, the rest 0."""
    random = np.random.default_rng(7)
    out = np.zeros((SIZE, KINDS))
    for _ in range(4):
        out[random.integers(0, SIZE, KINDS), np.arange(KINDS)] = random.choice([-1.0, 1.0], KINDS)
    return out


INDEX = index_vectors()


def kinds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its kind and identity, and the number of words of each text.

    A word's kind is its shape, with runs of letters and of digits as one, and
    its last letters, or all of a short word, hashed to a fixed number of kinds.
    """
    found, counts = words(texts)
    coded = found.dictionary_encode()
    shape = coded.dictionary
    for pattern, sign in SHAPES:
        shape = pc.replace_substring_regex(shape, pattern, sign)
    tail = pc.utf8_slice_codeunits(pc.utf8_lower(coded.dictionary), -2)
    names = pc.binary_join_element_wise(shape, tail, " ").to_pylist()
    kind = np.fromiter((xxhash.xxh3_64_intdigest(n) % KINDS for n in names), np.int64, len(names))
    index = coded.indices.to_numpy().astype(np.int64)
    return (kind[index] if len(names) else index), index, counts


def context_vectors(docs: DataFrame) -> np.ndarray:
    """The context vector of every kind of word, from all words of all texts; at most KINDS rows reach the driver."""

    def add(batches):
        total = np.zeros((SIZE, KINDS))
        for batch in batches:
            for step in steps(batch, "text"):
                kind, _, counts = kinds(filled(step.column("text")))
                inside = np.ones(max(0, len(kind) - 1), bool)
                ends = np.cumsum(counts)[:-1]
                inside[ends[(ends > 0) & (ends < len(kind))] - 1] = False
                a, b = kind[:-1][inside], kind[1:][inside]
                for i in range(SIZE):
                    total[i] += np.bincount(a, INDEX[i, b], KINDS) + np.bincount(b, INDEX[i, a], KINDS)
        seen = np.flatnonzero(np.abs(total).sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(row[seen]) for row in total)], names=["kind", *columns])

    columns = [f"c{i}" for i in range(SIZE)]
    sums_ = docs.select("text").mapInArrow(add, "kind long, " + ", ".join(f"{c} double" for c in columns)).groupBy("kind").agg(*(F.sum(c).alias(c) for c in columns))
    out = np.zeros((SIZE, KINDS))
    for row in sums_.collect():
        out[:, row.kind] = row[1:]
    return out / np.maximum(np.linalg.norm(out, axis=0), 1e-9)


@dataclass
class QualityModel:
    context: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean context vector, mean index vector, and how much a text repeats its own words."""
        kind, word, counts = kinds(texts)
        n = np.maximum(counts, 1)
        text_of = np.repeat(np.arange(len(counts)), counts)
        mean = [sums(self.context[i, kind], counts) / n for i in range(SIZE)]
        own = [sums(INDEX[i, kind], counts) / n for i in range(SIZE)]
        pair = text_of * (int(word.max(initial=0)) + 1) + word
        distinct = np.bincount(text_of[np.unique(pair, return_index=True)[1]], minlength=len(counts)) if len(pair) else np.zeros(len(counts))
        same = np.concatenate([(pair[1:] == pair[:-1]).astype(float), np.zeros(min(1, len(pair)))])
        return np.stack([*mean, *own, np.log1p(counts), np.log1p(distinct), np.log(n / np.maximum(distinct, 1)), sums(same, counts) / n], 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(forward(self.layers, (self.pool(texts) - self.center) / self.spread)[1] / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3][0]


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, rounds: int = 60, decay: float = 1e-3) -> list[np.ndarray]:
    """Weights of the two layers, by Adam on the logistic loss."""
    random = np.random.default_rng(3)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, t = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(rounds):
        order = random.permutation(len(x))
        for batch in np.array_split(order, max(1, len(x) // 128)):
            a, b = x[batch], y[batch]
            h, out = forward(layers, a)
            error = (sigmoid(out) - b) / len(batch)
            back = np.outer(error, layers[2]) * (1 - h * h)
            slopes = [a.T @ back + decay * layers[0], back.sum(0), h.T @ error + decay * layers[2], np.array([error.sum()])]
            t += 1
            for p, g, m, v in zip(layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return layers


def fit(docs: DataFrame, labelled: DataFrame, max_texts: int = 20_000) -> QualityModel:
    """Learn quality from 'labelled' (text, quality 0 or 1); word vectors come from all of 'docs'.

    The network learns from at most about 'max_texts' labelled texts, chosen
    evenly by a hash of the text; a fifth of them sets the temperature. Rows
    without a label are left out; without any, every score is one half.
    """
    context = context_vectors(docs)
    rows = labelled.where("quality IN (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("double").alias("quality"))
    share = min(1.0, max_texts / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["text"])
    width = 2 * SIZE + 4
    blank = QualityModel(context, np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    pooled = with_columns(chosen, lambda texts: [pa.array(list(blank.pool(texts)), pa.list_(pa.float64()))], "pooled array<double>", ["quality"])
    data = [(r.quality, r.pooled) for r in pooled.collect()]
    if not data:
        return blank
    y, x = np.array([d[0] for d in data]), np.array([d[1] for d in data])
    # The order of collected rows is open; the sum of features settles it.
    order = np.lexsort((y, x.sum(1)))
    x, y = x[order], y[order]
    center, spread = x.mean(0), x.std(0) + 1e-3
    x = (x - center) / spread
    aside = np.arange(len(x)) % 5 == 0
    layers = train(x[~aside], y[~aside]) if (~aside).any() else blank.layers
    out = forward(layers, x[aside])[1]
    scales = np.exp(np.linspace(-1, 2, 61))
    loss = [np.mean(np.logaddexp(0, out / s) - y[aside] * out / s) for s in scales]
    return QualityModel(context, center, spread, layers, float(scales[int(np.argmin(loss))]))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality", keep: list[str] | None = None) -> DataFrame:
    """Append the probability, from 0 to 1, that each whole text is of good quality.

    Null texts count as empty; an empty text is scored like any other. Repeated
    rows keep their place. An input column of the same name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_columns(docs, lambda texts: [pa.array(shared.value.score(texts))], f"`{column}` double", keep)
