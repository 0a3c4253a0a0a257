"""Toxicity scores that see through disguised spelling.

A noisy channel turns each suspicious word back into plain letters: digits and
signs may stand for letters, letters may be repeated, and words may be spelled
out letter by letter. A Viterbi search picks the reading, and the places where
words end in it, that a language model of the whole collection finds likeliest:
it knows the frequent words, and spells all others letter by letter. Words and
word beginnings that labelled texts tie to toxicity then give the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import filled, steps, sums, with_columns, words
from recordflow.sources.storage import materialize

# Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¥": "y",
}
# Signs that may merely separate the letters of a word.
SEPARATORS = set(".,-_*~'`^/\\:;=#&%")
# Signs around words that are written plainly.
PLAIN_ENDS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
# Signs at the ends of a word that can't be letters.
ENDINGS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in LOOKALIKES)
# Log probabilities of the channel: a letter written as a lookalike, repeated, or separated.
SWAPPED, REPEATED, SEPARATED = math.log(0.05), math.log(0.05), math.log(0.02)
# The same for a sign that is mere punctuation at the end of a word: usual there, or not.
PUNCTUATION = {"!": math.log(0.3), "(": math.log(0.3), "<": math.log(0.1), "|": math.log(0.1), "@": math.log(0.01), "+": math.log(0.01)}
STRAY = math.log(1e-6)
# A word that is not among the frequent ones, and a word end without a space.
UNKNOWN, JOINED = math.log(0.02), math.log(0.05)
# Frequent words that the language model knows by themselves.
VOCABULARY = 50_000
# The search settles all but the last LAG letters each time it has read so many signs.
PIECE, LAG = 256, 40
SUSPICIOUS = r"[\x21-\x40\x5b-\x60\x7b-\x7e€£¥]|" + "|".join(3 * chr(c) for c in range(97, 123))
# Letters a-z are 1 to 26, any other letter 27, all else 0.
LETTERS = 28
CODES = np.zeros(256, np.int64)
CODES[[*range(65, 91)]] = CODES[[*range(97, 123)]] = np.arange(1, 27)
CODES[128:] = LETTERS - 1


@dataclass
class Spelling:
    """Log probabilities of a letter after the two before it, and of frequent words."""

    letters: np.ndarray
    words: dict[str, float]

    def __post_init__(self):
        self.beginnings = {w[:n] for w in self.words for n in range(len(w) + 1)}


def letter_model(docs: DataFrame) -> Spelling:
    """How words are spelled, from every text of 'docs'.

    The counts that reach the driver are at most 28 cubed sums and those of the
    most frequent words.
    """

    def count(batches):
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for step in steps(batch, "text"):
                text = pc.binary_join_element_wise(filled(step.column(0)), " ", "")
                code = CODES[np.frombuffer(text.buffers()[2] or b"", np.uint8)]
                if len(code) > 2:
                    total += np.bincount((code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:], minlength=LETTERS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    counts = np.zeros(LETTERS**3)
    for row in docs.select("text").mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).collect():
        counts[row.letters] = row.n
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    pair = counts.sum(0) + 0.5
    pair = pair / pair.sum(-1, keepdims=True)
    letters = np.log((counts + 5 * pair) / (counts.sum(-1, keepdims=True) + 5))

    def count_words(batches):
        for batch in batches:
            for step in steps(batch, "text"):
                found = pc.value_counts(words(pc.utf8_lower(filled(step.column(0))))[0])
                core = pc.ascii_trim(found.field("values"), PLAIN_ENDS)
                plain = pc.match_substring_regex(core, r"^\p{L}{1,40}$")
                yield pa.RecordBatch.from_arrays([core.filter(plain), found.field("counts").filter(plain)], names=["word", "n"])

    often = docs.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    # The limit is written before it is collected: a collected one takes this many rows from every task.
    often = materialize(often.orderBy(F.desc("n"), "word").limit(VOCABULARY), "frequent-words").collect()
    total = sum(r.n for r in often)
    return Spelling(letters, {r.word: math.log(r.n / total) for r in often})


def restore(word: str, model: Spelling, spelled_out: bool = False) -> str:
    """The likeliest plain reading of a disguised word, in lower case.

    Every sign may be read as one of its lookalikes or, if it separates or
    repeats letters or is punctuation at an end of the word, as nothing. Words
    may end at separators, and anywhere in letters that are 'spelled_out' one by
    one; the reading has spaces there. The search keeps the best reading for
    each beginning of a frequent word, and for each pair of last letters of
    other words. Long input is settled piece by piece, with the last letters of
    each piece left open.
    """
    letters, known, beginnings = model.letters, model.words, model.beginnings
    inner = [i for i, sign in enumerate(word) if sign.isalnum()] or [len(word)]

    def ended(key, cost):
        """Cost of a reading whose last word ends here."""
        start, a, b, _ = key
        return cost + (known.get(start, -math.inf) if start is not None else letters[a, b, 0])

    # A state: the beginning of a frequent word or None, the last two letters' codes of another word, the last letter.
    fresh = [(("", 0, 0, ""), 0.0), ((None, 0, 0, ""), UNKNOWN)]
    best, settled = {key: (cost, "") for key, cost in fresh}, []
    for i, sign in enumerate(word):
        after: dict = {}

        def offer(key, cost, text):
            if key not in after or after[key][0] < cost:
                after[key] = (cost, text)

        alpha = sign.isalpha()
        readings = [(sign, 0.0)] if alpha else [(x, SWAPPED) for x in LOOKALIKES.get(sign, "")]
        nothing = None
        if not alpha:
            if sign in SEPARATORS or not readings:
                nothing = SEPARATED
            elif i < inner[0] or i > inner[-1]:
                nothing = PUNCTUATION.get(sign, STRAY)
        for key, (cost, text) in best.items():
            start, a, b, last = key
            if alpha and sign == last:
                offer(key, cost + REPEATED, text)
            # Equal stray signs at the end are all letters or all punctuation; '.' marks the latter.
            doubled = nothing == STRAY and i > inner[0] and word[i - 1] == sign and last in LOOKALIKES.get(sign, "")
            if nothing is not None and not doubled:
                offer((start, a, b, ".") if nothing == STRAY and i > inner[-1] else key, cost + nothing, text)
            for letter, price in readings if last != "." else []:
                if start is None:
                    c = ord(letter) - 96 if "a" <= letter <= "z" else LETTERS - 1
                    offer((None, b, c, letter), cost + price + letters[a, b, c], text + letter)
                elif start + letter in beginnings:
                    offer((start + letter, 0, 0, letter), cost + price, text + letter)
        if i + 1 < len(word) and (spelled_out or nothing == SEPARATED):
            cost, text = max((ended(k, c), t) for k, (c, t) in after.items())
            if text and text[-1] != " " and cost > -math.inf:
                for key, price in fresh:
                    offer(key, cost + price + (JOINED if spelled_out else 0.0), text + " ")
        best = after
        if i % PIECE == PIECE - 1:
            # Frequent words may not go on, so a reading without one must stay.
            sure = max(reading for key, reading in best.items() if key[0] is None)[1][:-LAG]
            best = {k: (c, t[len(sure) :]) for k, (c, t) in best.items() if t.startswith(sure)}
            settled.append(sure)
    return ("".join(settled) + max((ended(k, c), t) for k, (c, t) in best.items())[1]).strip()


def plain_words(texts: pa.Array, model: Spelling) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Restored words of all texts: the distinct words, each position's word, and words per text.

    A run of four or more single letters counts as spelled out: its words stand
    at the run's first position, and the others read as empty words.
    """
    found, counts = words(pc.utf8_lower(texts))
    coded = found.dictionary_encode()
    index, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    core = pc.ascii_trim(distinct, ENDINGS)
    out = core.to_pylist()
    odd = pc.and_(pc.match_substring_regex(core, SUSPICIOUS), pc.match_substring_regex(core, r"\p{L}")).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(odd):
        out[i] = restore(out[i], model)
    single = (pc.utf8_length(distinct).to_numpy() == 1)[index]
    text_of = np.repeat(np.arange(len(counts)), counts)
    edge = np.flatnonzero(np.concatenate([[True], (single[1:] != single[:-1]) | (text_of[1:] != text_of[:-1])])) if len(single) else np.zeros(0, int)
    ends = np.concatenate([edge[1:], [len(single)]]) if len(edge) else edge
    spelled_out = single[edge] & (ends - edge >= 4)
    for a, b in zip(edge[spelled_out], ends[spelled_out]):
        spelled = "".join(distinct.take(pa.array(index[a:b])).to_pylist())
        if len(set(spelled)) > 2:
            out += ["", restore(spelled, model, True)]
            index[a:b] = len(out) - 2
            index[a] = len(out) - 1
    # A reading of several words takes as many positions.
    parts = [reading.split(" ") for reading in out]
    size = np.array([len(p) for p in parts], np.int64)
    each = size[index]
    index = np.repeat((np.cumsum(size) - size)[index] - np.cumsum(each) + each, each) + np.arange(each.sum())
    return pa.array([w for p in parts for w in p], pa.string()), index, sums(each, counts)


def features(word: str) -> list[str]:
    """The word itself and its beginnings of three to seven letters."""
    return [word, *(word[:n] + "~" for n in range(3, min(7, len(word) - 1) + 1))] if len(word) > 2 else []


@dataclass
class ToxicityModel:
    letters: Spelling
    weights: dict[str, float]
    scale: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: 1, log of toxic words, their weight per root of all words, log of all words."""
        distinct, index, counts = plain_words(texts, self.letters)
        weigh = self.weights.get
        weight = np.array([max((weigh(f, 0.0) for f in features(w)), default=0.0) for w in distinct.to_pylist()] or [0.0])
        each = weight[index]
        return np.stack([np.ones(len(counts)), np.log1p(sums((each > 0).astype(float), counts)), sums(each, counts) / np.sqrt(counts + 10), np.log1p(counts) / 5], 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.scale, -30, 30)))


def fit(docs: DataFrame, labelled: DataFrame, max_texts: int = 20_000, least: float = 24.0) -> ToxicityModel:
    """Learn toxicity from 'labelled' (text, toxic 0 or 1); the letter model comes from all of 'docs'.

    The classifier learns from at most about 'max_texts' labelled texts, chosen
    evenly by a hash of the text. Of texts that share their least hashed long
    word, as copies and near copies do, one is kept per label, so a large group
    of copies has no more say than one text. A word or beginning counts as
    toxic if its likelihood ratio statistic is 'least' or more. Rows without a
    label are left out; without any toxic text every score is low.
    """
    letters = letter_model(docs)
    rows = labelled.where("toxic IN (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_texts / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    first = F.array_min(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.when(F.length(w) > 5, F.xxhash64(w))))
    chosen = chosen.groupBy(F.coalesce(first, F.xxhash64("text")).alias("kind"), "toxic").agg(F.min("text").alias("text")).select("toxic", "text")

    def count(batches):
        for batch in batches:
            for step in steps(batch, "text"):
                distinct, index, counts = plain_words(filled(step.column("text")), letters)
                toxic = step.column("toxic").to_numpy()
                names = distinct.to_pylist()
                found: dict[str, list[int]] = {"": [int((toxic == 0).sum()), int((toxic == 1).sum())]}
                for text, own in enumerate(np.split(index, np.cumsum(counts)[:-1])):
                    for f in {f for i in np.unique(own) for f in features(names[i])}:
                        found.setdefault(f, [0, 0])[toxic[text]] += 1
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([x[0] for x in found.values()]), pa.array([x[1] for x in found.values()])], names=["feature", "clean", "toxic"])

    counted = chosen.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = counted.where("feature = ''").first()
    weights: dict[str, float] = {}
    if total and total.toxic and total.clean:
        part = total.toxic / (total.toxic + total.clean)
        n = F.col("toxic") + F.col("clean")
        ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * part)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - part)))).otherwise(0))
        marked = counted.where((F.col("feature") != "") & (F.col("toxic") > n * part)).where(ratio >= least)
        for row in marked.collect():
            weights[row.feature] = math.log((row.toxic + 0.5) / (total.toxic + 1) * (total.clean + 1) / (row.clean + 0.5))
    model = ToxicityModel(letters, weights, np.array([-4.0, 0.0, 0.0, 0.0]))
    if not weights:
        return model

    def measure(texts):
        x = model.evidence(texts)
        return [pa.array(x[:, i]) for i in range(x.shape[1])]

    seen = np.array([list(r) for r in with_columns(chosen, measure, "a double, b double, c double, d double", ["toxic"]).collect()], float)
    model.scale = logistic(seen[:, 1:], seen[:, 0])
    return model


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity", keep: list[str] | None = None) -> DataFrame:
    """Append the toxicity of each whole text, from 0 to 1.

    Null and empty texts get the score of a text without toxic words. Repeated
    rows keep their place. An input column of the same name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_columns(docs, lambda texts: [pa.array(shared.value.score(texts))], f"`{column}` double", keep)
