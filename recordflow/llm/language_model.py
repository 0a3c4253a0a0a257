"""Class-based bigram language model over all words of a collection.

A text's probability is the product, over its words, of the next word's class
given the word before, and of the word's share of its class. Exchange clustering
finds the classes: round by round every word moves to the class whose words
follow most alike, until few still move. The word before counts by a group of its
own, which is found in the same way from what follows it.

Every word that occurs a few times chooses a class, so the model grows with the
collection: words, their neighbours and classes are Spark tables. Memory holds
only class tables and the words with a fixed share of all tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import filled, steps, sums, words
from recordflow.sources.storage import materialize

END = "\n"  # the token that ends a text; words hold no white space
SMALL = 0.1
# Bytes of text that share one list of distinct words.
STEP_BYTES = 16 << 20
# Kinds of following word that tell groups apart: the most frequent units, and all others.
FOLLOWERS = 256


@dataclass
class Units:
    """Frequent words, and endings for all others, numbered from the most frequent word on.

    A unit holds at least the 'share' of all tokens it was chosen by, so there
    are at most 2 / share of them. Words with a rare ending form the last unit.
    """

    names: dict[str, int]

    def of(self, found: list[str]) -> np.ndarray:
        get, rest = self.names.get, len(self.names)
        return np.fromiter((u if (u := get(w)) is not None else get("\t" + w[-3:], rest) for w in found), np.int64, len(found))


def neighbours(docs: DataFrame, units: Units, groups: np.ndarray | None = None) -> DataFrame:
    """(item, near, n, c): how often each kind of neighbour stands beside an item, and the item's count.

    Without 'groups', items are units and their neighbours the units that follow.
    With the group of each unit, items are words and their neighbours the groups
    before them. The end of a text also precedes its first word.
    """
    shared = docs.sparkSession.sparkContext.broadcast((units, groups))

    def count(batches):
        units, groups = shared.value
        names = pa.array([*units.names, "\t"])
        for batch in batches:
            for step in steps(batch, "text", STEP_BYTES):
                found, counts = words(pc.ascii_lower(filled(step.column("text"))))
                coded = pa.concat_arrays([found, pa.array([END])]).dictionary_encode()
                place, unit = coded.indices.to_numpy(), units.of(coded.dictionary.to_pylist())
                line = np.concatenate([place[-1:], np.insert(place[:-1], np.cumsum(counts), place[-1])]).astype(np.int64)
                if groups is None:
                    items, item, near = names, unit[line[:-1]], np.minimum(unit, FOLLOWERS - 1)[line[1:]]
                else:
                    items, item, near = coded.dictionary, line[1:], groups[unit][line[:-1]]
                yield listed_pairs(items, *np.unique(item * FOLLOWERS + near, return_counts=True))

    def merge(batches):
        """One count per kind of neighbour from the joined lists of all steps."""
        for batch in batches:
            near, n = batch.column("near"), batch.column("n")
            row = np.repeat(np.arange(len(near)), pc.list_value_length(near).to_numpy())
            pairs, place = np.unique(row * FOLLOWERS + near.flatten().to_numpy(), return_inverse=True)
            yield listed_pairs(batch.column("item"), pairs, np.bincount(place, n.flatten().to_numpy()).astype(np.int64))

    columns = "item string, near array<int>, n array<long>, c long"
    # Few words repeat within a task, so lists are dealt as they are and joined once.
    found = docs.select("text").mapInArrow(count, columns).repartition("item")
    joined = found.groupBy("item").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("near", "n")])
    return joined.mapInArrow(merge, columns)


def listed_pairs(items: pa.Array, pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """A row per item with its neighbours and their counts, from sorted numbers item * FOLLOWERS + near."""
    item, near = np.divmod(pairs, FOLLOWERS)
    starts = np.flatnonzero(np.diff(item, prepend=-1))
    ends = pa.array(np.append(starts, len(item)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (near.astype(np.int32), n)]
    total = np.add.reduceat(n, starts) if len(n) else n
    return pa.RecordBatch.from_arrays([items.take(pa.array(item[starts])), *lists, pa.array(total)], names=["item", "near", "n", "c"])


def gathered(pairs: DataFrame) -> DataFrame:
    """One row per item with its kinds of neighbour, at most as many as there are groups or followers."""
    pairs = pairs.groupBy("item", "near").agg(F.sum("n").alias("n"))
    return pairs.groupBy("item").agg(F.collect_list(F.struct("near", "n")).alias("p"), F.sum("n").alias("c")).select("item", "p.near", "p.n", "c")


def counted(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Neighbour counts of each item of a batch, one column per kind."""
    near, n = batch.column("near"), batch.column("n")
    row = np.repeat(np.arange(len(near)), pc.list_value_length(near).to_numpy())
    return np.bincount(row * width + near.flatten().to_numpy(), n.flatten().to_numpy(), len(near) * width).reshape(-1, width)


def best(counts: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """The class under which an item's neighbours are likeliest; equals go to the first."""
    return np.round(counts @ likely, 6).argmax(1)


def exchange(items: DataFrame, seeds: list[str], classes: int, width: int, rounds: int, few: float = 0.005) -> tuple[np.ndarray, np.ndarray]:
    """Cluster items by their neighbours; returns log shares (kind, class) and counts (class, kind).

    Classes start as the seeds, one each. A round moves every item to its best
    class and counts the classes anew, so the likelihood never falls. It ends when
    items with less than the share 'few' of all tokens move, after 'rounds' at the
    latest. Only class counts reach the driver.
    """
    spark = items.sparkSession
    held = np.zeros((classes, width))
    for r in items.where(F.col("item").isin(seeds)).collect():
        held[seeds.index(r.item), r.near] = r.n
    likely = None
    for _ in range(rounds):
        usual = (held.sum(0) + 1) / (held.sum() + width)
        before, likely = likely, np.log((held + usual) / (held.sum(1, keepdims=True) + 1)).T
        shared = spark.sparkContext.broadcast((before, likely))

        def tally(batches):
            before, likely = shared.value
            out, moved = np.zeros((classes, width), np.int64), 0
            for batch in batches:
                counts = counted(batch, width)
                own = best(counts, likely)
                np.add.at(out, own, counts.astype(np.int64))
                moved += int(counts[own != best(counts, before)].sum() if before is not None else counts.sum())
            a, b = np.nonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(a, -1)), pa.array(np.append(b, 0)), pa.array(np.append(out[a, b], moved))], names=["class", "near", "n"])

        held, moved = np.zeros((classes, width)), 0
        for r in items.select("near", "n").mapInArrow(tally, "class long, near long, n long").groupBy("class", "near").agg(F.sum("n").alias("n")).collect():
            if r["class"] < 0:
                moved = r.n
            else:
                held[r["class"], r.near] = r.n
        if moved <= few * held.sum():
            break
    return likely, held


def chosen(items: DataFrame, likely: np.ndarray) -> DataFrame:
    """The best class of each item, as (item, class)."""
    shared = items.sparkSession.sparkContext.broadcast(likely)

    def choose(batches):
        for batch in batches:
            own = best(counted(batch, len(shared.value)), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(own.astype(np.int32))], names=["item", "class"])

    return items.select("item", "near", "n").mapInArrow(choose, "item string, class int")


def score_texts(docs: DataFrame, learns, classes: int = 64, share: float = 2e-5, least: int = 3, rounds: int = 30, key: str = "doc_id") -> DataFrame:
    """Log10 probabilities of every whole text under a model learned from the rows where 'learns' holds.

    Texts are lower-cased (A-Z) and split at white space; one end follows the
    words and counts as a token. Returns key, n_tokens, n_known (tokens that the
    learning texts hold), train_tokens, base_score (a unigram model with 0.1
    added to every count and one unseen word) and score (this model). Null texts
    count as empty. Without any learning text both models know only the unseen word.
    Words that the learning texts hold 'least' times choose their own class; rarer
    ones go with all rare words of the same ending. Repeated rows and null keys
    each get a row of their own.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(learns, F.lit(False)).alias("learns"), "text")
    id_type = source.schema["key"].dataType.simpleString()

    def encode(batches):
        """Texts as places in their step's list of words, then that list with its counts."""
        schema = ["step", "key", "words", "place", "word", "n"]
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            for step in steps(batch, "text", STEP_BYTES):
                name += 1
                found, counts = words(pc.ascii_lower(filled(step.column("text"))))
                coded = pa.concat_arrays([found, pa.array([END])]).dictionary_encode()
                place, rows = coded.indices.to_numpy()[:-1], len(coded.dictionary)
                learns = step.column("learns").to_numpy(zero_copy_only=False)
                n = np.bincount(place[np.repeat(learns, counts)], minlength=rows)
                n[coded.indices[-1].as_py()] = learns.sum()
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(place, pa.int32()))
                none = lambda size, kind: pa.nulls(size, kind)
                size = len(counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(size, name)), step.column("key"), lists, none(size, pa.int32()), none(size, pa.string()), none(size, pa.int64())], names=schema)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(rows, name)), none(rows, step.column("key").type), none(rows, lists.type), pa.array(np.arange(rows), pa.int32()), coded.dictionary, pa.array(n)], names=schema
                )

    coded = materialize(source.mapInArrow(encode, f"step long, key {id_type}, words array<int>, place int, word string, n long"), "words")
    listed = coded.where("word IS NOT NULL").select("step", "place", "word", "n")
    counts = materialize(listed.where("n > 0").groupBy("word").agg(F.sum("n").alias("c")), "counts")
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    tokens, distinct = size.tokens, size.words

    enough = max(1.0, share * tokens)
    frequent = sorted((-r.c, r.word) for r in counts.where((F.col("c") >= enough) & (F.col("word") != END)).collect())
    endings = counts.where(F.col("c") < enough).groupBy(F.expr("right(word, 3)").alias("ending")).agg(F.sum("c").alias("c")).where(F.col("c") >= enough)
    names = [END, *(w for _, w in frequent), *sorted("\t" + r.ending for r in endings.collect())]
    units = Units({w: i for i, w in enumerate(names)})

    learned = source.where("learns")
    followed = materialize(neighbours(learned, units), "followed")
    likely, _ = exchange(followed, names[:classes], classes, FOLLOWERS, rounds)
    groups = np.zeros(len(names) + 1, np.int64)
    for r in chosen(followed, likely).toLocalIterator():
        groups[units.names.get(r.item, len(names))] = r["class"]

    preceded = materialize(neighbours(learned, units, groups), "preceded")
    rare = F.col("c") < least
    shared_units = docs.sparkSession.sparkContext.broadcast(units)

    def by_ending(batches):
        """Rare words under the name of their ending."""
        names = shared_units.value.names
        for batch in batches:
            ending = ["\t" + w[-3:] for w in batch.column("item").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([e if e in names else "\t" for e in ending], pa.string()), *batch.columns[1:]], names=["item", "near", "n"])

    scarce = preceded.where(rare).select("item", F.explode(F.arrays_zip("near", "n")).alias("p")).select("item", "p.near", "p.n")
    scarce = materialize(gathered(scarce.mapInArrow(by_ending, "item string, near int, n long")), "endings")
    likely, bigrams = exchange(preceded.where(~rare).unionByName(scarce), names[:classes], classes, classes, rounds)
    endings = np.full(len(names) + 1, bigrams.sum(1).argmax())
    for r in chosen(scarce, likely).toLocalIterator():
        endings[units.names.get(r.item, len(names))] = r["class"]
    shared = docs.sparkSession.sparkContext.broadcast((units, groups, endings, likely))

    def settle(batches):
        """The class of every learned word."""
        units, _, endings, likely = shared.value
        for batch in batches:
            own, few = best(counted(batch, classes), likely), np.flatnonzero(batch.column("c").to_numpy() < least)
            own[few] = endings[units.of(batch.column("item").take(pa.array(few)).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("c"), pa.array(own.astype(np.int32))], names=["word", "c", "class"])

    known = materialize(preceded.mapInArrow(settle, "word string, c long, class int"), "classes")
    held = np.zeros((classes, 2))
    for r in known.groupBy("class").agg(F.sum("c").alias("tokens"), F.count("*").alias("words")).collect():
        held[r["class"]] = r.tokens, r.words
    # Transitions lean on the classes' own shares where a group was seen little.
    bigrams = bigrams.T
    own_share = (bigrams.sum(0) + 1) / (bigrams.sum() + classes)
    moves = np.log10((bigrams + 10 * own_share) / (bigrams.sum(1, keepdims=True) + 10))
    tables = docs.sparkSession.sparkContext.broadcast((held, moves))

    def classify(batches):
        """The class of each word, unseen ones by their ending, and its group as the word before another."""
        units, groups, endings, _ = shared.value
        for batch in batches:
            unit, own = units.of(batch.column("word").to_pylist()), pc.fill_null(batch.column("class"), -1).to_numpy()
            own = np.where(own < 0, endings[unit], own)
            columns = [*batch.select(["step", "place", "c"]).columns, pa.array((groups[unit] * classes + own).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["step", "place", "c", "class"])

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        held, moves = tables.value
        order = np.argsort(known["place"].to_numpy())
        c = known["c"].to_numpy()[order].astype(float)
        group, own = np.divmod(known["class"].to_numpy()[order], classes)
        base = np.log10((c + SMALL) / (tokens + SMALL * (distinct + 1)))
        emit = np.log10((c + SMALL) / (held[own, 0] + SMALL * (held[own, 1] + 1)))
        end = len(own) - 1  # every step lists the end last
        lists = texts["words"].combine_chunks()
        lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
        n = np.diff(lists.offsets.to_numpy())
        line = np.insert(lists.flatten().to_numpy().astype(np.int64), np.cumsum(n), end)
        before = np.concatenate([[end], line[:-1]]).astype(np.int64)
        n = n.astype(np.int64) + 1
        total = sums(moves[group[before], own[line]] + emit[line], n)
        return pa.table({
            key: texts["key"], "n_tokens": n, "n_known": sums((c[line] > 0).astype(np.int64), n), "train_tokens": np.full(len(n), tokens, np.int64),
            "base_score": sums(base[line], n), "score": total,
        })

    looked_up = listed.join(known, "word", "left").select("step", "place", "word", F.coalesce("c", F.lit(0)).alias("c"), "class")
    looked_up = looked_up.mapInArrow(classify, "step long, place int, c long, class int")
    texts = coded.where("words IS NOT NULL").select(F.col("step").alias("chunk"), "key", "words")
    columns = f"`{key}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("chunk").cogroup(looked_up.groupBy("step")).applyInArrow(score, columns)
