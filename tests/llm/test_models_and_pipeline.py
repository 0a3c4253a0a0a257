"""Learned text operators by held-out accuracy, segmentation by its probabilities, and the whole pipeline."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from recordflow.llm import queries, segmentation, toxicity


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.Vocabulary(queries.vocabulary_file())


def accuracy(found, labels, name, label):
    rows = found.where("held_out").join(labels.select("doc_id", name), "doc_id").select(name, "predicted").collect()
    right = [r.predicted == r[name] for r in rows if r[name] == label]
    return sum(right) / len(right)


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found, labels = queries.document_quality(spark, folder).cache(), queries.table(spark, folder, "labels")
    assert accuracy(found, labels, "quality", 1) > 0.97 and accuracy(found, labels, "quality", 0) > 0.9


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found, labels = queries.document_toxicity(spark, folder).cache(), queries.table(spark, folder, "labels")
    assert accuracy(found, labels, "toxic", 0) > 0.98 and accuracy(found, labels, "toxic", 1) > 0.85


def test_disguised_words_are_restored(spark, data_root):
    letters = toxicity.letter_model(queries.table(spark, os.path.join(data_root, "sf0.01"), "documents"))
    assert [toxicity.restore(w, letters) for w in ("1d10t", "i.d.i.o.t", "stuuupid", "cl0wn", "plain")] == ["idiot", "idiot", "stupid", "clown", "plain"]


def read_plainly(spark, data_root, text):
    letters = toxicity.letter_model(queries.table(spark, os.path.join(data_root, "sf0.01"), "documents"))
    distinct, index, _ = toxicity.plain_words(pa.array([text]), letters)
    return [w for w in distinct.take(pa.array(index)).to_pylist() if w]


def test_long_and_joined_spellings_are_read_word_by_word(spark, data_root):
    # Made-up disguises.
    text = f"{' '.join('youidiot')} stop {' '.join('stupidclown' * 60)} stop {'i' * 60}diot i{'-' * 50}diot {'.'.join('stupidclown' * 30)}"
    found = Counter(read_plainly(spark, data_root, text))
    assert found["idiot"] == 3 and found["stupid"] == found["clown"] == 90


def test_signs_at_word_ends_are_letters_or_punctuation(spark, data_root):
    # Made-up disguises.
    assert read_plainly(spark, data_root, "a$$ (lown <lown, $tupid. (clown) idiot! stupid!!") == ["ass", "clown", "clown", "stupid", "clown", "idiot", "stupid"]


def test_samples_follow_their_probabilities(vocabulary):
    lattice = segmentation.build_lattice(pa.array(["abc"]), vocabulary)
    n = 30_000
    ranked, _ = segmentation.sample(lattice, np.arange(n, dtype=np.uint64), np.arange(n), np.zeros(n, np.int64), 2)
    first, second = ([tuple(r.path.edge[r.path.text == t].tolist()) for t in range(2000)] for r in ranked)
    assert all(a != b for a, b in zip(first, second))
    share = {p: float(np.exp(ranked[0].log[t])) for t, p in enumerate(first)}
    for path, seen in Counter(first).items():
        assert abs(seen / 2000 - share[path]) < 0.05


def test_segmentations_decode_to_the_text(spark, vocabulary):
    import sentencepiece

    odd = ["", None, " ", "  two  spaces ", "line\n\ttab", "漢字 ▁ mark ▁", "é ﬁ 😀", "x" * 5000, "many words " * 3000, "a", "a"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    rows = segmentation.sample_segmentations(docs, queries.vocabulary_file(), samples=3).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=queries.vocabulary_file())
    assert len(rows) == len(odd)
    for r in rows:
        assert r.exact and len({tuple(p) for p in r.pieces}) == len(r.pieces) >= 1
        if "▁" not in (odd[r.doc_id] or ""):
            assert all(model.decode(list(p)) == (odd[r.doc_id] or "") for p in r.pieces)


def test_pipeline_on_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = queries.table(spark, folder, "documents")
    for _, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs, folder).columns == docs.columns
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.count() < docs.count() and out.where("NOT exact").count() == 0


def test_unlikely_segmentations_are_sampled_too(spark):
    """One letter has two segmentations, the second of them far less likely."""
    df = spark.createDataFrame([(i, "a") for i in range(5)], "doc_id long, text string")
    for row in segmentation.sample_segmentations(df, queries.vocabulary_file(), samples=3).collect():
        assert len(set(map(tuple, row.pieces))) == len(row.pieces) == 2 and row.exact
