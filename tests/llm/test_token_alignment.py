"""Token links against a plain count over small texts that the tests make up."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from recordflow.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The river runs past the old mill.", "the river runs past the old mill", " two  spaces ", "<|endoftext|> <s> </s> hi", "日本語🎉🎉 é\0x", "=" * 3000, "aé" * 900, "", None, "\n\t",
    "spelled otherwise: ▁", "ﬁ ½", "The river runs past the old mill.", "word " * 2_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, null and empty texts, special tokens as text, long runs, a repeated key, and a column with a dot in its name."""
    rows = [(None if i == 3 else i // 2, t, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, `n.a` int").repartition(3)


def ends(pieces):
    return np.cumsum([len(p) for p in pieces]).tolist()


def test_links_equal_a_plain_count(docs):
    tokenizers = [alignment.ByteTokens(FILES[0]), alignment.PieceTokens(FILES[1])]
    texts, counts = [], Counter()
    for key, text, _ in docs.collect():
        lists = [t.encode([text])[0].tolist() for t in tokenizers] if text else [[], []]
        spelled = [[t.bytes[i].as_py() for i in ids] for t, ids in zip(tokenizers, lists)]
        groups = []
        if text and all(b"".join(s) == (" " + text).encode() for s in spelled):
            cuts = [ends(s) for s in spelled]
            start = 0
            for cut in sorted(set(cuts[0]) & set(cuts[1])):
                groups.append([[i for i, e in zip(ids, es) if start < e <= cut] for ids, es in zip(lists, cuts)])
                start = cut
        links = [(a, b) for x, y in groups for a in x for b in y]
        counts.update(set(links))
        texts.append((key, groups, links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    want = Counter()
    for key, groups, links in texts:
        line = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        n = [sum(len(g[i]) for g in groups) for i in (0, 1)]
        best = sum(counts[link] == most[link[0]] for link in links)
        want[key, *n, len(groups), len(links), best, sum(counts[link] for link in links), hashlib.sha256(line.encode()).hexdigest() if line else ""] += 1
    assert Counter(map(tuple, alignment.align_tokens(docs, *FILES).collect())) == want


def test_very_long_white_space_is_spelled():
    for tokenizer in (alignment.ByteTokens(FILES[0]), alignment.PieceTokens(FILES[1])):
        text = "a" + " " * 1_000_000
        assert b"".join(tokenizer.bytes[i].as_py() for i in tokenizer.encode([text])[0].tolist()) == (" " + text).encode()


def test_overlaps_cover_both_lists(docs):
    for row in alignment.token_overlaps(docs, *FILES).collect():
        assert {x.a for x in row.links} == set(range(len(row.a_ids))) and {x.b for x in row.links} == set(range(len(row.b_ids)))


def test_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 5)
    rng = np.random.default_rng(4)
    for height, inner, width in [(7, 5, 9), (1, 1, 1), (6, 0, 3), (0, 4, 3)]:
        dense = [rng.integers(0, 3, (height, inner)), rng.integers(0, 3, (inner, width))]
        sparse = [alignment.added(*np.nonzero(m), m[np.nonzero(m)], *m.shape) for m in dense]
        got = alignment.product(*sparse, width)
        back = np.zeros((height, width), np.int64)
        back[got.rows, got.idx] = got.val
        assert (back == dense[0] @ dense[1]).all()


def test_empty_table(docs):
    assert alignment.align_tokens(docs.limit(0), *FILES).collect() == []
