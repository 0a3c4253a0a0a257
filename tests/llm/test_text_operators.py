"""Text operators against brute force, on small rows that the tests make up."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from recordflow.llm import chat, contamination, language_model, licences, near_duplicates, passages, quality, toxicity, vector_search

LOWER = {i: i + 32 for i in range(65, 91)}
NAMES = "river stone apple cloud garden window silver music paper bridge candle forest harbor island jacket kettle ladder meadow needle orange".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(NAMES) + r.choice(["", "s", "ing", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts(spark):
    """Copies, near copies, empty and null texts, one very long text, a repeated row, and columns with odd names."""
    base = prose(1, 300)
    rows = [(i, prose(i, 40 + i)) for i in range(2, 30)]
    rows += [(40, base), (41, base), (42, base + " end"), (43, ""), (44, None), (45, " \n\t "), (46, "one two"), (47, prose(9, 30_000)), (48, "É" * 50), (48, "É" * 50)]
    return spark.createDataFrame([(i, t, "x", float(i)) for i, t in rows], "doc_id long, text string, score string, `n words` double").repartition(3).cache()


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_byte_positions_cover_every_match():
    assert len(near_duplicates.position_sets(4)) == 20
    for matching in range(1, 8):
        sets = near_duplicates.position_sets(matching)
        assert all(any(set(s) <= set(same) for s in sets) for same in combinations(range(8), matching))


def test_near_duplicates_equal_brute_force(texts):
    rows = near_duplicates.near_duplicates(texts).collect()
    source = {r.doc_id: r.text for r in texts.collect()}

    def fingerprint(text):
        w = tokens(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in source.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert len(rows) == texts.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_one_row_stays_of_each_group(spark):
    rows = [(None, prose(1, 50)), (None, prose(2, 50)), (7, prose(3, 50)), (7, prose(3, 50)), (7, prose(4, 50)), (None, prose(5, 50)), (9, prose(5, 50)), (8, prose(5, 50))]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[1], rows[2], rows[4], rows[7]])


def test_one_list_links_a_dense_group_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    prints = [(7 << 40) + (1 << b) for b in range(40)]
    links = near_duplicates.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    from recordflow.operators.graphs import components

    assert {r.component for r in components(links).collect()} == {min(prints)}


def test_empty_tables(spark, texts):
    none = texts.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert contamination.find_contamination(texts, spark.createDataFrame([], "item_id long, text string")).where("n_hit > 0").count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert toxicity.score_toxicity(texts, toxicity.fit(none, none.withColumn("toxic", F.lit(1)))).where("toxicity >= 0.5").count() == 0
    assert quality.score_quality(texts, quality.fit(none, none.withColumn("quality", F.lit(1)))).where("quality = 0.5").count() == texts.count()


def test_repeated_passages_go_and_the_rest_stays(spark):
    lines = [f"passage line {i} {prose(100 + i, 12)}" for i in range(6)]
    passage, long = "\n".join(lines), prose(77, 60)
    own = [f"{prose(i, 9)}\n{prose(i + 50, 9)}" for i in range(6)]
    docs = [(i, f"{t}\n{passage}\n{t[::-1]}") for i, t in enumerate(own[:4])] + [(4, f"{own[4]}\n{long}\nx"), (5, f"{long}\n{own[5]}"), (6, None), (7, ""), (8, "short\nother"), (9, "short\nthing")]
    out = {r.doc_id: r.text for r in passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    source = dict(docs)
    assert out[0] == source[0] and out[4] == source[4]
    for i in (1, 2, 3):
        assert not any(line in out[i] for line in lines)
        assert out[i].split("\n") == own[i].split("\n") + own[i][::-1].split("\n")
    assert long not in out[5] and own[5] in out[5]
    assert [out[i] for i in (6, 7, 8, 9)] == [source[i] for i in (6, 7, 8, 9)]


def test_headings_between_blank_lines_stay_and_spaced_passages_go(spark):
    passage = [prose(200 + i, 9) for i in range(12)]
    docs = [(i, "\n\n".join([prose(i, 8), "References", prose(i + 20, 8), *(passage if i > 3 else []), prose(i + 40, 8), "Notes", ""])) for i in range(8)]
    out = {r.doc_id: r.text for r in passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, text in docs:
        own = [line for line in text.split("\n") if line and (i <= 4 or line not in passage)]
        assert [line for line in out[i].split("\n") if line] == own
    assert all(out[i] == text for i, text in docs[:5])


def test_contamination_equals_brute_force(spark, texts):
    source = {r.doc_id: r.text for r in texts.collect()}
    items = [(1, " ".join(source[5].split()[3:40]).upper()), (2, "One, TWO!"), (3, None), (4, ""), (5, prose(500, 30)), (10, "one two"), (6, " ".join(source[47].split()[20_000:20_013]))]
    found = contamination.find_contamination(texts, spark.createDataFrame(items, "item_id long, text string"), block=20)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item))
    for r in found.collect():
        w, hit, ids = word.findall((r.text or "").translate(LOWER)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= windows[tuple(w[i : i + n])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(ids))


def test_language_model_counts_and_beats_unigrams(texts):
    learns = F.col("doc_id") % 5 != 0
    rows = language_model.score_texts(texts, learns, classes=4, share=1e-3).collect()
    source = texts.select("doc_id", "text", learns.alias("learns")).collect()
    counts = Counter(w for r in source if r.learns for w in [*tokens(r.text), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for r in source:
        w = [*tokens(r.text), "\n"]
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w)
        expected[r.doc_id, len(w), sum(x in counts for x in w), total, round(base, 5)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows) == expected
    assert all(math.isfinite(r.score) for r in rows)


def cluster(items, seeds, classes, width):
    """Plain exchange clustering: the class of each item, and how often each class has each neighbour."""
    held, old = [dict(items.get(s, {})) for s in seeds] + [{}] * (classes - len(seeds)), None
    while True:
        usual = [sum(h.get(k, 0) for h in held) + 1 for k in range(width)]
        usual = [u / sum(usual) for u in usual]
        gain = lambda near, h: round(sum(n * math.log((h.get(k, 0) + usual[k]) / (sum(h.values()) + 1)) for k, n in near.items()), 6)
        of = {i: max(range(classes), key=lambda c: (gain(near, held[c]), -c)) for i, near in items.items()}
        held = [sum((Counter(items[i]) for i in items if of[i] == c), Counter()) for c in range(classes)]
        moved = sum(sum(near.values()) for i, near in items.items() if old is None or old[i] != of[i])
        if moved <= 0.005 * sum(sum(h.values()) for h in held):
            return of, held
        old = of


def test_language_model_equals_plain_version(spark):
    r = np.random.default_rng(3)
    nouns, verbs = [f"n{i}{e}" for i in range(12) for e in ("ing", "er")], [f"v{i}ed" for i in range(9)]
    lines = [" ".join(w for _ in range(r.integers(0, 9)) for w in (r.choice(nouns), r.choice(verbs))) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate([*lines, "", None, lines[0], "unseen n0er words", "rarest v1ed"])]
    learns, classes, share = (lambda i: i % 4 != 3), 3, 0.02
    line = {i: [*tokens(t), "\n"] for i, t in rows}
    c = Counter(w for i, t in line.items() if learns(i) for w in t)
    total = sum(c.values())
    own = sorted((w for w in c if c[w] >= share * total and w != "\n"), key=lambda w: (-c[w], w))
    ends = Counter()
    for w in c:
        ends[w[-3:]] += c[w] if c[w] < share * total else 0
    names = ["\n", *own, *sorted("\t" + e for e in ends if ends[e] >= share * total)]
    unit = lambda w: w if w in names else "\t" + w[-3:] if "\t" + w[-3:] in names else "\t"
    pairs = [p for i, t in line.items() if learns(i) for p in zip(["\n", *t], t)]
    followed, preceded = {}, {}
    for a, b in pairs:
        followed.setdefault(unit(a), Counter())[names.index(unit(b)) if unit(b) in names else len(names)] += 1
    group, _ = cluster(followed, names[:classes], classes, language_model.FOLLOWERS)
    for a, b in pairs:
        rare = "\t" + b[-3:]
        preceded.setdefault(b if c[b] >= 3 else rare if rare in names else "\t", Counter())[group[unit(a)]] += 1
    of, held = cluster(preceded, names[:classes], classes, classes)
    largest = max(range(classes), key=lambda k: (sum(held[k].values()), -k))

    def class_of(w):
        rare = "\t" + w[-3:]
        return of[w] if c[w] >= 3 else of.get(rare if rare in names else "\t", largest)

    size, members = Counter(), Counter(map(class_of, c))
    for w in c:
        size[class_of(w)] += c[w]

    def log_probability(a, b):
        g, k = group.get(unit(a), 0), class_of(b)
        usual = (sum(held[k].values()) + 1) / (total + classes)
        move = (held[k][g] + 10 * usual) / (sum(h[g] for h in held) + 10)
        return math.log10(move * (c[b] + 0.1) / (size[k] + 0.1 * (members[k] + 1)))

    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 != 3, classes=classes, share=share)
    found = {r.doc_id: r.score for r in found.collect()}
    assert found == pytest.approx({i: sum(log_probability(a, b) for a, b in zip(["\n", *t], t)) for i, t in line.items()})


@pytest.mark.parametrize("slices", [1, 2, 3])
def test_search_equals_brute_force(spark, slices):
    r = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(r.normal(0, 0.2, (300, 7)))]
    rows += [(i, [0.5] * 7) for i in range(300, 400)]  # many equal vectors
    rows += [(400, None), (401, [float("nan")] * 7), (402, [None, 1.0]), (403, [1.0]), (404, []), (405, [float("inf")])]
    found = vector_search.best_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, slices=slices, query_block=16, block=64)
    good = {i: [math.floor(256 * x) for x in v] for i, v in rows if i < 400 or i in (403, 404)}
    expected = set()
    for q in (i for i in good if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    assert {tuple(x) for x in found.collect()} == expected


def test_chat_round_trip():
    r = random.Random(2)
    for _ in range(3000):
        text = "".join(r.choice(["\\", "### ", "</turn>", "\n", "a", "#", " ", "é"]) for _ in range(r.randint(0, 8)))
        role = r.choice(["user", "", "a\nb", "\\n", text])
        out, start, end = chat.render(role, text)
        turns = chat.parse(out + chat.render("x", "y")[0])
        assert [t[:2] for t in turns] == [(role, text), ("x", "y")] and chat.unescape(out[start:end]) == text


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "b </turn>"), (1, 0, "user", "a"), (1, 2, "assistant", None), (2, None, None, "x"), (1, 0, "user", "a")]
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found[1].n_turns == 4 and found[1].loss_chars == 9
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nuser\na\nassistant\nb </turn>\nassistant\n\n").hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"b </turn>").hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"\nx\n").hexdigest()


def test_licences_come_from_notices_and_directories(spark):
    # Made-up source files.
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
        ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("z.py", "the license of a driver"), ("ab/q.py", None), (None, "text"),
    ]
    found = {r.path: (r.licence, r.origin, r.licence_directory) for r in licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/b/c/x.py"] == ("GPL-3.0", "directory", "a/b/c")
    assert found["a/b/y.py"] == ("Apache-2.0", "notice", None)
    assert found["a/LICENSE"][:2] == ("MIT", "notice")
    assert found["z.py"] == found["ab/q.py"] == found[None] == (None, None, None)


def test_wrapped_headers_name_their_own_licence(spark):
    # Made-up source files with usual headers.
    bsd = """/*
 * Copyright A. Uthor
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice.
"""
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published\n# by the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\ncode"
    texts = {
        "BSD-2-Clause": bsd + " */\ncode", "BSD-3-Clause": bsd + " * 3. The names may not be used to endorse or promote products derived\n *    from this software.\n */",
        "GPL-3.0": gnu.format("", 3), "GPL-2.0": gnu.format("", 2), "AGPL-3.0": gnu.format("Affero ", 3), "LGPL-3.0": gnu.format("Lesser ", 3), "LGPL-2.1": gnu.format("Lesser ", 2.1),
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.", "CC-BY-4.0": "Licensed under CC BY 4.0",
        "ISC": "// Permission to use, copy, modify, and/or distribute this software for any\n// purpose with or without fee is hereby granted, provided that the above\n// copyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released\ninto the public domain.",
    }
    rows = [(f"{name}/x", text) for name, text in texts.items()] + [(f"none/{i}", prose(i, 60)) for i in range(200)]
    found = {r.path: r.licence for r in licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {name: found[f"{name}/x"] for name in texts} == {name: name for name in texts}
    assert not any(found[f"none/{i}"] for i in range(200))


def test_search_leaves_room_for_its_own_factors(spark):
    """Scores that fit a long are found even if they come near its end."""
    rows = [(i, [1.02e7 + i, 1.0]) for i in range(12)]
    got = vector_search.best_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=5).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == [(i + 1, 11 - i) for i in range(5)]


def test_search_over_many_blocks_in_separate_tasks(spark):
    """Blocks of queries meet all blocks of candidates, also if each block has a task of its own."""
    rows = [(i, [1.0, i / 256]) for i in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = vector_search.best_matches(df, F.col("vec_id") % 50 == 10, k=3, query_block=2, block=20).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r) for r in got} == {(q, n + 1, 199 - n, 65536 + q * (199 - n)) for q in (10, 60, 110, 160) for n in range(3)}


def test_column_names_with_dots_pass_through(spark):
    docs = spark.createDataFrame([(1, "one two three", 5), (2, "", 6)], "doc_id long, text string, `a.b` int")
    bench = spark.createDataFrame([("x", "two three")], "item_id string, text string")
    for out in (contamination.find_contamination(docs, bench), passages.remove_repeated_passages(docs), near_duplicates.keep_one(docs)):
        assert sorted(r["a.b"] for r in out.collect()) == [5, 6]


def test_components_of_a_hub_with_many_links(spark):
    from recordflow.operators.graphs import components

    links = spark.range(1, 5000).selectExpr("0L AS a", "id AS b").union(spark.range(6000, 6010).selectExpr("id AS a", "id + 1 AS b"))
    found = Counter(r.component for r in components(links).collect())
    assert found == {0: 5000, 6000: 11}


def test_benchmark_blocks_give_the_result_of_one(spark, texts):
    """Items are found in separate passes, and words that several of them cover count once."""
    source = {r.doc_id: r.text for r in texts.collect()}
    words = source[40].split()
    items = [(f"i{n}", " ".join(words[n : n + 20])) for n in (0, 9, 15, 200)] + [("i5", source[7]), ("i6", None), ("i7", ""), ("i8", "one two")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    whole, cut = (sorted(map(repr, contamination.find_contamination(texts, bench, block=b, keep=["doc_id"]).collect())) for b in (10**6, 10))
    assert whole == cut and any("n_hit=55," in r for r in whole)


def test_classes_predict_unseen_pairs_better_than_counts(spark):
    """Adjectives precede nouns here; texts held out combine words that never met before."""
    r = random.Random(6)
    left, right = [f"l{i}" for i in range(12)], [f"r{i}" for i in range(12)]
    rows = []
    for i in range(600):
        held = i % 10 == 0
        pairs = [(a, b) for a in range(12) for b in range(12) if ((a + b) % 6 == 0) == held]
        rows.append((i, " ".join(f"{left[a]} {right[b]}" for a, b in r.choices(pairs, k=10)), held))
    df = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    out = [language_model.score_texts(df.repartition(n), ~F.col("held"), classes=4).join(df, "doc_id").where("held").agg(F.sum("score"), F.sum("base_score")).first() for n in (1, 3)]
    assert out[0][0] == pytest.approx(out[1][0]) and out[0][0] > out[0][1] + 60 * 20 * 0.2


def test_neighbours_of_all_steps_are_joined_in_one_shuffle(spark):
    docs = spark.createDataFrame([("a b a b",), ("b a",), ("a b",)], "text string").repartition(3)
    found = language_model.neighbours(docs, language_model.Units({"\n": 0, "a": 1, "b": 2}))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(item") == 1
    assert {r.item: (dict(zip(r.near, r.n)), r.c) for r in found.collect()} == {"\n": ({1: 2, 2: 1}, 3), "a": ({2: 3, 0: 1}, 4), "b": ({1: 2, 0: 2}, 4)}
