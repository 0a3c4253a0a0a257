"""Licences of files: by their own notices, or by the nearest licence file above them.

A notice is a line, or a sentence that may be wrapped over several commented
lines, whose TF-IDF vector is close to that of a known notice. A file without one inherits the licence that a licence file sets for the
closest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.texts import filled, steps, with_columns
from recordflow.sources.storage import materialize

GNU = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"


def gnu(name: str, version: str, date: str) -> list[str]:
    """Notices of a GNU licence: short, as part of a header, as whole header sentences, and the title of its text."""
    clause = GNU.format(name, version)
    whole = [f"This {thing} is free software: you can redistribute it and/or modify it {clause}, or (at your option) any later version" for thing in ("program", "library")]
    return [f"This work is licensed under the GNU {name}, version {version}", clause, *whole, f"GNU {name} Version {version}, {date}"]


def creative_commons(name: str, short: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License"]


# Usual notices, by SPDX id.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License', "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "GPL-3.0": gnu("General Public License", "3", "29 June 2007"),
    "GPL-2.0": gnu("General Public License", "2", "June 1991"),
    "AGPL-3.0": gnu("Affero General Public License", "3", "19 November 2007"),
    "LGPL-3.0": gnu("Lesser General Public License", "3", "29 June 2007"),
    "LGPL-2.1": gnu("Lesser General Public License", "2.1", "February 1999"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "CC-BY-4.0": creative_commons("Attribution", "BY"),
    "CC-BY-NC-4.0": creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-SA-4.0": creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "Creative Commons CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
# The BSD licences begin alike: a text with the second condition but not the third is the shorter one.
SECOND_CONDITION, THIRD_CONDITION = "redistributions in binary form must reproduce the above copyright", "endorse or promote products derived from"
# Comment signs around a line.
COMMENT = re.compile(r"(?m)^[ \t]*(?:(?:[#*;%|>]+|//+|/\*+|--+|<!--+|\.\.|\"{3}|'{3}|(?:rem|dnl)\b)[ \t]*)*|[ \t]*(?:\*+/|--+>|[*#|]+)?[ \t\r]*$", re.I)
BLANK = re.compile(r"\n\s*\n")
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)?")
PASSAGE = re.compile(r"\n|(?<=[.!?;])\s+")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


def passages(text: str) -> Iterator[str]:
    """Sentences of each line, and those of each block of lines joined without comment signs."""
    yield from PASSAGE.split(text)
    for block in BLANK.split(COMMENT.sub("", text)) if "\n" in text else []:
        if "\n" in block.strip():
            yield from PASSAGE.split(" ".join(block.split()))


def unit(weights: dict[str, float]) -> dict[str, float]:
    norm = math.sqrt(sum(w * w for w in weights.values())) or 1.0
    return {t: w / norm for t, w in weights.items()}


class Notices:
    """Known notices as sparse unit vectors."""

    def __init__(self, seen_in: dict[str, int], texts: int, least: float):
        self.rarity = {t: math.log((texts + 1) / (n + 1)) + 1 for t, n in seen_in.items()}
        self.rarest, self.least = math.log(texts + 1) + 1, least
        self.known = [(name, self.vector(notice)) for name, notices in NOTICES.items() for notice in notices]
        # Without any of a notice's heaviest terms a passage can't be close enough to it.
        anchors = set()
        for _, vector in self.known:
            rest = 1.0
            for term, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
                if rest < least * least:
                    break
                anchors.add(term)
                rest -= weight * weight
        self.heavy = frozenset(anchors)
        self.anchors = rf"(?i)\b(?:{'|'.join(sorted(map(re.escape, anchors)))})\b"

    def vector(self, text: str | list[str]) -> dict[str, float]:
        counts: dict[str, float] = {}
        for term in terms(text) if isinstance(text, str) else text:
            counts[term] = counts.get(term, 0) + self.rarity.get(term, self.rarest)
        return unit(counts)

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence with the closest notice in 'text' and its cosine; ties go to the first name."""
        found: tuple[str | None, float] = (None, 0.0)
        for passage in passages(text):
            held = terms(passage)
            if not self.heavy.isdisjoint(held):
                vector = self.vector(held)
                for name, notice in self.known:
                    cosine = sum(w * vector.get(t, 0.0) for t, w in notice.items())
                    if cosine >= self.least and cosine > found[1] + 1e-12:
                        found = (name, cosine)
        if found[0] == "BSD-3-Clause":
            whole = " ".join(COMMENT.sub("", text).lower().split())
            if SECOND_CONDITION in whole and THIRD_CONDITION not in whole:
                return "BSD-2-Clause", found[1]
        return found


def learn_notices(files: DataFrame, least: float) -> Notices:
    """Notice vectors, weighted by how many of all texts hold each of their terms."""
    wanted = {t for notices in NOTICES.values() for n in notices for t in terms(n)}

    def count(batches):
        for batch in batches:
            for step in steps(batch, "text"):
                n = Counter({"": len(step)})
                for text in filled(step.column("text")).to_pylist():
                    n.update(wanted.intersection(terms(text)))
                yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64())], names=["term", "n"])

    found = {r.term: r.n for r in files.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return Notices({t: found.get(t, 0) for t in wanted}, found.get("", 0), least)


def file_licences(files: DataFrame, least: float = 0.75) -> DataFrame:
    """(path, licence, cosine, origin, licence_directory) of every file (path, text).

    'origin' is 'notice' if the file names its licence itself, 'directory' if it
    inherits one, else null. Of several licence files in a directory the first
    by path counts. Null texts have no notice; a null path inherits nothing.
    Repeated rows are returned as often as they come.
    """
    shared = files.sparkSession.sparkContext.broadcast(learn_notices(files, least))

    def find(texts: pa.Array) -> list[pa.Array]:
        notices = shared.value
        maybe = pc.match_substring_regex(texts, notices.anchors).to_pylist()
        found = [notices.best(t.as_py()) if m else (None, 0.0) for t, m in zip(texts, maybe)]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    own = materialize(with_columns(files, find, "licence string, cosine double", ["path"]), "notices")
    own = own.withColumn("directory", F.regexp_replace("path", r"/?[^/]*$", ""))
    first = Window.partitionBy("directory").orderBy("path", "licence")
    above = own.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).withColumn("n", F.row_number().over(first)).where("n = 1")
    above = above.select(F.col("directory").alias("ancestor"), F.col("licence").alias("inherited"))
    # All directories on the way up, once per directory; the longest one with a licence is the nearest.
    levels = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda i: F.array_join(F.slice(levels, 1, i), "/"))
    climbed = own.select("directory").distinct().where("directory IS NOT NULL").select("directory", F.explode(F.array_distinct(ancestors)).alias("ancestor"))
    nearest = climbed.join(above, "ancestor").groupBy("directory").agg(F.max(F.struct(F.length("ancestor").alias("n"), "ancestor", "inherited")).alias("near"))
    origin = F.when(F.col("licence").isNotNull(), "notice").when(F.col("near").isNotNull(), "directory")
    return own.join(nearest, "directory", "left").select(
        "path", F.coalesce("licence", "near.inherited").alias("licence"), "cosine", origin.alias("origin"),
        F.when(F.col("licence").isNull(), F.col("near.ancestor")).alias("licence_directory"),
    )
