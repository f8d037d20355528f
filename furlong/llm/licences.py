"""Licence of each file of a tree, from its own notice or the nearest licence file above it.

Notices are found by sliding a window of each template's length over the words
of a file, across line breaks, and comparing the two by the cosine of their
TF-IDF vectors. A file without a notice inherits the licence of the
deepest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.tables import save
from furlong.session import ship_package

#: Wording by which each licence is named or granted, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
]
#: The notice that the GNU licences ask for at the top of each file.
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} License"
    " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
TEMPLATES += [
    (licence, GNU_HEADER.format(name, version))
    for licence, name, version in [
        ("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"), ("LGPL-2.1", "Lesser General Public", "2.1"),
        ("LGPL-3.0", "Lesser General Public", "3"), ("AGPL-3.0", "Affero General Public", "3"),
    ]
]
#: Every notice holds one of these words.
NOTICE_WORDS = {"license", "licence", "licensed", "licenced", "permission", "redistribution", "commons"}
NOTICE = "(?i)" + "|".join(sorted(NOTICE_WORDS))
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
LEAST_COSINE = 0.6


TERM = re.compile("[a-z]+|[0-9]+")
#: Terms compared at once, which bounds a task's memory.
BLOCK_TERMS = 100_000


class Templates:
    """The templates as TF-IDF vectors over the terms they hold."""

    def __init__(self) -> None:
        counts = [Counter(TERM.findall(wording.lower())) for _, wording in TEMPLATES]
        spread = Counter(term for count in counts for term in count)
        self.numbers = {term: number for number, term in enumerate(spread)}
        self.rarity = np.array([math.log(1 + len(TEMPLATES) / n) for n in spread.values()])
        self.unseen = math.log(1 + len(TEMPLATES))
        self.lengths = [count.total() for count in counts]
        self.longest = max(self.lengths)
        self.weights = np.zeros((len(counts), len(spread) + 1))  # the last column is for all other terms
        for row, count in zip(self.weights, counts, strict=True):
            for term, n in count.items():
                row[self.numbers[term]] = n * self.rarity[self.numbers[term]]
        self.weights /= np.linalg.norm(self.weights, axis=1, keepdims=True)

    def near_notices(self, text: str) -> list[str | None]:
        """Terms of ``text`` within reach of a notice word, with a gap (None) around each stretch."""
        terms, gap, found, end = TERM.findall(text.lower()), [None] * self.longest, [], 0
        for at in (k for k, term in enumerate(terms) if term in NOTICE_WORDS):
            if not found or at - self.longest > end:
                found += gap
                end = max(0, at - self.longest)
            found += terms[end : at + self.longest]
            end = min(len(terms), at + self.longest)
        return found + gap if found else found

    def cosines(self, terms: list[str | None]) -> Iterator[tuple[str, np.ndarray]]:
        """For each template, its licence and its cosine with the window of its length from each term on."""
        numbers = dict(self.numbers)
        known = len(numbers)
        ids = np.array([-1 if term is None else numbers.setdefault(term, len(numbers)) for term in terms])
        rarity = np.where(ids < 0, 0, np.append(self.rarity, self.unseen)[np.minimum(ids, known)])
        size = len(ids)

        def sums(values: np.ndarray) -> np.ndarray:
            return np.concatenate([[0.0], np.cumsum(values), np.zeros(self.longest)])

        # The square of a term's count is its occurrences and twice the pairs of them.
        single = sums(rarity**2)
        squares = {n: single[n : size + 1] - single[: size + 1 - n] for n in set(self.lengths) if n <= size}
        for apart in range(1, self.longest):
            pairs = sums(np.where(ids[apart:] == ids[:-apart], 2 * rarity[apart:] ** 2, 0))
            for n, square in squares.items():
                if n > apart:
                    square += pairs[n - apart : size + 1 - apart] - pairs[: size + 1 - n]
        for (licence, _), n, weights in zip(TEMPLATES, self.lengths, self.weights, strict=True):
            shared = sums(weights[np.minimum(ids, known)] * rarity)
            dots = shared[n : size + 1] - shared[: size + 1 - n]
            yield licence, dots / np.sqrt(np.maximum(squares[n], 1e-6))


def notices(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Rows path, licence, cosine: the template that best matches some window of each file's words."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()

        def best(block: list[list[str | None]]) -> Iterator[tuple[float, str]]:
            starts = np.cumsum([0, *map(len, block)])[:-1]
            top = [(0.0, "")] * len(block)
            for licence, cosines in templates.cosines([term for terms in block for term in terms]):
                highest = np.maximum.reduceat(cosines, np.minimum(starts, len(cosines) - 1)).round(9).tolist()
                top = [max(old, (cosine, licence)) for old, cosine in zip(top, highest, strict=True)]
            yield from top

        for batch in batches:
            block, paths, held = [], [], 0
            rows = []
            for path, text in zip(batch["path"], batch["text"], strict=True):
                if terms := templates.near_notices(text.as_py()):
                    block.append(terms)
                    paths.append(path.as_py())
                    held += len(terms)
                if held >= BLOCK_TERMS:
                    rows += zip(paths, best(block), strict=True)
                    block, paths, held = [], [], 0
            if block:
                rows += zip(paths, best(block), strict=True)
            rows = [(path, licence, cosine) for path, (cosine, licence) in rows if cosine >= least]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            kinds = (pa.string(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["path", "licence", "cosine"])

    likely = files.select("path", "text").filter(F.col("text").rlike(NOTICE))
    found = likely.mapInArrow(run, "path string, licence string, cosine double")
    return found.groupBy("path").agg(F.max(F.struct("cosine", "licence")).alias("best")).select("path", "best.licence", "best.cosine")


def scan_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of each of ``files`` (path, text): rows path, licence, cosine, found_in.

    ``found_in`` is the file's own path or the directory it inherits from. Of
    several licence files in a directory the best match counts, ties going to
    the last licence by name. Files under no licence file, and null paths, have
    licence null. A null text has no notice; repeated paths are one file.
    """
    own = save(notices(files, least), "notices")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    granted = own.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("directory")).agg(F.max(F.struct("cosine", "licence")).alias("granted"))
    rows = files.select("path").distinct().join(own, "path", "left")
    parts = F.split(directory, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (
        rows.filter("licence is null").select("path", F.explode(F.array_distinct(above)).alias("directory"))
        .join(granted, "directory").groupBy("path")
        .agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "granted")).alias("nearest"))
    )
    return rows.join(inherited, "path", "left").select(
        "path",
        F.coalesce("licence", "nearest.granted.licence").alias("licence"),
        F.coalesce("cosine", "nearest.granted.cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("nearest.directory")).alias("found_in"),
    )
