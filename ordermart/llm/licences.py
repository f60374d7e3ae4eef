"""The licence of each file of a tree, from its own text or a licence file above it.

Texts are sparse TF-IDF vectors of their words and are compared by cosine with
known licences: a whole file with full licence texts, and every passage of whole
lines or sentences with notices, file headers and short licence texts.  A file
without a licence of its own has the one of the nearest folder, going up, that
holds a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text_arrays as ta

# How licences are called, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["The Unlicense"],
}

# Notices by which files declare a licence of a given name.
PHRASES = [
    "{}", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
    "This file is subject to the terms of the {}.",
    "This project is licensed under the {} - see the LICENSE file for details.",
    "Licensed under the {}. See LICENSE in the project root for license information.",
]

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

# Headers that stand at the top of source files.
HEADERS = {
    "AGPL-3.0": [_GNU.format("Affero General Public License", "3")],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL-2.0": [_GNU.format("General Public License", "2")],
    "GPL-3.0": [_GNU.format("General Public License", "3")],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", "2.1")],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}

# Stands beside many licences, so it counts only where no other is found.
RESERVED = "proprietary"

# Licence texts of up to so many words also stand inside other files, as headers.
PASSAGE_WORDS = 300

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([-._].*)?$"

COUNTERS = 1 << 18

_SOLID = np.zeros(256, bool)
_SOLID[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Templates(NamedTuple):
    """Known texts: licence and word count of each, all their words, and word counts by text."""

    names: list[str]
    sizes: np.ndarray
    vocabulary: np.ndarray
    counts: np.ndarray


def _words(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, line or sentence number in the block, and hash of every word.

    Words have no punctuation or comment marks around them; what is nothing else is no word.
    """
    hasher = ta.Hasher(block.data, fold_case=True)
    words = ta.words(block, hasher=hasher)
    solid = _SOLID[block.data]
    before = np.concatenate([[0], np.cumsum(solid)])
    place = np.flatnonzero(solid)
    first, last = before[words.start], before[words.end]
    keep = last > first
    row, start, end = words.row[keep], place[first[keep]], place[last[keep] - 1] + 1
    stop = block.data == 10
    stop[:-1] |= (block.data[:-1] == 46) & ta.SPACE[block.data[1:]]
    return row, row + np.concatenate([[0], np.cumsum(stop)])[start], hasher(start, end)


def _templates() -> Templates:
    known = [(name, phrase.format(title)) for name, titles in NAMES.items() for title in titles for phrase in PHRASES]
    known += [(name, f"{word}: {name}{end}") for name in NAMES for word in ("SPDX-License-Identifier", "License")
              for end in (["", "-only", "-or-later"] if "GPL" in name else [""])]
    known += [(name, text) for name, texts in HEADERS.items() for text in texts]
    known += [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
              for file in sorted((resources.files("ordermart.llm") / "licence_texts").iterdir(), key=lambda f: f.name)]
    known.append((RESERVED, "All rights reserved."))
    row, _, value = _words(next(ta.blocks(pa.array([text for _, text in known]), 1 << 30)))
    vocabulary, column = np.unique(value, return_inverse=True)
    counts = np.zeros((len(vocabulary), len(known)), np.float32)
    np.add.at(counts, (column, row), 1)
    return Templates([name for name, _ in known], np.bincount(row), vocabulary, counts)


def _bucket(value: np.ndarray) -> np.ndarray:
    return (value % np.uint64(COUNTERS)).astype(np.int64)


def _rarity(files: DataFrame) -> np.ndarray:
    """Inverse file frequency of the words of each hash bucket, over all files."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for block in ta.blocks(batch.column(0)):
                row, _, value = _words(block)
                total[:-1] += np.bincount(np.unique(row * COUNTERS + _bucket(value)) % COUNTERS, minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = files.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS + 1)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return (np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1).astype(np.float32)


def _running(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(x, dtype=float)])


def _passages(row: np.ndarray, unit: np.ndarray, rarity: np.ndarray, likeness: Iterator[tuple[int, np.ndarray]],
              least: float) -> np.ndarray:
    """First and last word of the passages that may reach ``least`` with a known text.

    ``likeness`` has, for known texts of each length, the most that each word can
    add to a cosine; length 0 stands for whole files.  A passage's norm is at
    least the root of its words' squares, so none that reaches it is left out.
    """
    squares = _running(rarity**2)
    first = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
    end = np.append(first[1:], len(unit))
    final = np.searchsorted(row[first], row[first], side="right") - 1  # the text's last line
    found = []
    for length, most in likeness:
        sums = _running(most)
        if length:
            over = np.minimum(np.searchsorted(end, first + length), final)
            ends = [end[over], end[np.maximum(over - 1, np.arange(len(first)))]]
            starts = first
        else:
            starts = first[np.concatenate([[True], final[1:] != final[:-1]])]
            ends = [end[np.unique(final)]]
        for stop in ends:
            near = (sums[stop] - sums[starts] >= (least - 1e-6) * np.sqrt(squares[stop] - squares[starts])) \
                & (stop - starts >= least * length)
            found.append(np.stack([starts[near], stop[near]], 1))
    return np.unique(np.concatenate(found), axis=0)


def _telling(weights: np.ndarray, least: float) -> np.ndarray:
    """Which words tell: a text with none of them is below ``least`` with every known text."""
    order = np.argsort(weights, axis=0)
    light = np.cumsum(np.take_along_axis(weights, order, 0).astype(float)**2, axis=0) < (least - 1e-3)**2
    telling = np.zeros(len(weights), bool)
    telling[order[~light]] = True
    return telling


def declared(files: DataFrame, key: str, least: float = 0.75) -> DataFrame:
    """Each file with ``licence`` and ``score`` of its best match, if at least ``least``.

    Of equal scores, the longer known text counts.
    """
    names, sizes, vocabulary, counts = _templates()
    rarity = _rarity(files)
    weights = counts * rarity[_bucket(vocabulary)][:, None]
    weights /= np.linalg.norm(weights, axis=0)
    most = [(int(n), weights[:, sizes == n].max(1)) for n in np.unique(sizes[sizes <= PASSAGE_WORDS])]
    most.append((0, weights[:, sizes > PASSAGE_WORDS].max(1)))
    shared = files.sparkSession.sparkContext.broadcast((rarity, vocabulary, weights, most, _telling(weights, least)))
    reserved = np.array([name == RESERVED for name in names])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, vocabulary, weights, most, telling = shared.value
        for batch in batches:
            for block in ta.blocks(batch.column("text")):
                n = block.last - block.first
                best = [(False, 0.0, 0, None)] * n
                row, unit, value = _words(block)
                at = np.minimum(np.searchsorted(vocabulary, value), len(vocabulary) - 1)
                known = vocabulary[at] == value
                asked = np.bincount(row[known & telling[at]], minlength=n)[row] > 0
                row, unit, value, at, known = (x[asked] for x in (row, unit, value, at, known))
                if len(row):
                    own = rarity[_bucket(value)]
                    likeness = ((length, np.where(known, own * part[at], 0)) for length, part in most)
                    for start, stop in _passages(row, unit, own, likeness, least).tolist():
                        _, place, times = np.unique(value[start:stop], return_index=True, return_counts=True)
                        place += start
                        vector = times * own[place]
                        held = known[place]
                        score = vector[held] @ weights[at[place[held]]] / np.linalg.norm(vector)
                        score = np.minimum(np.round(score, 6), 1)
                        for k in np.flatnonzero((score >= least) & (stop - start >= least * sizes)).tolist():
                            best[row[start]] = max(best[row[start]], (not reserved[k], float(score[k]), int(sizes[k]), names[k]),
                                                   key=lambda b: b[:3])
                rows = batch.slice(block.first, n)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), rows.column("path"), pa.array([b[3] for b in best], pa.string()),
                     pa.array([b[1] or None for b in best], pa.float64())], [key, "path", "licence", "score"])

    kind = files.schema[key].dataType.simpleString()
    return files.select(key, "path", "text").mapInArrow(
        match, f"`{key}` {kind}, path string, licence string, score double")


def scan(files: DataFrame, key: str) -> DataFrame:
    """The licence of every file: ``key``, path, licence, score and licence_folder.

    ``files`` has ``key``, ``path`` (parts separated by ``/``) and ``text``.  A file's
    own licence comes first; then ``score`` is its cosine and ``licence_folder``
    null.  Else it takes the licence of the nearest folder, its own or above,
    with a licence file, which ``licence_folder`` names.  If a folder has several
    licence files, the best score counts, then the smallest licence name.  A file
    with neither, or with a null path and no licence of its own, has a null licence.
    """
    found = declared(files, key)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    found = found.withColumn("_folder", folder)
    holders = found.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE) & F.col("licence").isNotNull()) \
        .groupBy(F.col("_folder").alias("_above")).agg(F.min(F.struct((-F.col("score")).alias("s"), "licence")).alias("_best")) \
        .select("_above", F.col("_best.licence").alias("_inherited"))
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = found.where("licence IS NULL AND path IS NOT NULL").select("_folder").distinct() \
        .select("_folder", F.explode(F.array_distinct(above)).alias("_above")).join(holders, "_above") \
        .groupBy("_folder").agg(F.max_by(F.struct("_above", "_inherited"), F.length("_above")).alias("_near"))
    return found.join(nearest, "_folder", "left").select(
        key, "path", F.coalesce("licence", "_near._inherited").alias("licence"), "score",
        F.when(F.col("licence").isNull(), F.col("_near._above")).alias("licence_folder"))
