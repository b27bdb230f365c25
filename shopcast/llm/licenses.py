"""License statements inside documents.

A text is read in overlapping windows, per size class of template at least twice
as long as the template, so that any statement lies whole in one window. Window and
template are compared in bands of one minimum hash each. A template gets as many
bands as it takes to meet a statement with 80 % of its word shingles, whichever they
are, with a probability above 99.99 %. Every such pair is checked exactly:
the share of the template's shingles that the document holds there. A template of
few words is a single shingle, looked up as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopcast.llm.corpus import (
    BASE,
    NO_ALPHANUMERIC,
    documents,
    flat_text,
    id_and_text,
    powers,
    shingles,
    small_batches,
    words,
)

SHINGLE = 5  # words; shorter templates are one shingle of all their words
CONTAINED = 0.8
MISSED = 1e-4  # of the statements with just that share of a template
MOST_BANDS = 1024

# The notices that texts carry to state their license.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit": "Released under the MIT License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-4.0": "Licensed under CC BY 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "cc0-1.0": "CC0 1.0 Universal",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    "bsd-notice": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    # These three open alike, so only the part that names the license is asked for.
    "gpl-notice": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl-notice": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl-notice": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "mpl-2.0-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4.0-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4.0-notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc0-notice": "has waived all copyright and related or neighboring rights to",
}


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a batch of texts and the borders of its rows; letters and digits make words."""
    return words(*flat_text(texts), NO_ALPHANUMERIC)


def bands_needed(own: np.ndarray, seeds: np.ndarray, size: int) -> int:
    """Bands for a template's shingles in windows of two blocks of ``size``.

    A band fails if its lowest shingle is missing from the statement or another one in the window is lower.
    """
    kept = int(np.ceil(CONTAINED * len(own)))
    scrambled = own * seeds[:, None]
    lower = -np.expm1((2 * size - kept) * np.log1p(-(scrambled.min(1) / 2.0**64)))  # probability
    gain = np.zeros(scrambled.shape)
    gain[np.arange(len(seeds)), scrambled.argmin(1)] = -np.log(np.maximum(lower, 1e-300))
    without_best = np.sort(np.cumsum(gain, axis=0), axis=1)[:, :kept].sum(1)
    needed = int(np.searchsorted(without_best, -np.log(MISSED))) + 1
    if needed > len(seeds):
        raise ValueError(f"{len(seeds)} bands are too few to find a template of {len(own)} shingles")
    return needed


class Templates:
    """The templates' shingle sets and, per window size, their minimum hashes by band."""

    def __init__(self, templates: dict[str, str]):
        self.names = sorted(templates)
        hashes = [text_words(pa.array([templates[n]]))[0] for n in self.names]
        if any(not len(h) for h in hashes):
            raise ValueError("a template needs a word at least")
        self.lengths = [min(SHINGLE, len(h)) for h in hashes]
        self.sets = [np.unique(shingles(h, n)) for h, n in zip(hashes, self.lengths)]
        self.seeds = powers(BASE, MOST_BANDS + 1)[1:]
        self.by_size: dict[int, list[int]] = {}
        for i, s in enumerate(self.sets):
            if len(s) > 1:
                self.by_size.setdefault(1 << (len(s) - 1).bit_length(), []).append(i)

        self.bands = {i: bands_needed(self.sets[i], self.seeds, size) for size, own in self.by_size.items() for i in own}

    def candidates(self, found: dict[int, np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """(template, first shingle, end) of each window that shares a band with a template, and of each single shingle.

        ``found`` has the shingles of the texts by their length.
        """
        for i, s in enumerate(self.sets):
            if len(s) == 1:
                yield from ((i, at, at + 1) for at in np.flatnonzero(found[self.lengths[i]] == s[0]).tolist())
        found = found[SHINGLE]
        for size in sorted(self.by_size):
            starts = np.arange(0, len(found), size)
            pairs = set()
            for band, seed in enumerate(self.seeds[: max(self.bands[i] for i in self.by_size[size])]):
                blocks = np.minimum.reduceat(found * seed, starts)
                windows = blocks.copy()
                windows[:-1] = np.minimum(blocks[:-1], blocks[1:])
                for i in (i for i in self.by_size[size] if band < self.bands[i]):
                    pairs.update((i, w) for w in np.flatnonzero(windows == (self.sets[i] * seed).min()).tolist())
            for i, w in sorted(pairs):
                yield i, w * size, min(len(found), (w + 2) * size)


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, license, contained, first_word) for each license a row states.

    ``contained`` is the share of the template's distinct shingles in the best window, at least 0.8, and
    ``first_word`` the number of the word where its first shingle there begins. Texts that state no license,
    empty and missing ones give no row; a text that repeats a statement gives one.
    """
    source = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in small_batches(batches):
            hashes, first_words = text_words(batch.column(1))
            by_length = {n: shingles(hashes, n) for n in {SHINGLE, *known.lengths}}
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for i, first, end in known.candidates(by_length):
                found = by_length[known.lengths[i]]
                at = first + np.flatnonzero(np.isin(found[first:end], known.sets[i]))
                rows = np.searchsorted(first_words, at, "right") - 1
                within = at + known.lengths[i] <= first_words[rows + 1]  # not over the border of two rows
                at, rows = at[within], rows[within]
                for row in np.unique(rows).tolist():
                    here = at[rows == row]
                    share = len(np.unique(found[here])) / len(known.sets[i])
                    if share >= CONTAINED and share > best.get((row, i), (0, 0))[0]:
                        best[row, i] = share, int(here[0] - first_words[row])
            keys = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([row for row, _ in keys], pa.int64())),
                    pa.array([known.names[i] for _, i in keys], pa.string()),
                    pa.array([best[k][0] for k in keys], pa.float64()),
                    pa.array([best[k][1] for k in keys], pa.int64()),
                ],
                ["doc_id", "license", "contained", "first_word"],
            )

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, license string, contained double, first_word long")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each license that a document states, with how much of its notice is there and where."""
    return scan(documents(spark, folder))
