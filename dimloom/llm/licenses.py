"""License texts and notices within documents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimloom.llm.alignment import align
from dimloom.llm.words import NOT_LETTERS, Words, batch_words, runs

#: Common license notices, by SPDX name and wording.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied."),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "BSD redistribution": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "All rights reserved": "All rights reserved.",
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
} | {
    f"{name} header": (
        f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version.")
    for name, kind, title, version in [
        ("GPL-2.0", "program", "General Public License", "2"),
        ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "program", "Lesser General Public License", "3"),
        ("AGPL-3.0", "program", "Affero General Public License", "3")]
} | {
    f"CC-{code}-4.0 name": f"This work is licensed under a Creative Commons {title} 4.0 International License."
    for code, title in [
        ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
}

#: Words of a fingerprint; each two neighbouring ones of a template give one to the index.
FINGERPRINT, WINDOW = 3, 2
#: Words that an alignment may shift against the place where a fingerprint matched; less than a template is long.
BAND = 8
#: Share of a full match from which a license is reported.
COVERED = 0.8

#: Words are runs of letters and digits, since versions matter.
_SEPARATORS = NOT_LETTERS & ~np.isin(np.arange(256), np.arange(48, 58))
_SCREEN = 1 << 16


def _words_of(texts: list[str]) -> list[np.ndarray]:
    return [words.hashes[words.bounds[i]:words.bounds[i + 1]]
            for words in batch_words(pa.array(texts), _SEPARATORS) for i in range(len(words))]


def fingerprint_index(templates: Mapping[str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowed fingerprints of the templates, sorted, with their template and place."""
    found = []
    for number, words in enumerate(_words_of(list(templates.values()))):
        prints = runs(words, min(FINGERPRINT, len(words)))
        for start in range(max(1, len(prints) - WINDOW + 1)):
            place = start + int(prints[start:start + WINDOW].argmin())
            found.append((int(prints[place]), number, place))
    prints, numbers, places = zip(*sorted(set(found)), strict=True)
    return np.array(prints, np.uint64), np.array(numbers), np.array(places)


def _candidates(words: Words, index: tuple[np.ndarray, ...], screen: np.ndarray, bands: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, template, first and last start of the template in the row) where fingerprints agree."""
    prints, numbers, places = index
    found = runs(words.hashes, FINGERPRINT)
    hits = np.flatnonzero(screen[(found & np.uint64(_SCREEN - 1)).astype(np.int64)])
    low, high = np.searchsorted(prints, found[hits], "left"), np.searchsorted(prints, found[hits], "right")
    rows = np.searchsorted(words.bounds, hits, "right") - 1
    inside = hits + FINGERPRINT <= words.bounds[rows + 1]
    starts = sorted((int(row), int(numbers[k]), int(hit - words.bounds[row] - places[k]))
                    for hit, row, i, j in zip(hits[inside], rows[inside], low[inside], high[inside], strict=True)
                    for k in range(i, j))
    first = last = None
    for start in starts:
        if last and start[:2] == last[:2] and start[2] - last[2] <= bands[start[1]]:
            last = start
            continue
        if first:
            yield *first, last[2]
        first = last = start
    if first:
        yield *first, last[2]


def _best_apart(spans: list[tuple]) -> list[tuple]:
    """Of spans (row, matched words, first word, last word, ...) that overlap, the one that matches most words."""
    kept: dict[int, list[tuple]] = {}
    for span in sorted(spans, key=lambda x: (x[0], -x[1], x[2])):
        own = kept.setdefault(span[0], [])
        if all(span[3] < x[2] or x[3] < span[2] for x in own):
            own.append(span)
    return [x for own in kept.values() for x in sorted(own, key=lambda x: x[2])]


def license_spans(documents: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Find the licenses that documents quote, also with small changes.

    Returns one row per place: ``doc_id``, ``license``, ``coverage`` (share of
    a full match of the template, 1 for an exact copy), ``first_word`` and
    ``last_word`` (counted in runs of letters and digits from 0) and the
    matched ``excerpt``. Fingerprints of the templates pick places in the whole
    text, which are then aligned within a band. Where templates overlap, the one
    that matches most words counts. Documents without a license,
    null and empty texts give no row. Templates are at least three words long.
    """
    names, items, index = list(templates), _words_of(list(templates.values())), fingerprint_index(templates)
    bands = [min(BAND, len(x) - 1) for x in items]
    screen = np.zeros(_SCREEN, bool)
    screen[(index[0] & np.uint64(_SCREEN - 1)).astype(np.int64)] = True

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in batch_words(batch.column(1), _SEPARATORS):
                spans = []
                for row, number, first, last in _candidates(words, index, screen, bands):
                    base, item, band = words.bounds[row], items[number], bands[number]
                    low = max(0, first - band)
                    high = min(words.bounds[row + 1] - base, last + len(item) + band)
                    coverage, start, end = align(words.hashes[base + low:base + high], item,
                                                 (first - band - low, last + band - low))
                    if coverage >= COVERED:
                        spans.append((row, coverage * len(item), int(start + low), int(end + low), number, coverage))
                for row, _, start, end, number, coverage in _best_apart(spans):
                    base = words.bounds[row]
                    text = words.data[words.starts[base + start]:words.ends[base + end]].tobytes()
                    found.append((words.first + row, names[number], coverage, start, end,
                                  text.decode("utf-8", "replace")))
            rows, *columns = zip(*found, strict=True) if found else [[]] * 6
            kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64()))] + [
                pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                ["doc_id", "license", "coverage", "first_word", "last_word", "excerpt"])

    return documents.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, first_word long, last_word long, excerpt string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses in all documents of a corpus folder."""
    return license_spans(spark.read.parquet(f"{folder}/documents.parquet"))
