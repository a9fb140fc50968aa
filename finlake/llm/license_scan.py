"""License scans by patience alignment.

A license notice rarely stands in a document word for word. Notice and text are
therefore aligned: words that both hold exactly once are anchors, the longest
increasing run of them fixes the order, and the gaps between are aligned the
same way. The share of a notice's words that find their place is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from finlake.llm.tables import read_table
from finlake.llm.words import in_slices

_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
)
_KEEP_NOTICE = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so"
)
_MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies "
    "or substantial portions of the Software."
)

#: Notices by which authors put a work under a license, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_CONDITION),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("BSD-3-Clause", _REDISTRIBUTION),
    ("BSD-2-Clause", f"{_REDISTRIBUTION}: {_KEEP_NOTICE}"),
    ("BSD-3-Clause", f"{_REDISTRIBUTION}: {_KEEP_NOTICE} {_NO_ENDORSEMENT}"),
]
NOTICES += [(f"Apache-{version}", f"Licensed under the Apache License, Version {version}.") for version in ("1.0", "1.1", "2.0")]
NOTICES += [
    (f"MPL-{version}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}.") for version in ("1.0", "1.1", "2.0")
]

_GNU = {"GPL": ("General", ("1.0", "2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")), "AGPL": ("Affero General", ("3.0",))}
for _short, (_name, _versions) in _GNU.items():
    for _version in _versions:
        NOTICES += [
            (f"{_short}-{_version}", f"This work is licensed under the GNU {_name} Public License, version {_version}."),
            (
                f"{_short}-{_version}-or-later",
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License, "
                "or (at your option) any later version.",
            ),
        ]

_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    _name = "-".join(_TERMS[term] for term in _terms.split("-"))
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES += [
            (f"CC-{_terms}-{_version}", f"Licensed under CC {_terms} {_version}."),
            (f"CC-{_terms}-{_version}", f"This work is licensed under a Creative Commons {_name} {_version} International License."),
        ]

#: Words of a notice that must find their place in the text.
MIN_COVERAGE = 0.85

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_VERSION = re.compile(r"^v?(\d+(?:\.\d+)*?)(?:\.0)*$")


def words_of(text: str) -> list[str]:
    """The text's words in lower case; version numbers are written alike, so that `v3`, `3.0` and `3` are one word."""
    return [_VERSION.sub(r"\1", word) if word[-1].isdigit() else word for word in _WORD.findall(text.lower())]


def increasing(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence of distinct numbers, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [place], [i]
    run, at = [], piles[-1] if piles else -1
    while at >= 0:
        run.append(at)
        at = before[at]
    return run[::-1]


def align(notice: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Pairs of places (in notice, in text) that hold the same word, increasing in both."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(notice), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and notice[a] == text[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and notice[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        mine, theirs = Counter(notice[a:b]), Counter(text[c:d])
        there = {word: c + i for i, word in enumerate(text[c:d]) if theirs[word] == 1}
        anchors = [(i, there[notice[i]]) for i in range(a, b) if mine[notice[i]] == 1 and notice[i] in there]
        for k in increasing([place for _, place in anchors]):
            i, j = anchors[k]
            found.append((i, j))
            gaps.append((a, i, c, j))
            a, c = i + 1, j + 1
        if anchors:
            gaps.append((a, b, c, d))
    return sorted(found)


class LicenseScanner:
    def __init__(self, notices: list[tuple[str, str]], min_coverage: float):
        self.notices = [(name, words, [i for i, word in enumerate(words) if word[0].isdigit()]) for name, notice in notices if (words := words_of(notice))]
        self.vocabulary = {word for _, words, _ in self.notices for word in words}
        self.min_coverage = min_coverage

    def _aligned(self, notice: list[str], words: list[str], start: int, missing: int) -> list[tuple[int, int]]:
        """The alignment with the words from start on that has most words and, of these, ends first.

        A notice may follow directly on another one like it, whose words must not be drawn into the first.
        """
        longest = len(notice) + 2 * missing + 1
        pairs = align(notice, words[start : start + longest])
        if len(pairs) < self.min_coverage * len(notice):
            return pairs
        shorter = (align(notice, words[start : start + length]) for length in range(len(notice) - missing, longest))
        return max([*shorter, pairs], key=len)

    def licenses(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, coverage, first word, word after the last) of each notice in the text.

        Where notices overlap, the one with more aligned words stands, and of
        equal ones the one that covers more. Numbers in a notice, its versions, must all be there.
        """
        words, found = words_of(text), []
        places: dict[str, list[int]] = {word: [] for word in self.vocabulary}
        for i, word in enumerate(words):
            if word in places:
                places[word].append(i)
        for name, notice, numbers in self.notices:
            if not all(places[notice[i]] for i in numbers):
                continue
            missing = int(len(notice) * (1 - self.min_coverage) + 1e-9)
            # Of any missing + 1 words a covering alignment holds one, and it holds every number: look around the rarest.
            rarest = sorted(range(len(notice)), key=lambda i: (len(places[notice[i]]), i))[: missing + 1]
            rarest = min([rarest, *([i] for i in numbers)], key=lambda some: sum(len(places[notice[i]]) for i in some))
            if not any(places[notice[i]] for i in rarest):
                continue
            end, tried = 0, -1
            for at, i in sorted((at, i) for i in rarest for at in places[notice[i]]):
                start = max(end, at - i - missing)
                if at < end or start <= tried:
                    continue
                tried = start
                pairs = self._aligned(notice, words, start, missing)
                if len(pairs) >= self.min_coverage * len(notice) and {i for i, _ in pairs}.issuperset(numbers):
                    end = start + pairs[-1][1] + 1
                    found.append((len(pairs), len(pairs) / len(notice), name, start + pairs[0][1], end))
        kept: list[tuple[str, float, int, int]] = []
        for _, coverage, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if all(end <= s or start >= e for _, _, s, e in kept):
                kept.append((name, coverage, start, end))
        return sorted(kept, key=lambda k: k[2])


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, licenses) for each row of docs (doc_id, text).

    licenses lists every notice found, with its coverage and the words it
    spans, in text order; it is empty where there is none, as for a null text.
    Repeated rows stay as they are, each with its own result. Other columns are dropped.
    """
    scanner = LicenseScanner(notices, min_coverage)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())]))
        for batch in in_slices(batches):
            found = [[dict(zip(("license", "coverage", "first_word", "end_word"), f, strict=True)) for f in scanner.licenses(text or "")] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, licenses array<struct<license string, coverage double, first_word bigint, end_word bigint>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
