"""License notices: alignment against plain recomputation, versions, neighbours and odd rows."""

from __future__ import annotations

import random

import pytest

from finlake.llm import license_scan

SCANNER = license_scan.LicenseScanner(license_scan.NOTICES, license_scan.MIN_COVERAGE)


def _names(text: str) -> list[str]:
    return [name for name, *_ in SCANNER.licenses(text)]


def _longest_common(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_alignment_of_distinct_words_is_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        notice = [str(i) for i in rng.sample(range(30), rng.randint(0, 15))]
        text = [str(i) for i in rng.sample(range(30), rng.randint(0, 25))]
        pairs = license_scan.align(notice, text)
        assert all(notice[i] == text[j] for i, j in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:], strict=False))
        assert len(pairs) == _longest_common(notice, text)


@pytest.mark.parametrize("name, notice", license_scan.NOTICES)
def test_each_notice_is_found_alone_and_next_to_itself(name, notice):
    assert _names(notice) == [name]
    assert _names(f"before it {notice} {notice} {notice} after it") == [name] * 3


def test_versions_match_exactly():
    assert _names("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert _names("Licensed under the Apache License, Version 1.1.") == ["Apache-1.1"]
    assert _names("Licensed under the Apache License, Version 7.") == []
    assert _names("This work is licensed under the GNU General Public License, version 3.0") == ["GPL-3.0"]


def test_edited_notices_are_found():
    rng = random.Random(6)
    for name, notice in license_scan.NOTICES:
        words = notice.split()
        plain = [i for i, word in enumerate(words) if not any(c.isdigit() for c in word)]
        if len(words) < 40:
            continue
        for at in rng.sample(plain, len(words) // 20):
            words[at] = "edited"
        assert _names(f"some text {' '.join(words)} more text") == [name]


def test_every_row_gets_its_licenses(spark):
    notice = "Released under the MIT License."
    texts = [notice, notice, None, "", "word " * 50_000 + notice, "no license"]
    docs = spark.createDataFrame([(i // 2, text, "own") for i, text in enumerate(texts)], "doc_id bigint, text string, licenses string")
    found = [(r.doc_id, [x.license for x in r.licenses]) for r in license_scan.scan_licenses(docs).collect()]
    assert sorted(found) == [(0, ["MIT"]), (0, ["MIT"]), (1, []), (1, []), (2, []), (2, ["MIT"])]
    assert license_scan.scan_licenses(docs.limit(0)).collect() == []
