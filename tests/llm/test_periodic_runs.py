"""Periodic runs against a plain search over all periods, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from finlake.llm.periodic_runs import find_runs, periodic_runs, run_report

COLUMNS = "doc_id bigint, text string, runs string, n_words string"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, trying every period on the whole text."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _text(rng: random.Random) -> list[int]:
    size, kinds = rng.choice([0, 1, 5, 6, 7, 20, 60, 150]), rng.choice([1, 2, 3, 5, 50])
    words = [rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randrange(4) if size > 8 else 0):
        start = rng.randrange(size)
        period, length = rng.randint(1, (size - start) // 3 + 1), rng.randint(1, size - start)
        words[start : start + length] = [words[start + i % period] for i in range(length)]
    return words


def test_runs_equal_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        texts = [_text(rng) for _ in range(rng.choice([1, 3, 8]))]
        bounds = np.cumsum([0, *map(len, texts)])
        found = find_runs(np.array([w for text in texts for w in text], dtype=np.int64), bounds).T.tolist()
        expected = [(start + at, start + at + length, period) for text, at in zip(texts, bounds[:-1].tolist(), strict=True) for start, length, period in plain_runs(text)]
        assert list(map(tuple, found)) == expected


def test_long_periodic_texts():
    unit = list(range(5000))
    words = np.array([7] * 50_000 + unit * 6 + [1, 2] * 30_000)
    assert find_runs(words, np.array([0, len(words)])).T.tolist() == [[0, 50_000, 1], [50_000, 80_000, 5000], [80_000, 140_000, 2]]


def test_every_row_gets_its_runs_and_text(spark):
    texts = [None, "", " \n\t", "one", "go go go go go", "Go go go go go go go", "so\x0bwe\x0csing so we sing so we sing so we sing\xa0on", "a b " * 40_000, "é ß é ß é ß é ß x x x x x x"]
    rows = [*enumerate(texts), (None, texts[6]), (6, texts[6]), (6, texts[8])]
    docs = spark.createDataFrame([(i, text, "old", "old") for i, text in rows], COLUMNS)
    found, report = periodic_runs(docs).collect(), run_report(docs).collect()
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    for (_, text), row, figures in zip(rows, found, report, strict=True):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 80_000, 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs and row.collapsed == left
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(figures)[1:5] == (len(runs), *longest)
        assert figures.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert figures.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest() and figures.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_no_documents(spark):
    assert run_report(spark.createDataFrame([], COLUMNS)).collect() == []
