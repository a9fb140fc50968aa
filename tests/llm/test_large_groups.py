"""Near copies in groups larger than one task takes, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from finlake.llm import near_duplicates

SCHEMA = "doc_id bigint, text string"


def _components(texts: list[str]) -> dict[int, int]:
    """Each text's smallest linked text, by comparing all pairs."""
    sets = [{tuple(words[k : k + 3]) for k in range(len(words) - 2)} for words in map(str.split, texts)]
    numbers = {run: n for n, run in enumerate(sorted(set().union(*sets)))}
    holds = np.zeros((len(sets), len(numbers)), dtype=np.float32)
    for i, one in enumerate(sets):
        holds[i, [numbers[run] for run in one]] = 1
    sizes, common = holds.sum(axis=1), holds @ holds.T
    linked = 100 * common >= 85 * (sizes[:, None] + sizes[None] - common)
    found: dict[int, int] = {}
    for seed in range(len(sets)):
        front = [] if seed in found else [seed]
        while front:
            at = front.pop()
            if at not in found:
                found[at] = seed
                front += np.flatnonzero(linked[at]).tolist()
    return found


def test_long_chain_is_one_component(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(4 * 6000 + 60)]
    rows = [(i, " ".join(words[4 * i : 4 * i + 60])) for i in range(6000)]  # each is linked with its two neighbours only
    rng.shuffle(rows)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).groupBy("component_id").count().collect()
    assert [tuple(row) for row in found] == [(0, 6000)]


@pytest.mark.parametrize(("group", "runs"), [(150, 4_000_000), (4096, 8000)])
def test_crowd_of_similar_texts_keeps_every_link(spark, monkeypatch, group, runs):
    monkeypatch.setattr(near_duplicates, "GROUP", group)
    monkeypatch.setattr(near_duplicates, "GROUP_RUNS", runs)
    rng = random.Random(2)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(80)]
    texts = []
    for _ in range(1200):
        words = list(common)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 6])):
            words[rng.randrange(80)] = "".join(rng.choices("abcdefgh", k=2))
        texts.append(" ".join(words))
    expected = _components(texts)
    assert 100 < len(set(expected.values())) < 1100
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {row.doc_id: row.component_id for row in found} == expected
