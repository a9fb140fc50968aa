"""Words of whole texts as arrays of 64-bit hashes, batch by batch.

A word is a run of bytes that are not ASCII white space; A-Z count as a-z.
Hashing runs over the bytes of many texts at once, so that millions of words
take no Python step each. Long columns are worked off in pieces of bounded
size, and a text longer than a piece gets a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
ENDING = 4

_random = np.random.default_rng(20240501)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = _random.integers(1, 1 << 63, 3, dtype=np.uint64) | np.uint64(1)
_powers = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(base: int, length: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, `length` of them at least."""
    if len(_powers.get(base, ())) < length:
        table = np.full(max(length, PIECE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:length]


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches cut small, so that few texts at a time stand in a task's memory as Python objects."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def as_bytes(texts: pa.Array) -> pa.Array:
    """UTF-8 bytes of a text column; null counts as empty."""
    return texts.fill_null("").cast(pa.binary())


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, bounds) per piece of a text column.

    The words of row `first + r` are hashes[bounds[r]:bounds[r + 1]]. A null
    text has no words.
    """
    for first, hashes, _, bounds in words_and_endings(texts):
        yield first, hashes, bounds


def words_and_endings(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """As hashed_words, with a hash of each word's last ENDING bytes after its own."""
    column = as_bytes(texts)
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    everything = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE_BYTES, "right")) - 1)
        offsets = ends[first : last + 1] - ends[first]
        yield first, *_hash_piece(everything[ends[first] : ends[last]], offsets)
        first = last


def _hash_piece(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IN_WORD[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0], edge[-1] = inside[0], inside[-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])  # two texts that touch within a word
    marks = np.flatnonzero(edge)
    if len(cuts):
        marks = np.sort(np.concatenate([marks, cuts, cuts]))
    starts, stops = marks[::2], marks[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    back = _power_table(_INVERSE, len(data))
    tails = np.maximum(starts, stops - ENDING)
    hashes, endings = (mixed((sums[stops] - sums[at]) * back[at]) for at in (starts, tails))
    return hashes, endings, np.searchsorted(starts, offsets)


def runs_of_three(hashes: np.ndarray) -> np.ndarray:
    """A hash for each three consecutive elements; fewer elements form one run, none form none."""
    if len(hashes) >= 3:
        return mixed(hashes[:-2] * _PLACES[0] + hashes[1:-1] * _PLACES[1] + hashes[2:] * _PLACES[2])
    if len(hashes):
        return mixed((hashes * _PLACES[: len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes)))
    return hashes
