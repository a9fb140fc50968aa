"""Periodic runs of words, found in a grammar that Re-Pair builds for each text.

Re-Pair replaces repeated pairs of neighbouring symbols by new symbols until no
pair repeats, so a text becomes a tree of rules. Every run of words crosses the
middle of exactly one lowest node that holds it whole. The runs across a rule's
middle are the same wherever the rule was applied: they are looked for once and
carried over to all its places, and those that only show a part of a longer run
merge with it. What no rule covers, the start of the grammar, is halved down to
single symbols and treated alike.

The texts of a batch are worked off together, each with symbols of its own, so
that numpy does a step for thousands of short texts at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.words import as_bytes, mixed

#: A run repeats its period this many times and has this many words at least.
MIN_EXPONENT, MIN_WORDS = 4, 6
#: Texts are taken together up to these limits; a longer text is taken alone.
PIECE_TEXTS, PIECE_WORDS = 1000, 1 << 18
#: Possible periods that are looked at together.
_PERIODS = 1 << 20
_SYMBOLS = 1 << 31


def _highest(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, those of highest rank; in a stretch of equal ones, every other.

    at holds the places of the pairs in ascending order; pairs overlap if their
    places are neighbours.
    """
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(rank) != 0)]))
    ends = np.append(starts[1:], len(at)) - 1
    padded_at, padded_rank = np.concatenate([[-9], at, [-9]]), np.concatenate([[0], rank, [0]])
    before = np.where(padded_at[starts] == at[starts] - 1, padded_rank[starts], -1)
    after = np.where(padded_at[ends + 2] == at[ends] + 1, padded_rank[ends + 2], -1)
    highest = (rank[starts] > before) & (rank[starts] > after)
    stretch = np.repeat(np.arange(len(starts)), ends - starts + 1)
    return highest[stretch] & ((at - at[starts][stretch]) % 2 == 0)


def re_pair(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """(rule, start, middle, stop) for each place where a rule was applied.

    words numbers the words of all texts, no two texts sharing a number; texts
    tells each word's text. Each step replaces all pairs at once that are more
    frequent than those they overlap. A pair that stands once never repeats
    later, so symbols without a repeated pair are left behind.
    """
    symbol, start, stop = words.copy(), np.arange(len(words)), np.arange(1, len(words) + 1)
    open_end = np.append(texts[1:] == texts[:-1], False)  # whether the pair with the next symbol may repeat
    applied, fresh = [np.empty((4, 0), np.int64)], int(words.max(initial=0)) + 1
    while True:
        at = np.flatnonzero(open_end)
        pairs, name, counts = np.unique(symbol[at] * _SYMBOLS + symbol[at + 1], return_inverse=True, return_counts=True)
        repeats = counts[name] > 1
        open_end[at[~repeats]] = False
        at, name = at[repeats], name[repeats]
        if not len(at):
            return np.concatenate(applied, axis=1)
        shuffled = (mixed(np.arange(len(pairs), dtype=np.uint64)) >> np.uint64(24)).astype(np.int64)
        taken = _highest(at, (np.minimum(counts, 1 << 22)[name] << 40) + shuffled[name])
        first, rule = at[taken], fresh + name[taken]
        applied.append(np.stack([rule, start[first], start[first + 1], stop[first + 1]]))
        symbol[first], stop[first], open_end[first] = rule, stop[first + 1], open_end[first + 1]
        fresh += len(pairs)
        symbol, start, stop, open_end = (np.delete(x, first + 1) for x in (symbol, start, stop, open_end))
        beside = open_end | np.concatenate([[False], open_end[:-1]])
        symbol, start, stop, open_end = (x[beside] for x in (symbol, start, stop, open_end))


def start_nodes(bounds: np.ndarray, texts: np.ndarray, middles: np.ndarray) -> np.ndarray:
    """(start, middle, stop) of the nodes above the symbols that no rule took up, in each text a balanced tree."""
    begins = np.ones(len(texts), dtype=bool)
    begins[middles] = False
    at = np.flatnonzero(begins)
    first, last = (np.searchsorted(at, bounds[texts[at] + side]) for side in (0, 1))
    place = np.arange(len(at)) - first
    reach = place & -place
    left, right = np.arange(len(at)) - reach, np.arange(len(at)) + reach
    stop = np.where(right < last, np.append(at, 0)[np.minimum(right, len(at))], bounds[texts[at] + 1])
    return np.stack([at[left], at, stop])[:, place > 0]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, value) for the numbers starts[i], starts[i] + 1, ... of each i, sizes[i] of them."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]


def _possible_periods(words: np.ndarray, pairs: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(node, place, period) in blocks, where a run may cross a node's middle with the words at place and place + period equal.

    A run has two periods on one side of the middle at least, so the two words
    around the middle stand there again one period away. Some more words are
    compared before a period is worth a closer look.
    """
    order = np.argsort(pairs, kind="stable")
    sorted_places = pairs[order] * len(words) + order
    start, middle, stop = nodes
    own, longest = middle - 1, (stop - start) // MIN_EXPONENT
    line = pairs[own] * len(words)
    low = np.searchsorted(sorted_places, line + np.maximum(own - longest, start))
    high = np.searchsorted(sorted_places, line + np.minimum(own + longest, stop - 2), "right")
    sizes = high - low
    blocks = np.cumsum(sizes) // _PERIODS
    for block in np.unique(blocks[sizes > 1]):
        nodes_here = np.flatnonzero((blocks == block) & (sizes > 1))
        owner, rank = _ranges(low[nodes_here], sizes[nodes_here])
        node, other = nodes_here[owner], order[rank]
        node, other = node[other != own[node]], other[other != own[node]]
        period = np.abs(other - own[node])
        inward = np.where(other > own[node], 1, -1)  # towards the side with two periods
        for part in (0.5, 0.25, 0.75, 1, 0.1, 0.9):
            at = own[node] + inward * (part * (period - 1)).astype(np.int64)
            beyond = at + inward * period
            inside = (beyond >= start[node]) & (beyond < stop[node])
            same = inside & (words[at] == words[np.where(inside, beyond, 0)])
            node, other, period, inward = (x[same] for x in (node, other, period, inward))
        yield node, np.minimum(other, own[node]), period


def _equal_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading elements are equal."""
    size, done, most = 64, 0, min(len(one), len(other))
    while done < most:
        differ = np.flatnonzero(one[done : min(done + size, most)] != other[done : min(done + size, most)])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, 2 * size
    return most


def runs_across(words: np.ndarray, pairs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """(node, start, stop, period) of the runs across the middles of nodes, as far as the nodes reach."""
    found = []
    for node, place, period in _possible_periods(words, pairs, nodes):
        order = np.lexsort((period, node))
        node, place, period = node[order], place[order], period[order]
        firsts = np.flatnonzero(np.diff(node, prepend=-1, append=-1))
        for first, last in pairwise(firsts):
            low, middle, high = nodes[:, node[first]]
            places, left, smaller = place[first:last], period[first:last], set()
            while len(left):
                at, size = int(places[0]), int(left[0])
                start = at - _equal_ahead(words[low:at][::-1], words[low + size : at + size][::-1])
                stop = at + size + _equal_ahead(words[at:high], words[at + size : high])
                rest = np.arange(len(left)) > 0
                if stop - start >= MIN_EXPONENT * size and (start, stop) not in smaller:
                    smaller.add((start, stop))
                    if stop - start >= MIN_WORDS:
                        found.append((node[first], start, stop, size))
                    # A multiple of this period gives the same run again where the run holds both periods on the side looked at.
                    shared_from = np.where(places == middle - 1, places, places + 2 - size)
                    rest &= (left % size != 0) | (shared_from < start) | (shared_from + left + size > stop)
                places, left = places[rest], left[rest]
    return np.array(found, dtype=np.int64).reshape(-1, 4).T


def merged(start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> np.ndarray:
    """(start, stop, period) of the longest runs; runs of one period that share a period's words are one."""
    order = np.lexsort((start, period))
    start, stop, period = start[order], stop[order], period[order]
    group = np.cumsum(np.diff(period, prepend=-1) != 0) * (int(stop.max(initial=0)) + 1)
    reached = np.maximum.accumulate(stop + group) - group
    new = np.ones(len(start), dtype=bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > reached[:-1] - period[1:])
    last = np.append(np.flatnonzero(new)[1:], len(start)) - 1 if len(start) else new.nonzero()[0]
    whole = np.stack([start[new], reached[last], period[new]])
    return whole[:, np.lexsort((whole[2], whole[0]))]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(start, stop, period) of all runs in the texts words[bounds[i]:bounds[i + 1]], by start, then period."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    own = texts * (int(words.max(initial=0)) + 1) + words
    rules = re_pair(own, texts)
    _, shown, rule = np.unique(rules[0], return_index=True, return_inverse=True)
    nodes = np.concatenate([rules[1:, shown], start_nodes(bounds, texts, rules[2])], axis=1)
    _, pairs, counts = np.unique(own[:-1] * _SYMBOLS + own[1:], return_inverse=True, return_counts=True)
    wide = np.flatnonzero((nodes[2] - nodes[0] >= MIN_WORDS) & (np.append(counts[pairs], 0)[nodes[1] - 1] >= MIN_EXPONENT - 1))
    node, start, stop, period = runs_across(own, pairs, nodes[:, wide])
    node = wide[node]

    by_rule = np.argsort(rule, kind="stable")
    places = np.searchsorted(rule[by_rule], np.arange(len(shown) + 1))
    of_rule = node < len(shown)
    node_of_rule = node[of_rule]
    run, place = _ranges(places[node_of_rule], places[node_of_rule + 1] - places[node_of_rule])
    moved = rules[1, by_rule[place]] - nodes[0, node_of_rule[run]]
    everywhere = [np.concatenate([x[of_rule][run] + by, x[~of_rule]]) for x, by in ((start, moved), (stop, moved), (period, 0))]
    return merged(*everywhere)


def _pieces(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """(first row, words of each text) of texts that are taken together."""
    first, held, size = 0, [], 0
    for row, text in enumerate(as_bytes(texts)):
        words = text.as_py().split()
        if held and (len(held) == PIECE_TEXTS or size + len(words) > PIECE_WORDS):
            yield first, held
            first, held, size = row, [], 0
        held.append(words)
        size += len(words)
    if held:
        yield first, held


def _with_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in _pieces(batch["text"]):
            numbers = defaultdict(count().__next__)
            words = np.array([numbers[word] for text in texts for word in text], dtype=np.int64)
            bounds = np.cumsum([0, *map(len, texts)])
            runs: list[list[dict]] = [[] for _ in texts]
            dropped = np.zeros(len(words) + 1, dtype=np.int64)
            for start, stop, period in find_runs(words, bounds).T.tolist():
                text = int(np.searchsorted(bounds, start, "right")) - 1
                runs[text].append({"start": start - int(bounds[text]), "length": stop - start, "period": period})
                dropped[start + period] += 1
                dropped[stop] -= 1
            dropped = np.cumsum(dropped) > 0
            left = [
                b" ".join(word for word, gone in zip(text, dropped[bounds[i] : bounds[i + 1]], strict=True) if not gone) if runs[i] else b" ".join(text)
                for i, text in enumerate(texts)
            ]
            columns = [pa.array(map(len, texts), pa.int64()), pa.array(runs, _RUNS), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), *columns], ["doc_id", "n_words", "runs", "collapsed"])


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of docs (doc_id, text).

    Words are separated by ASCII white space and compared as they are. runs
    lists every run by start, then period: a stretch of words that repeats its
    smallest period MIN_EXPONENT times at least, has MIN_WORDS words at least
    and cannot be extended; start is the number of its first word, from 0.
    collapsed is the text without the repetitions, its words joined by a space:
    of every run, the first period stays. A null or empty text has no words, no
    runs and an empty collapsed text. Repeated rows each get a row; other
    columns are not used.
    """
    return docs.select("doc_id", "text").mapInArrow(_with_runs, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For every row of docs, its runs in figures: how many, the longest one, and hashes of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period; a
    text without runs has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))

    found = periodic_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
