"""Scoring texts with a Brown class-based n-gram model.

Every word belongs to a class. The chance of a word is that of its class after
the class before it, times that of the word within its class. The exchange
algorithm finds the classes: it moves one word type after another to the class
that makes the corpus likeliest. A frequent word is a type of its own; the
others are typed by their ending, so that each word, seen or not, has a class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.language_id import fold
from finlake.llm.tables import cut_lineage, read_table
from finlake.llm.words import in_slices, words_and_endings

#: Word types: the end of a text, the most frequent words, and classes of endings for all others.
FREQUENT, ENDINGS = 1500, 1000
TYPES = 1 + FREQUENT + ENDINGS
CLASSES, SWEEPS = 64, 6
#: Words whose counts every task holds; the counts of others are joined.
KNOWN = 200_000
ADDED = 0.1


@dataclass
class ClassModel:
    """Counts of frequent words (sorted by hash), types and classes; steps[a, b] scores class b after a."""

    known: np.ndarray
    known_counts: np.ndarray
    frequent: np.ndarray
    frequent_types: np.ndarray
    classes: np.ndarray
    steps: np.ndarray
    end_count: int
    tokens: int
    distinct: int


def found_in(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the sorted table, whether it is there) of each value."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    places = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return places, table[places] == values


def _typed(texts: pa.Array, frequent: np.ndarray, frequent_types: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, their types, bounds) per piece of a text column."""
    for first, words, endings, bounds in words_and_endings(texts):
        words = words.view(np.int64)
        types = (1 + FREQUENT + endings % np.uint64(ENDINGS)).astype(np.int64)
        places, there = found_in(words, frequent)
        types[there] = frequent_types[places[there]]
        yield first, words, types, bounds


def _with_ends(values: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The values of all texts in a row, each text closed by `end`."""
    return np.insert(values, bounds[1:], end)


def _counted_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        for _, words, endings, _ in words_and_endings(batch["text"]):
            distinct, first, counts = np.unique(words.view(np.int64), return_index=True, return_counts=True)
            types = (1 + FREQUENT + endings[first] % np.uint64(ENDINGS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(types), pa.array(counts.astype(np.int64))], ["word", "type", "n"])


def exchange(pairs: np.ndarray) -> np.ndarray:
    """A class for each type from the counts of type pairs; type 0 keeps class 0 to itself."""
    totals = pairs.sum(axis=1) + pairs.sum(axis=0)
    order = [t for t in np.argsort(-totals, kind="stable") if t]
    classes = np.zeros(len(pairs), np.int64)
    classes[order] = 1 + np.arange(len(order)) % (CLASSES - 1)
    one_hot = np.eye(CLASSES)[classes]
    table = one_hot.T @ pairs @ one_hot
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(SWEEPS):
        moved = 0
        for t in order:
            if not totals[t]:
                continue
            old, itself = classes[t], pairs[t, t]
            after = np.bincount(classes, weights=pairs[t], minlength=CLASSES)
            before = np.bincount(classes, weights=pairs[:, t], minlength=CLASSES)
            after[old], before[old] = after[old] - itself, before[old] - itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            # What the likelihood gains with the type in each class: its pairs less its margins.
            cells = (gain(table + after) - gain(table)).sum(axis=1) + (gain(table.T + before) - gain(table.T)).sum(axis=1)
            corner = np.diagonal(table)
            cells += gain(corner + after + before + itself) + gain(corner) - gain(corner + after) - gain(corner + before)
            rows, columns = table.sum(axis=1) + before, table.sum(axis=0) + after
            cells -= gain(rows + after.sum() + itself) - gain(rows) + gain(columns + before.sum() + itself) - gain(columns)
            cells[0] = -np.inf
            new = int(cells.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            classes[t], moved = new, moved + (new != old)
        if not moved:
            break
    return classes


def fit_classes(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """(model, counts of all words) learned from every text; a null one counts as empty.

    What reaches the driver is bounded by KNOWN words and TYPES squared pairs.
    """
    words = cut_lineage(texts.select("text").mapInArrow(_counted_words, "word bigint, type int, n bigint").groupBy("word").agg(F.first("type").alias("type"), F.sum("n").alias("n")))
    by_count = sorted(words.groupBy("n").count().collect(), reverse=True)
    least, held = 1 << 62, 0
    for n, count in by_count:
        if held + count > KNOWN:
            break
        least, held = n, held + count
    table = words.where(F.col("n") >= least).select("word", "n").toArrow().sort_by("word")
    known, known_counts = (table[name].to_numpy() for name in ("word", "n"))
    top = known[np.lexsort((known, -known_counts))][:FREQUENT]
    places = np.argsort(top)
    frequent, frequent_types = top[places], 1 + places

    def type_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for _, _, types, bounds in _typed(batch["text"], frequent, frequent_types):
                ended = _with_ends(types, bounds, 0)
                pairs, counts = np.unique(np.concatenate([[0], ended[:-1]]) * TYPES + ended, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts.astype(np.int64))], ["pair", "n"])

    found = texts.select("text").mapInArrow(type_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(TYPES * TYPES)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(TYPES, TYPES)
    classes = exchange(pairs)

    # Room for the words of each type, and for one unseen word in each type of endings.
    rare = words.where(~F.col("word").isin(top.tolist())).groupBy("type").count().collect() if len(top) else []
    kinds = np.ones(TYPES)
    for kind, count in rare:
        kinds[kind] += count
    room = np.bincount(classes, weights=pairs.sum(axis=0) + ADDED * kinds, minlength=CLASSES)
    one_hot = np.eye(CLASSES)[classes]
    table = one_hot.T @ pairs @ one_hot
    share = room / room.sum()
    steps = np.log10((table + 5 * share) / (table.sum(axis=1, keepdims=True) + 5)) - np.log10(np.maximum(room, 1e-9))
    tokens, end_count = int(pairs.sum()), int(pairs[:, 0].sum())
    distinct = sum(count for _, count in by_count) + (end_count > 0)
    return ClassModel(known, known_counts, frequent, frequent_types, classes, steps, end_count, tokens, distinct), words


def score_texts(docs: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, base_score, score) for each row of docs (doc_id, held_out, text).

    score is the model's log10 probability of the text and base_score that of
    single words without context. A null text is empty and has its end only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        logs = np.log10(m.known_counts + ADDED)
        for batch in in_slices(batches):
            for first, hashes, types, bounds in _typed(batch["text"], m.frequent, m.frequent_types):
                n = len(bounds) - 1
                rows = np.repeat(np.arange(n), np.diff(bounds))
                classes = _with_ends(m.classes[types], bounds, m.classes[0])
                steps = m.steps[np.concatenate([[m.classes[0]], classes[:-1]]), classes]
                of = np.repeat(np.arange(n), np.diff(bounds) + 1)
                places, there = found_in(hashes, m.known)
                context = np.bincount(of, weights=steps, minlength=n)
                single = np.log10(m.end_count + ADDED) + np.bincount(rows[there], weights=logs[places[there]], minlength=n)
                known = np.bincount(rows[there], minlength=n) + (m.end_count > 0)
                # Words outside the table, each once per text, and a row for the text itself.
                order = np.lexsort((hashes[~there], rows[~there]))
                other = np.stack([rows[~there][order], hashes[~there][order]])
                new = np.concatenate([[True], (other[:, 1:] != other[:, :-1]).any(axis=0)]) if other.shape[1] else np.zeros(0, bool)
                starts = np.flatnonzero(new)
                counts = np.diff(np.append(starts, other.shape[1]))
                at = pa.array(np.concatenate([np.arange(n), other[0, starts]]) + first, pa.int64())
                sums = pa.StructArray.from_arrays([pa.array(np.diff(bounds) + 1), pa.array(known.astype(np.int64)), pa.array(context), pa.array(single), batch["held_out"].slice(first, n)], ["n_tokens", "known", "context", "single", "held_out"])
                sums = pa.concat_arrays([sums, pa.nulls(len(starts), sums.type)])
                word = np.concatenate([np.arange(n), other[1, starts]])
                arrays = [batch["row"].take(at), batch["doc_id"].take(at), pa.array(word), pa.array(np.concatenate([np.zeros(n, np.int64), counts])), sums]
                yield pa.RecordBatch.from_arrays(arrays, ["row", "doc_id", "word", "times", "sums"])

    sums = "struct<n_tokens bigint, known bigint, context double, single double, held_out boolean>"
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(scored, f"row bigint, doc_id bigint, word bigint, times bigint, sums {sums}")
    joined = parts.join(words.select("word", "n"), "word", "left")
    rare = F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED)))
    summed = joined.groupBy("row", "doc_id").agg(F.max("sums").alias("sums"), rare.alias("rare"), F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"))
    single = F.col("sums.single") + F.col("rare")
    room = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    return summed.select(
        "doc_id", "sums.held_out", "sums.n_tokens", (F.col("sums.known") + F.col("rare_known")).alias("n_known"),
        (single - F.col("sums.n_tokens") * F.lit(room)).alias("base_score"), (single + F.col("sums.context")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 10) == 0).alias("held_out"))
    model, words = fit_classes(docs.where("NOT held_out"))
    scores = score_texts(docs, model, words)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
