"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items. Documents are
read through it word by word; at each word it knows the longest run, ending
there, that some item holds. From 13 words on, or over a whole shorter item,
the run is a benchmark passage: its words are hit, and its spans can be
removed. A document of which hits cover a twentieth or more is contaminated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from finlake.llm.tables import cut_lineage, read_table
from finlake.llm.words import as_bytes, in_slices

#: Words of a benchmark passage; an item of fewer words is a passage as a whole.
WINDOW = 13
#: A document is contaminated when this many times its hit words reach its words.
COVERAGE = 20
#: Hit words in a row that are cut from a document even when they cover little of it.
LONG_SPAN = 50
#: Words of the items that one automaton holds. A larger benchmark is worked off in blocks.
BLOCK_WORDS = 200_000

#: A-Z become a-z; other ASCII characters than digits and letters become spaces.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLDED).split()


class PassageAutomaton:
    """Suffix automaton over the words of many items, with the items of each passage."""

    def __init__(self, items: dict[str, list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items.values():
            last = 0
            for word in words:
                last = self._extend(last, word)
        whole: dict[int, set[str]] = {}
        windows: dict[int, set[str]] = {}
        for item, words in items.items():
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= WINDOW:
                    windows.setdefault(self._cut(state), set()).add(item)
            if 0 < len(words) < WINDOW:
                whole.setdefault(state, set()).add(item)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        #: Per state, the passages that end with any run reaching it: (words, items).
        self.ending: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in order:
            found = self.ending[self.link[state]]
            if state in whole:
                found += ((self.length[state], frozenset(whole[state])),)
            if state in windows:
                found += ((WINDOW, frozenset(windows[state])),)
            self.ending[state] = found

    def _cut(self, state: int) -> int:
        """The state of the last WINDOW words of a run."""
        while self.length[self.link[state]] >= WINDOW:
            state = self.link[state]
        return state

    def _extend(self, last: int, word: bytes) -> int:
        after = self.next[last].get(word)
        if after is not None and self.length[after] == self.length[last] + 1:
            return after
        if after is not None:
            return self._copy(last, word, after)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            after = self.next[last][word]
            self.link[new] = after if self.length[after] == self.length[last] + 1 else self._copy(last, word, after)
        return new

    def _copy(self, last: int, word: bytes, after: int) -> int:
        """Split off the runs of `after` that are no longer than those of `last` and the word."""
        copy = self._state(dict(self.next[after]), self.length[last] + 1, self.link[after])
        self.link[after] = copy
        while last >= 0 and self.next[last].get(word) == after:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def passages(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """(spans of hit words, from and up to; items whose passages occur)."""
        following, link, length, ending = self.next, self.link, self.length, self.ending
        spans, items, state, matched = [], set(), 0, 0
        for at, word in enumerate(words, 1):
            after = following[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = following[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            for size, names in ending[state]:
                if size <= matched:
                    items |= names
                    start = at - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, at])
        return spans, items


def _blocks(items: DataFrame) -> Iterator[dict[str, list[bytes]]]:
    """The benchmark, item by item, in blocks of bounded size."""
    block, size = {}, 0
    for row in items.toLocalIterator():
        words = words_of((row["text"] or "").encode())
        name = row["item_id"]
        while name in block and block[name] != words:  # another text under the same id
            yield block
            block, size = {}, 0
        if words:
            block[name], size = words, size + len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = {}, 0
    if block:
        yield block


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs with hit_spans, the words [from, up to) inside benchmark passages, hit_items and n_words.

    docs has a text, benchmark item_id and text. Each block of the benchmark
    takes one pass over the documents. A null text has no words, and an item
    without words or without a text has no passage. Repeated rows each get a
    row; columns of docs with the added names are replaced.
    """
    own = docs.drop("hit_spans", "hit_items", "n_words")
    row = F.struct(*(f"`{c}`" for c in own.columns if c != "text")).alias("row")
    found = own.select(row, "text", F.lit(None).cast("array<array<bigint>>").alias("hit_spans"), F.lit(None).cast("array<string>").alias("hit_items"))
    schema = StructType([found.schema["row"], found.schema["text"], StructField("hit_spans", ArrayType(ArrayType(LongType()))), StructField("hit_items", ArrayType(StringType())), StructField("n_words", LongType())])
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL")
    blocks = _blocks(items)
    block, after = next(blocks, {}), next(blocks, None)
    while True:
        found = found.select("row", "text", "hit_spans", "hit_items").mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(PassageAutomaton(block))), schema)
        if after is None:
            return found.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in own.columns), "hit_spans", "hit_items", "n_words")
        found = cut_lineage(found)  # one automaton in a task's memory at a time
        block, after = after, next(blocks, None)


def _scan(automaton):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = automaton.value.passages
        for batch in in_slices(batches):
            spans, items, sizes = [], [], []
            for text, before, known in zip(as_bytes(batch["text"]), batch["hit_spans"], batch["hit_items"], strict=True):
                words = words_of(text.as_py())
                own, names = passages(words)
                spans.append(_merged(own + (before.as_py() or [])))
                items.append(sorted(names.union(known.as_py() or [])))
                sizes.append(len(words))
            arrays = [batch["row"], batch["text"], pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string())), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "text", "hit_spans", "hit_items", "n_words"])

    return scan


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs with n_words, n_hit, hit_items, hit_spans and contaminated."""
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, span: total + span[1] - span[0])
    found = find_passages(docs, benchmark).withColumn("n_hit", n_hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (COVERAGE * F.col("n_hit") >= F.col("n_words")))


def without_spans(text: str, spans: list[list[int]]) -> str:
    """The text without the words of each span and what stands between them."""
    raw = text.encode()
    folded, position, places = raw.translate(_FOLDED), 0, []
    for word in folded.split():
        start = folded.index(word, position)
        position = start + len(word)
        places.append((start, position))
    at, kept = 0, []
    for start, stop in spans:
        kept.append(raw[at : places[start][0]])
        at = places[stop - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = batch["text"].to_pylist()
        for row, spans in enumerate(batch["hit_spans"]):
            if long := [span for span in spans.as_py() if span[1] - span[0] >= LONG_SPAN]:
                texts[row] = without_spans(texts[row], long)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])


def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without contaminated documents, and the others without long benchmark passages."""
    clean = decontaminate(docs, benchmark).where("NOT contaminated")
    row = clean.select(F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("row"), "text", "hit_spans")
    cut = row.mapInArrow(_cut, StructType([row.schema["row"], row.schema["text"]]))
    return cut.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hits and items found in every document, with the verdict on contamination."""
    found = decontaminate(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    names = F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("bigint").alias("n_items"), names, "contaminated")
