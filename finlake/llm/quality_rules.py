"""Quality rules: reject short or repetitive documents and those made of lines that their site repeats.

A line that many documents of one host hold is boilerplate: navigation, a
notice, a signature. Hashed lines are counted per host over distinct
documents, lines above the limit are removed, and a document that loses most
of its words that way is rejected, as is one that fails the rules on its own
text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from finlake.llm.recurring import BROADCAST_SITES, recurring_parts
from finlake.llm.tables import broadcast_if_small, read_table
from finlake.llm.words import as_bytes, in_slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate from this many distinct documents of a host on, and above this share of them.
LINE_DOCUMENTS = 10
LINE_SHARE = 0.05
#: A document is depleted when boilerplate lines hold more than this share of its words.
DEPLETED_SHARE = 0.7

_SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\r\x0b\x0c"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_words"]


def line_hash(words: list[bytes]) -> int:
    """Hash of a line's words in lower case, whatever white space and digits separate them; never 0."""
    return xxhash.xxh3_64_intdigest(re.sub(rb"\d+", b"0", b" ".join(words).lower())) // 2 or 1


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def duplicate_lines(lines: list[bytes]) -> int:
    """Lines with a word that equal an earlier line."""
    worded = [line for line in lines if line.split()]
    return len(worded) - len(set(worded))


def _line_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(site, part, identity) of each document's distinct lines, and part 0 for the document itself.

    The identity is a hash of the text, so that only exact copies count as one document.
    """
    for batch in in_slices(batches):
        rows, parts, identities = [], [], []
        for row, text in enumerate(as_bytes(batch["text"])):
            raw = text.as_py()
            lines = {line_hash(words) for line in raw.split(b"\n") if (words := line.split())} | {0}
            rows += [row] * len(lines)
            parts += lines
            identities += [xxhash.xxh3_64_intdigest(raw) // 2] * len(lines)
        yield pa.RecordBatch.from_arrays([batch["site"].take(pa.array(rows, pa.int64())), pa.array(parts, pa.int64()), pa.array(identities, pa.int64())], ["site", "part", "identity"])


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its measures, the words that recurring lines held and the text without these lines."""
    for batch in in_slices(batches):
        texts, found = batch["text"].to_pylist(), []
        for row, recurring in enumerate(batch["recurring"].to_pylist()):
            text = texts[row] or ""
            raw, removed = text.encode(), 0
            words, lines = raw.split(), raw.split(b"\n")
            if recurring:
                known, left = set(recurring), []
                for line in lines:
                    if (own := line.split()) and line_hash(own) in known:
                        removed += len(own)
                    else:
                        left.append(line)
                if removed:
                    texts[row] = b"\n".join(left).decode()
            chars = len(text) - sum(map(text.count, _SPACE))
            found.append((len(words), chars, sum(map(text.count, _SYMBOLS)), duplicate_lines(lines), repeated_words(words), removed))
        measures = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)] or [pa.array([], pa.int64())] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string()), *measures], ["row", "text", *MEASURES])


def apply_quality_rules(docs: DataFrame, site: str = "source") -> DataFrame:
    """Every document with its measures, the verdict and, as its text, what is left of it.

    docs has doc_id, text and the column that tells a document's host. Adds
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, removed_words,
    base_failed and kept, replacing columns of these names; the measures are of
    the whole text. A null or empty text has no words and fails. Documents
    without a site form one site. Repeated rows each get a row.
    """
    own = docs.drop(*MEASURES, "base_failed", "kept")
    placed = own.select(F.struct(*(f"`{c}`" for c in own.columns if c != "text")).alias("row"), "text", F.col(site).cast("string").alias("site"))
    lines = placed.select("site", "text").mapInArrow(_line_rows, "site string, part bigint, identity bigint")
    recurring = broadcast_if_small(recurring_parts(lines, LINE_DOCUMENTS, LINE_SHARE), BROADCAST_SITES)
    joined = placed.join(recurring.withColumnRenamed("site", "of_site"), F.col("site").eqNullSafe(F.col("of_site")), "left")
    schema = StructType([placed.schema["row"], placed.schema["text"], *(StructField(name, LongType()) for name in MEASURES)])
    measured = joined.select("row", "text", "recurring").mapInArrow(_measured, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.col("removed_words") > DEPLETED_SHARE * F.col("n_words")
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in own.columns]
    return measured.select(*columns, *MEASURES, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with the source as its host."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source", "removed_words")
