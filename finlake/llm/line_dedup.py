"""Line dedup: remove passages that an earlier document already holds.

Consecutive lines are hashed in overlapping windows of three. A window seen
before, in a document of smaller id or further up in the same one, is
repeated, and the lines that repeated windows cover are removed. Many texts
hold a whole paragraph on one line, so a line also ends after a sentence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from finlake.llm.tables import read_table
from finlake.llm.words import as_bytes, in_slices, runs_of_three

WINDOW = 3
#: A line ends after each of these.
_ENDS = ["\n", ". ", "! ", "? ", "。", "！", "？"]
#: A byte that no UTF-8 text holds.
_CUT = b"\xff"
#: Documents without an id come last.
_NO_ID = 2**63 - 1


def lines_of(text: bytes) -> list[bytes]:
    """The text in lines and sentences, which joined give the text again."""
    for end in _ENDS:
        text = text.replace(end.encode(), end.encode() + _CUT)
    return text.split(_CUT)


def windows_of(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(indexes of the lines with a word, hash of the window that starts at each of them)."""
    worded = [i for i, line in enumerate(lines) if not line.isspace() and line]
    hashes = np.array([xxhash.xxh3_64_intdigest(lines[i].strip()) for i in worded], dtype=np.uint64)
    return np.array(worded, dtype=np.int64), runs_of_three(hashes).view(np.int64)


def covered_lines(n_lines: int, worded: np.ndarray, windows: np.ndarray, repeated: Iterable[int]) -> np.ndarray:
    """Which lines lie in a window that is in `repeated` or stands further up in the same text."""
    again = np.isin(windows, np.fromiter(repeated, dtype=np.int64))
    first = np.unique(windows, return_index=True)[1]
    own = np.ones(len(windows), dtype=bool)
    own[first] = False
    covered = np.zeros(n_lines, dtype=bool)
    for start in np.flatnonzero(again | own):
        covered[worded[start : start + WINDOW]] = True
    return covered


def _window_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = [np.unique(windows_of(lines_of(text.as_py()))[1]) for text in as_bytes(batch["text"])]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        at = np.repeat(batch["at"].to_numpy(), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.concatenate([np.empty(0, np.int64), *found]))], ["at", "window"])


def _without_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts, counts = batch["text"].to_pylist(), []
        for row, repeated in enumerate(batch["repeated"]):
            lines = lines_of((texts[row] or "").encode())
            covered = covered_lines(len(lines), *windows_of(lines), repeated.as_py() or [])
            removed = int(covered.sum())
            if removed:
                texts[row] = b"".join(line for line, gone in zip(lines, covered, strict=True) if not gone).decode()
            counts.append((len(lines), removed))
        n_lines, n_removed = (pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string()), n_lines, n_removed], ["row", "text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that earlier windows of three lines already hold.

    docs has doc_id and text. The text loses its repeated lines; n_lines and
    n_removed are added, replacing columns of those names. The first occurrence
    by doc_id and position stays. Lines without a word are in no window and
    stay; a text of one or two lines is one window. Rows that share a doc_id
    count as one document and lose no line to one another, as do rows without
    an id, which come last. A null text stays null.
    """
    own = docs.drop("n_lines", "n_removed")
    placed = own.select(F.struct(*(f"`{c}`" for c in own.columns if c != "text")).alias("row"), "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("at"))
    seen = placed.select("at", "text").mapInArrow(_window_rows, "at bigint, window bigint")
    first = seen.groupBy("window").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    later = seen.join(first, "window").where("at > first").groupBy("at").agg(F.collect_set("window").alias("repeated"))
    schema = StructType([placed.schema["row"], placed.schema["text"], StructField("n_lines", LongType()), StructField("n_removed", LongType())])
    kept = placed.join(later, "at", "left").select("row", "text", "repeated").mapInArrow(_without_repeats, schema)
    return kept.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in own.columns), "n_lines", "n_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the text left after line dedup and the number of lines removed."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
