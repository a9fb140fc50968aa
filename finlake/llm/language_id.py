"""Language ID by the nearest centroid.

A text becomes a vector of its letter n-grams, weighted by TF-IDF and scaled to
length 1. Each language is described by several centroids, the middles of
clusters of its labelled texts, and a text gets the language of the centroid
with the highest cosine. A text farther from it than nearly all labelled texts
of that language is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.tables import cut_lineage, read_table
from finlake.llm.words import in_slices

UNKNOWN = "und"
#: Buckets that the n-grams of one to three bytes are hashed to.
FEATURES = 4096
CENTROIDS = 4
#: Labelled texts that a language is learned from, at most, chosen by hash.
SAMPLE = 500
#: Share of a language's labelled texts that lie beyond its reach.
BEYOND_REACH = 0.01

_WORD_SIGN = re.compile(r"[^\W\d_]")
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint32)
_PIECE = 1 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray
    idf: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, cosine, whether beyond the language's reach) by the nearest centroid for each row of log counts."""
        if not self.languages:
            return [UNKNOWN] * len(vectors), np.zeros(len(vectors)), np.ones(len(vectors), bool)
        cosines = unit(vectors * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        highest = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return [self.languages[i] for i in best], highest, highest < self.reach[best]


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter; signs such as ² and ① are none."""
    return any(found.group().isalpha() for found in _WORD_SIGN.finditer(text or ""))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def ngram_counts(text: str) -> np.ndarray:
    """log(1 + count) of each n-gram bucket over the whole text in lower case."""
    data, counts = np.frombuffer(f" {text.lower()} ".encode(), np.uint8), np.zeros(FEATURES, np.int64)
    for start in range(0, len(data), _PIECE):
        one = _LETTERS[data[start : start + _PIECE + 2]]
        two = one[:-1] * np.uint32(0x9E3779B1) + one[1:] * np.uint32(0x85EBCA6B)
        three = two[:-1] * np.uint32(0xC2B2AE35) + one[2:] * np.uint32(0x27D4EB2F)
        counts += np.bincount(two >> np.uint32(20), minlength=FEATURES) + np.bincount(three >> np.uint32(20), minlength=FEATURES)
    return np.log1p(counts).astype(np.float32)


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [ngram_counts(text).tobytes() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(vectors, pa.binary())], ["lang", "vector"])


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, total = 0, np.zeros(FEATURES, np.int64)
    for batch in batches:
        for vector in batch["vector"].to_pylist():
            rows, total = rows + 1, total + (np.frombuffer(vector, np.float32) > 0)
    yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([total.tobytes()], pa.binary())], ["rows", "total"])


def cluster(points: np.ndarray) -> np.ndarray:
    """Up to CENTROIDS middles of unit vectors, each started at the point farthest from the others."""
    chosen = [0]
    while len(chosen) < min(CENTROIDS, len(points)):
        chosen.append(int((points @ points[chosen].T).max(axis=1).argmin()))
    centroids = points[chosen]
    for _ in range(10):
        nearest = (points @ centroids.T).argmax(axis=1)
        centroids = unit(np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))]))
    return centroids


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from (text, lang, order) rows with a label and a letter.

    Takes SAMPLE rows per language, those whose `order` has the most leading
    zero bits and, among these, is smallest. Counting the rows per number of
    zeros first leaves about twice SAMPLE rows to rank, however many a
    language has; the counts, broadcast, are at most 64 for each. A language's sample is clustered in one task.
    """
    zeros = F.when(F.col("order") >= 0, 64 - F.length(F.bin("order"))).otherwise(0)
    usable = labelled.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").withColumn("zeros", zeros)
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("zeros"))) - F.col("count")
    levels = usable.groupBy("lang", "zeros").count().withColumn("above", above).where(F.col("above") < SAMPLE)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("zeros"), "order"))
    few = usable.join(F.broadcast(levels.select("lang", "zeros")), ["lang", "zeros"], "left_semi")
    sample = cut_lineage(few.withColumn("rank", rank).where(F.col("rank") <= SAMPLE).select("lang", "text").mapInArrow(_vectors, "lang string, vector binary"))
    counted = sample.mapInArrow(_document_frequencies, "rows bigint, total binary").collect()
    rows, total = sum(r["rows"] for r in counted), sum((np.frombuffer(r["total"], np.int64) for r in counted), np.zeros(FEATURES, np.int64))
    idf = np.log((1 + rows) / (1 + total)).astype(np.float32) + np.float32(1)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        points = unit(np.stack([np.frombuffer(v, np.float32) for v in group["vector"].sort_values()]) * idf)
        middles = cluster(points)
        reach = float(np.quantile((points @ middles.T).max(axis=1), BEYOND_REACH))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.tobytes() for c in middles], "reach": reach})

    found = sorted(sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, reach double").collect())
    middles = np.array([np.frombuffer(r["centroid"], np.float32) for r in found]).reshape(-1, FEATURES)
    return LanguageModel([r["lang"] for r in found], middles, np.array([r["reach"] for r in found]), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, min_cosine: float = 0.0) -> DataFrame:
    """docs (any columns and a text) with lang_pred, score, the cosine of the nearest centroid, and rejected.

    A rejected text lies beyond the reach of the language that is nearest to
    it, which lang_pred still names, unless its score is below min_cosine: then
    it is `und`. A null text and one without a letter are rejected as `und` with
    score 0. Columns of these names are replaced.
    """
    own = docs.drop("lang_pred", "score", "rejected")
    rest = [f"`{c}`" for c in own.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 500):
            texts = batch["text"].to_pylist()
            lettered = [row for row, text in enumerate(texts) if has_letter(text)]
            languages, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            if lettered:
                names, scores[lettered], rejected[lettered] = shared.value.nearest(np.stack([ngram_counts(texts[row]) for row in lettered]))
                for row, name in zip(lettered, names, strict=True):
                    languages[row] = name if scores[row] >= min_cosine else UNKNOWN
            columns = [batch["row"], batch["text"], pa.array(languages), pa.array(scores), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "text", "lang_pred", "score", "rejected"])

    packed = own.select(F.struct(*rest).alias("row"), "text")
    schema = f"row {packed.schema['row'].dataType.simpleString()}, text string, lang_pred string, score double, rejected boolean"
    return packed.mapInArrow(predict, schema).select(*("text" if c == "text" else f"row.`{c}`" for c in own.columns), "lang_pred", "score", "rejected")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from its id written as text; 0 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    labelled = docs.where(fold("doc_id", 4) != 2).select("text", "lang", F.xxhash64("doc_id").alias("order"))
    known = docs.select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    return identify_languages(known, fit_languages(labelled)).drop("text")
