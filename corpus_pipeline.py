"""The training corpus from raw documents, stage by stage.

Every stage takes all documents that the stage before it kept and returns
those it keeps, with the columns of `documents`; the last one returns the mix,
where a document may stand several times. Each result is written as Parquet to
the session's shared checkpoint folder and read again, so that no stage
computes an earlier one anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.decontamination import remove_contamination
from finlake.llm.line_dedup import remove_repeated_lines
from finlake.llm.near_duplicates import drop_near_duplicates
from finlake.llm.quality_rules import apply_quality_rules
from finlake.llm.source_mix import mix_sources
from finlake.llm.tables import read_table, shared_folder


#: The columns that stages work with; all others travel together in one column, so that no stage can touch them.
OWN = ("doc_id", "text", "source")


def _packed(docs: DataFrame) -> DataFrame:
    return docs.select(*OWN, F.struct(F.lit(0).alias("_"), *(f"`{c}`" for c in docs.columns if c not in OWN)).alias("others"))


def _unpacked(result: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of docs, with n_chars, where there is one, counted anew, and added ones that docs does not have."""
    values = {"n_chars": F.length("text").cast("bigint"), **{c: F.col(c) for c in OWN}}
    columns = [values.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns]
    return result.select(*columns, *(c for c in added if c not in docs.columns))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that their source repeats."""
    return _unpacked(apply_quality_rules(_packed(docs)).where("kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; one of which nothing is left goes."""
    left = remove_repeated_lines(_packed(docs)).where(r"n_removed = 0 OR text RLIKE '\\S'")
    return _unpacked(left, docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no more than traces of the benchmark."""
    return _unpacked(remove_contamination(_packed(docs), read_table(spark, sf_dir, "benchmark")), docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources, a row for every copy of a document."""
    return _unpacked(mix_sources(_packed(docs)), docs, "copy")


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("source mix", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder and return the mix."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
