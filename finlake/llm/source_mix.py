"""Mixing sources to target weights.

The words of each source are counted, a budget is shared among the sources by
weight, and each source gets the repetition rate that brings it to its share.
A document is emitted floor(rate) times, and once more with the probability of
the rest, drawn from a hash of the document, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.tables import broadcast_if_small, read_table

#: Weights of the sources in order of their names, repeating; a missing name comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most often a source is repeated.
BUDGET = 1.5
MAX_RATE = 2.0
#: Sources that are broadcast to the documents; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000

_SEED = 17


def word_count(text: str) -> Column:
    """Runs of characters that are not ASCII white space; none in a null text."""
    spaces = " \t\n\x0b\x0c\r"
    spaced = F.translate(text, spaces, " " * len(spaces))
    return F.coalesce(F.size(F.filter(F.split(spaced, " +"), lambda word: word != "")), F.lit(0)).cast("bigint")


def source_rates(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target, rate) from (source, size) rows of documents.

    A source's target is its weight's share of the budget, up to MAX_RATE times
    its size; what is left over goes to the others by weight. The sources that
    reach their limit are the first ones in order of limit / weight, so running
    sums over that order give the share per weight of the rest at once. There
    is one row per source here, however many documents.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
        .withColumn("most", MAX_RATE * F.col("source_size"))
    )
    left = F.sum("source_size").over(everything) * BUDGET - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = ranked.withColumn("level", left / weight_left)
    # The level rises up to the first source that stays below its limit and falls after it.
    target = F.least(F.col("most"), F.max("level").over(everything) * F.col("weight"))
    with_target = shared.withColumn("target", target)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return with_target.select("source", "source_size", "target", rate.alias("rate"))


def plan_mix(docs: DataFrame) -> DataFrame:
    """docs with size, source_size, target and copies, how often the mix takes each document.

    docs has doc_id, text and source; columns with the added names are
    replaced. Documents without a source form one. A null or empty text has
    size 0. The draw of a document depends on its doc_id and text alone, so
    repeated rows are taken equally often.
    """
    own = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count("text"))
    rates = broadcast_if_small(source_rates(own.select("source", "size")).withColumnRenamed("source", "of_source"), BROADCAST_SOURCES)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(_SEED), "doc_id", "text"), 11) / F.lit(2.0**53)
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("bigint")
    joined = own.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
    return joined.withColumn("copies", copies).drop("of_source", "rate")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: a row for every copy, with copy numbered from 1; other columns as in docs."""
    columns = [f"`{c}`" for c in docs.columns if c != "copy"]
    taken = plan_mix(docs).where("copies > 0")
    return taken.select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its size, its source's size and target, and the words that the mix takes from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
