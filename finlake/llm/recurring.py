"""Parts that recur across the documents of one site: page templates, notices, repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sites of up to this many rows are broadcast; more are joined by a shuffle.
BROADCAST_SITES = 20_000


def recurring_parts(parts: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """Per site, the hashes of the parts found in many of its documents.

    parts: (site, part, identity), a row for each part of each document and
    one with part 0 for the document itself. Documents of equal identity count
    once, so that exact copies of a document do not turn its contents into template.
    Returns (site, recurring array<bigint>) for sites that have any; a part
    recurs when at least `min_documents` documents and more than `min_share`
    of the site's documents hold it, which bounds the array by the parts that
    one document has on average, divided by the share. A null site is one site.
    """
    counted = parts.distinct().groupBy("site", "part").agg(F.count("*").alias("documents"))
    frequent = counted.where(F.col("documents") >= min_documents)
    totals = frequent.where("part = 0").select(F.col("site").alias("of_site"), F.col("documents").alias("all_documents"))
    return (
        frequent.where("part != 0")
        .join(totals, F.col("site").eqNullSafe(F.col("of_site")))
        .where(F.col("documents") > min_share * F.col("all_documents"))
        .groupBy("site")
        .agg(F.collect_list("part").alias("recurring"))
    )
