"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm.tables import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node reachable.

    Rounds of two steps bring every node nearer to its smallest one: first a
    node hands its smallest neighbour to the larger ones, then to the smaller
    ones. Both take the smallest neighbour by an aggregate and a join, which
    Spark splits where one node has very many links; no node's links meet in
    one place. The number of rounds grows with the logarithm of the longest
    chain. Each round is kept in the checkpoint folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = cut_lineage(links), None
    while True:
        both = links.union(links.select("b", "a"))
        larger = _handed_on(both, "a < b")
        links = cut_lineage(_handed_on(larger.union(larger.select(F.col("a"), F.col("a"))), "true"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("a"), "b").distinct()
            return links.union(roots).toDF("node", "component")
        before = state


def _handed_on(links: DataFrame, which: str) -> DataFrame:
    """Link the neighbours b of each node a that meet the condition to the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
