"""Jobs over several deliveries: their check results over time, branches side by side, and a drill of an interrupted load.

A folder holds two deliveries of the same feeds, tables named ``*_src`` and
``*_clean``, with common reference tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.finance import finance_suite
from finlake.operators import conform, marts, reconcile
from finlake.plans import jobs
from finlake.plans.clean_delivery import clean_sources
from finlake.sources import Lakehouse, lakehouse_of, read_sources

SUITE = finance_suite()


def quality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The check results of three deliveries (clean, raw, clean again) and what changed from one to the next."""
    lake = lakehouse_of(spark, f"{source_dir}#history")
    clean, raw = clean_sources(spark, source_dir), read_sources(spark, source_dir)
    for number, delivery in enumerate((clean, raw, clean), 1):
        jobs.keep_results(jobs.validate_silver(conform.conform_layer(delivery, SUITE), SUITE), lake, number)
    return jobs.check_history(spark, lake)


def group_customers(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The customer mart of all branches in the silver layer, with each customer's share of the group's revenue.

    Every branch hands out its own keys, so each mart is built from the parts
    of one branch only.
    """
    tables = ("customer", "orders", "lineitem")
    of_branches = [
        marts.customer_revenue(*(lake.read_parts(spark, jobs.SILVER, table, [branch]) for table in tables)).withColumn("branch", F.lit(branch))
        for branch in sorted(lake.published(spark, jobs.SILVER)["customer"])
    ]
    return reduce(DataFrame.unionByName, of_branches)


def consolidate_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the valid rows of both branches into one silver layer and publishes the group-wide customer mart."""
    lake = lakehouse_of(spark, f"{source_dir}#branches")
    for branch, delivery in (("A", read_sources(spark, source_dir)), ("B", clean_sources(spark, source_dir))):
        jobs.promote_valid_rows(delivery, lake, SUITE, branch=branch).raise_if_failed()
    mart = lake.stage(group_customers(spark, lake), jobs.GOLD, "group_customers", observe={"net": F.sum("total_net_revenue")})
    lake.publish(spark, jobs.GOLD, [mart])
    total = F.lit(mart.observed["net"]).cast(marts.NET)
    share = F.when(total != 0, F.col("total_net_revenue").cast("double") / total.cast("double"))
    return lake.read(spark, jobs.GOLD, "group_customers").select(
        "branch", "c_custkey", "c_name", "c_mktsegment", "total_net_revenue", "total_orders", "avg_order_value", share.alias("group_share")
    )


class StoppedRun(RuntimeError):
    """The end of a run that a drill stops on purpose."""


class StoppingLakehouse(Lakehouse):
    """A lakehouse on which a run ends halfway: customers, suppliers and parts are written, the tables that refer to them are not."""

    def stage(self, df, layer, name, *rest, **more):
        if (layer, name) == (jobs.SILVER, "partsupp"):
            raise StoppedRun(f"stopped before {layer}.{name}")
        return super().stage(df, layer, name, *rest, **more)


def recovery_drill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that readers of the silver layer find after a load, after a second one stopped midway, and after its rerun."""
    lake = lakehouse_of(spark, f"{source_dir}#recovery")
    raw = read_sources(spark, source_dir)

    def found(moment: str) -> list[tuple[str, str, int]]:
        counts = reconcile.row_counts(lake.read_layer(spark, jobs.SILVER, SUITE.entity_names)).collect()
        return [(moment, row.table_name, row.row_count) for row in counts]

    jobs.promote_valid_rows(clean_sources(spark, source_dir), lake, SUITE).raise_if_failed()
    rows = found("published")
    try:
        jobs.promote_valid_rows(raw, StoppingLakehouse(lake.root, lake.prefix), SUITE)
    except StoppedRun:
        rows += found("stopped")
    jobs.promote_valid_rows(raw, lake, SUITE).raise_if_failed()
    return spark.createDataFrame(rows + found("rerun"), "moment string, table_name string, row_count bigint")
