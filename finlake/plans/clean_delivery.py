"""Reports over a validated delivery: tables named ``*_clean`` beside the shared reference tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.finance import ENTITIES, finance_suite
from finlake.functions.money import net_revenue
from finlake.functions.rows import union_all
from finlake.plans import jobs
from finlake.sources import lakehouse_of, read_sources
from finlake.sources.tables import SourceLayer

SUITE = finance_suite()


def clean_sources(spark: SparkSession, source_dir: str) -> SourceLayer:
    """Entity name -> table of the clean delivery."""
    return read_sources(
        spark, source_dir, [replace(c, source_table=c.source_table.replace("_src", "_clean")) for c in ENTITIES]
    )


def silver_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected vs written silver rows per table after a promotion; NULL if a gate stopped it."""
    sources = clean_sources(spark, source_dir)
    result = jobs.promote_silver(sources, lakehouse_of(spark, f"{source_dir}#clean"), SUITE)
    if "counts" in result.extras:
        return result.extras["counts"].orderBy("table_name")
    missing = F.lit(None).cast("bigint")
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(entity).alias("table_name"), F.col("n").alias("expected_count"),
                                                        missing.alias("written_count"), missing.alias("difference"))
              for entity, df in sources.items()]
    return union_all(counts).orderBy("table_name")


def layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table that a full refresh registered, by layer, with the rows read back from it."""
    lake = lakehouse_of(spark, f"{source_dir}#clean-refresh")
    layers = (jobs.BRONZE, jobs.SILVER, jobs.GOLD, jobs.MONITORING)
    for layer in layers:
        lake.unregister(spark, layer)
    jobs.nightly_refresh(spark, clean_sources(spark, source_dir), lake, SUITE)
    return union_all(
        spark.table(lake.table_name(layer, name)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer in layers for name in lake.layer_tables(spark, layer)
    )


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the net revenue ordered and shipped, and what is still open.

    Lines are summed by the pair of months before anything is placed on the
    calendar, so the running sum goes over a row per month only.
    """
    sources = clean_sources(spark, source_dir)
    orders = sources["orders"].select(F.col("o_orderkey").alias("l_orderkey"), F.trunc("o_orderdate", "month").alias("ordered"))
    lines = sources["lineitem"].select("l_orderkey", F.trunc("l_shipdate", "month").alias("shipped"), net_revenue().alias("net"))
    pairs = lines.join(orders, "l_orderkey").groupBy("ordered", "shipped").agg(F.sum("net").alias("net"))
    return spark.sql("""
        WITH moved AS (
            SELECT ordered AS month, net AS ordered, 0 AS shipped FROM {pairs}
            UNION ALL SELECT shipped, 0, net FROM {pairs}
        ), calendar AS (
            SELECT explode(sequence(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM moved
        ), monthly AS (
            SELECT c.month, coalesce(sum(ordered), 0) AS ordered, coalesce(sum(shipped), 0) AS shipped
            FROM calendar c LEFT JOIN moved m ON c.month = m.month GROUP BY c.month
        ), running AS (
            SELECT *, sum(ordered - shipped) OVER (ORDER BY month) AS closing FROM monthly
        )
        SELECT date_format(month, 'yyyy-MM') AS month,
               CAST(closing - ordered + shipped AS DECIMAL(38,4)) AS opening_backlog,
               CAST(ordered AS DECIMAL(38,4)) AS ordered_revenue,
               CAST(shipped AS DECIMAL(38,4)) AS shipped_revenue,
               CAST(closing AS DECIMAL(38,4)) AS closing_backlog
        FROM running ORDER BY month
    """, pairs=pairs)


def income_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, supply cost and margin per order year, region and nation, with subtotals.

    Lines are summed by order, then by customer, then by nation, so that each
    further table meets fewer rows. Names that are not found are 'UNKNOWN'.
    """
    tables = clean_sources(spark, source_dir)
    return spark.sql("""
        WITH by_order AS (
            SELECT l_orderkey, sum(l_extendedprice) AS gross, sum(l_extendedprice * l_discount) AS discounts,
                   sum(CASE WHEN l_returnflag = 'R' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS returned,
                   sum(coalesce(l_quantity * ps_supplycost, 0)) AS cost
            FROM {lineitem} LEFT JOIN {partsupp} ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
            GROUP BY l_orderkey
        ), by_customer AS (
            SELECT year(o_orderdate) AS year, o_custkey, sum(gross) AS gross, sum(discounts) AS discounts, sum(returned) AS returned, sum(cost) AS cost
            FROM by_order LEFT JOIN {orders} ON l_orderkey = o_orderkey
            GROUP BY year(o_orderdate), o_custkey
        ), by_nation AS (
            SELECT year, c_nationkey, sum(gross) AS gross, sum(discounts) AS discounts, sum(returned) AS returned, sum(cost) AS cost
            FROM by_customer LEFT JOIN {customer} ON o_custkey = c_custkey
            GROUP BY year, c_nationkey
        ), named AS (
            SELECT year, coalesce(r_name, 'UNKNOWN') AS region, coalesce(n_name, 'UNKNOWN') AS nation, gross, discounts, returned, cost
            FROM by_nation LEFT JOIN {nation} ON c_nationkey = n_nationkey LEFT JOIN {region} ON n_regionkey = r_regionkey
        )
        SELECT CASE WHEN grouping(region) = 1 THEN 'year' WHEN grouping(nation) = 1 THEN 'region' ELSE 'nation' END AS level,
               year, region, nation,
               CAST(sum(gross) AS DECIMAL(38,2)) AS gross_revenue,
               CAST(sum(discounts) AS DECIMAL(38,4)) AS discounts,
               CAST(sum(gross) - sum(discounts) AS DECIMAL(38,4)) AS net_revenue,
               CAST(sum(returned) AS DECIMAL(38,4)) AS returned_revenue,
               CAST(sum(cost) AS DECIMAL(38,4)) AS supply_cost,
               CAST(sum(gross) - sum(discounts) - sum(cost) AS DECIMAL(38,4)) AS gross_margin
        FROM named GROUP BY GROUPING SETS ((year, region, nation), (year, region), (year))
    """, **{name: tables[name] for name in ("lineitem", "partsupp", "orders", "customer", "nation", "region")})
