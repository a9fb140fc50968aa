"""Business questions over the marts: top-k, shares, rankings, bridges.

Top-k uses ``orderBy().limit()``, which Spark plans as a
``TakeOrderedAndProject`` (a per-partition heap, no global sort). Grand
totals enter as scalar subqueries rather than cross joins or driver
round-trips, so they stay inside one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.money import ratio
from finlake.functions.rows import present
from finlake.operators import marts


def top_customers(customer_mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest net revenue and their share of the total.

    Ties break by key, name and segment ascending, NULL first. The grand
    total is attached after the top rows are gathered into one partition, so
    the top-k itself stays a bounded heap over the mart.
    """
    order = [
        F.desc("total_net_revenue"),
        F.asc_nulls_first("c_custkey"),
        F.asc_nulls_first("c_name"),
        F.asc_nulls_first("c_mktsegment"),
    ]
    total = customer_mart.agg(F.sum("total_net_revenue").cast(marts.NET).alias("total_revenue"))
    top = customer_mart.orderBy(*order).limit(n).repartition(1)
    with_total = top.withColumn("total_revenue", total.scalar())
    return with_total.withColumn(
        "revenue_share", ratio("total_net_revenue", "total_revenue")
    ).sortWithinPartitions(*order)


def revenue_concentration(top: DataFrame, n: int = 10) -> DataFrame:
    """Combined revenue share of the rows of :func:`top_customers`."""
    return top.agg(F.sum("revenue_share").alias(f"top_{n}_revenue_share"))


def revenue_for_year(yearly: DataFrame, year: int = 1997) -> DataFrame:
    return yearly.where(F.col("year") == F.lit(year))


def revenue_bridge(year_row: DataFrame) -> DataFrame:
    """Amount removed by discount and amount added by tax (negative when tax > 0)."""
    return year_row.select(
        "year",
        (F.col("gross_revenue") - F.col("net_revenue_discount"))
        .cast(marts.NET)
        .alias("gross_minus_discount"),
        (F.col("net_revenue_discount") - F.col("net_revenue_discount_tax"))
        .cast(marts.TAXED)
        .alias("discount_minus_tax_inclusive"),
    )


def segment_ranking(segment_mart: DataFrame) -> DataFrame:
    """Dense rank of segments by average order value within each year; NULL last."""
    window = Window.partitionBy("year").orderBy(F.desc_nulls_last("avg_order_value"))
    return segment_mart.withColumn("segment_rank", F.dense_rank().over(window).cast("int"))


def segment_leaders(ranking: DataFrame) -> DataFrame:
    """Rank-1 segments per year, ties kept (planned as a ``WindowGroupLimit``)."""
    return ranking.where(F.col("segment_rank") == 1)


def top_suppliers(supplier_mart: DataFrame, n: int = 5) -> DataFrame:
    return supplier_mart.orderBy(
        F.desc("supplier_net_revenue"),
        F.asc_nulls_first("s_suppkey"),
        F.asc_nulls_first("s_name"),
    ).limit(n)


def mart_preview(customer_mart: DataFrame, supplier_mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest rows of the customer and the supplier mart, by net revenue."""
    customers = top_customers(customer_mart, n).select(
        F.lit("customer_revenue").alias("mart"),
        F.col("c_custkey").alias("entity_key"),
        F.col("c_name").alias("entity_name"),
        F.col("total_net_revenue").alias("net_revenue"),
        F.col("c_mktsegment").alias("_tie"),
    )
    suppliers = top_suppliers(supplier_mart, n).select(
        F.lit("supplier_performance").alias("mart"),
        F.col("s_suppkey").alias("entity_key"),
        F.col("s_name").alias("entity_name"),
        F.col("supplier_net_revenue").alias("net_revenue"),
        F.lit(None).cast("string").alias("_tie"),
    )
    window = Window.partitionBy("mart").orderBy(
        F.desc("net_revenue"),
        F.asc_nulls_first("entity_key"),
        F.asc_nulls_first("entity_name"),
        F.asc_nulls_first("_tie"),
    )
    both = customers.unionByName(suppliers)
    return both.select(
        "mart",
        F.row_number().over(window).cast("int").alias("position"),
        "entity_key",
        "entity_name",
        F.col("net_revenue").cast(marts.NET).alias("net_revenue"),
    ).transform(lambda df: present(df, "mart", "position"))
