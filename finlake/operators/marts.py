"""Revenue marts (gold layer) built from silver or raw tables.

Plan shape: lines are aggregated once by order key, carrying every
order-level measure; facts are aggregated by their dimension key *before*
the join to the dimension, so a hot customer or supplier (one key holding a
large share of rows) is collapsed by map-side partial aggregation instead of
landing in a single join task. Dimension rows are then joined to that one
pre-aggregated row per key and grouped by (key, attributes): repeated
dimension rows count their matches once per copy, exactly as a row-level
join would, and the join's partitioning by key already clusters the
grouping, so each dimension is shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.money import (
    gross_revenue,
    line_order_total,
    net_revenue,
    tax_inclusive_revenue,
)

NET = "decimal(38,4)"
TAXED = "decimal(38,6)"
CENTS = "decimal(38,2)"


def order_line_measures(lineitem: DataFrame) -> DataFrame:
    """One row per ``l_orderkey`` with every measure an order draws from its lines.

    Columns: l_orderkey, gross_revenue, order_net_revenue,
    tax_inclusive_revenue, calculated_order_total, line_count. Unused
    aggregates are pruned by the optimizer, so callers pay only for what they
    select. NULL terms are skipped; a sum is NULL when no term is non-NULL.
    """
    return lineitem.groupBy("l_orderkey").agg(
        F.sum(gross_revenue()).alias("gross_revenue"),
        F.sum(net_revenue()).alias("order_net_revenue"),
        F.sum(tax_inclusive_revenue()).alias("tax_inclusive_revenue"),
        F.sum(line_order_total()).alias("calculated_order_total"),
        F.count(F.lit(1)).alias("line_count"),
    )


def order_revenue(lineitem: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Net revenue per order key, whether or not the order exists.

    ``measures`` may pass an already computed :func:`order_line_measures`.
    """
    measures = order_line_measures(lineitem) if measures is None else measures
    return measures.select(
        "l_orderkey", F.col("order_net_revenue").cast(NET).alias("order_net_revenue")
    )


def customer_revenue(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    measures: DataFrame | None = None,
) -> DataFrame:
    """Net revenue, order count and average order value per customer.

    Every order row counts, with revenue 0 when it has no (non-NULL) lines;
    customers without orders get zeros; orders of unknown customers appear
    nowhere. Groups are (c_custkey, c_name, c_mktsegment) with NULLs grouping
    together, so identical repeated customer rows count their orders once per
    copy.
    """
    revenue = order_revenue(lineitem, measures)
    per_order = orders.select("o_orderkey", "o_custkey").join(
        revenue, F.col("o_orderkey") == F.col("l_orderkey"), "left"
    )
    per_customer = (
        per_order.where(F.col("o_custkey").isNotNull())
        .groupBy("o_custkey")
        .agg(
            F.sum(F.coalesce("order_net_revenue", F.lit(0))).alias("_revenue"),
            F.count(F.lit(1)).alias("_orders"),
        )
    )
    matched = customer.select("c_custkey", "c_name", "c_mktsegment").join(
        per_customer, F.col("c_custkey") == F.col("o_custkey"), "left"
    )
    # The join output is hash-partitioned by the key, which already clusters
    # the groups below: the customer table is shuffled once.
    grouped = matched.groupBy("c_custkey", "c_name", "c_mktsegment").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_orders").alias("_orders"),
    )
    return grouped.select(
        "c_custkey",
        "c_name",
        "c_mktsegment",
        F.coalesce("_revenue", F.lit(0)).cast(NET).alias("total_net_revenue"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(
            F.col("_revenue").cast("double") / F.col("_orders").cast("double"), F.lit(0.0)
        ).alias("avg_order_value"),
    )


def _year_bounds(year: int):
    start = dt.date(year, 1, 1)
    end = dt.date(year + 1, 1, 1)
    return (F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(end))


def yearly_revenue(
    orders: DataFrame,
    lineitem: DataFrame,
    year: int | None = None,
    measures: DataFrame | None = None,
) -> DataFrame:
    """Gross, net and tax-inclusive revenue per order year (not ship year).

    Each line is matched with every order row of equal key; lines without an
    order drop out. With ``year`` set, orders are filtered by a date range,
    which reaches the scan as a pushed-down predicate.
    """
    chosen = orders if year is None else orders.where(_year_bounds(year))
    dated = chosen.select("o_orderkey", F.year("o_orderdate").alias("year"))
    measures = (order_line_measures(lineitem) if measures is None else measures).select(
        "l_orderkey", "gross_revenue", "order_net_revenue", "tax_inclusive_revenue"
    )
    joined = dated.join(measures, F.col("o_orderkey") == F.col("l_orderkey"))
    return joined.groupBy("year").agg(
        F.sum("gross_revenue").cast(CENTS).alias("gross_revenue"),
        F.sum("order_net_revenue").cast(NET).alias("net_revenue_discount"),
        F.sum("tax_inclusive_revenue").cast(TAXED).alias("net_revenue_discount_tax"),
    ).select(F.col("year").cast("int").alias("year"), "gross_revenue",
             "net_revenue_discount", "net_revenue_discount_tax")


def supplier_performance(supplier: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Net revenue and unweighted mean line discount per supplier; idle ones get zeros."""
    per_supplier = lineitem.groupBy("l_suppkey").agg(
        F.sum(net_revenue()).alias("_revenue"),
        F.sum("l_discount").alias("_discount_sum"),
        F.count("l_discount").alias("_discount_count"),
    )
    matched = supplier.select("s_suppkey", "s_name").join(
        per_supplier, F.col("s_suppkey") == F.col("l_suppkey"), "left"
    )
    grouped = matched.groupBy("s_suppkey", "s_name").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_discount_sum").alias("_discount_sum"),
        F.sum("_discount_count").alias("_discount_count"),
    )
    return grouped.select(
        "s_suppkey",
        "s_name",
        F.coalesce("_revenue", F.lit(0)).cast(NET).alias("supplier_net_revenue"),
        F.coalesce(
            F.col("_discount_sum").cast("double") / F.col("_discount_count").cast("double"),
            F.lit(0.0),
        ).alias("avg_discount"),
    )


def segment_order_value(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    measures: DataFrame | None = None,
) -> DataFrame:
    """Average order value and distinct order count per (order year, segment).

    Only orders that have lines and a matching customer count; segments are
    compared exactly as stored. The mean ignores orders whose revenue is NULL.
    """
    revenue = order_revenue(lineitem, measures)
    lined = orders.select(
        "o_orderkey", "o_custkey", F.year("o_orderdate").alias("year")
    ).join(revenue, F.col("o_orderkey") == F.col("l_orderkey"))
    segments = customer.select("c_custkey", "c_mktsegment")
    joined = lined.join(segments, F.col("o_custkey") == F.col("c_custkey"))
    grouped = joined.groupBy("year", "c_mktsegment").agg(
        F.sum("order_net_revenue").alias("_revenue"),
        F.count("order_net_revenue").alias("_weight"),
        F.count_distinct("o_orderkey").alias("order_count"),
    )
    return grouped.select(
        F.col("year").cast("int").alias("year"),
        "c_mktsegment",
        (F.col("_revenue").cast("double") / F.col("_weight").cast("double")).alias(
            "avg_order_value"
        ),
        F.col("order_count").cast("bigint").alias("order_count"),
    )
