"""Why totals disagree: between layers, and between an order and its lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.finance import ORDER_TOTAL_TOLERANCE
from finlake.functions.money import line_order_total
from finlake.functions.rows import present
from finlake.operators import marts
from finlake.operators.monitoring import flag_orders


def explain_layer_gap(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """The bridge from silver to gold revenue: (step, amount), one row per cause.

    The first five amounts add up to the sixth, the total of the customer
    mart. Lines are summed by order and orders by customer before a join, so
    a customer with very many orders is one row there.
    """
    spark = lineitem.sparkSession
    revenue = marts.order_revenue(lineitem).select("l_orderkey", F.coalesce("order_net_revenue", F.lit(0)).alias("revenue"))
    by_order = spark.sql("""
        SELECT sum(revenue) AS silver,
               -sum(revenue) FILTER (WHERE o_orderkey IS NULL) AS orderless,
               sum(revenue * (copies - 1)) AS repeated
        FROM {revenue} LEFT JOIN (SELECT o_orderkey, count(*) AS copies FROM {orders} GROUP BY o_orderkey)
          ON l_orderkey = o_orderkey
    """, revenue=revenue, orders=orders)
    by_customer = spark.sql("""
        SELECT -sum(revenue) FILTER (WHERE c_custkey IS NULL) AS unknown,
               sum(revenue * (copies - 1)) AS repeated
        FROM (SELECT o_custkey, sum(revenue) AS revenue FROM {orders} JOIN {revenue} ON l_orderkey = o_orderkey GROUP BY o_custkey)
        LEFT JOIN (SELECT c_custkey, count(*) AS copies FROM {customer} GROUP BY c_custkey) ON o_custkey = c_custkey
    """, revenue=revenue, orders=orders, customer=customer)
    gold = marts.customer_revenue(customer, orders, lineitem).agg(F.sum("total_net_revenue").alias("gold"))
    steps = (
        by_order.selectExpr("stack(3, 1, 'silver total', silver, 2, 'lines without an order', orderless, 3, 'repeated orders', repeated)")
        .union(by_customer.selectExpr("stack(2, 4, 'orders without a customer', unknown, 5, 'repeated customers', repeated)"))
        .union(gold.selectExpr("6", "'gold total'", "gold"))
        .toDF("place", "step", "amount")
    )
    return present(steps, "place").select("step", F.coalesce("amount", F.lit(0)).cast(marts.NET).alias("amount"))


def mismatch_causes(orders: DataFrame, lineitem: DataFrame, tolerance: Decimal = ORDER_TOTAL_TOLERANCE) -> DataFrame:
    """Every order row whose stated total misses its lines, with the likely cause.

    The cause is the first that applies: another row of the order states the
    right total; the total is right once repeated lines count once; two
    different lines share a number; a line lacks a price or rate; the total
    has the wrong sign. Lines are compared in full for these orders only.
    """
    flags = flag_orders(orders, lineitem, tolerance)
    mismatched = flags.where("is_mismatched").select("o_orderkey", "o_totalprice", "calculated_order_total", "difference")
    closest = flags.groupBy("o_orderkey").agg(F.min("difference").alias("closest"))

    suspect = lineitem.join(mismatched.select("o_orderkey"), F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
    incomplete = F.expr("l_extendedprice IS NULL OR l_discount IS NULL OR l_tax IS NULL")
    facts = (
        suspect.distinct()
        .groupBy("l_orderkey", "l_linenumber")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum(line_order_total()).alias("total"), F.max(incomplete).alias("incomplete"))
        .groupBy("l_orderkey")
        .agg(F.max("versions").alias("versions"), F.sum("total").alias("distinct_total"), F.max("incomplete").alias("incomplete"))
    )
    within = lambda gap: gap <= F.lit(Decimal(tolerance))
    cause = (
        F.when(within(F.col("closest")), "resent order")
        .when(within(F.abs(F.col("o_totalprice") - F.col("distinct_total"))), "repeated lines")
        .when(F.col("versions") > 1, "reused line number")
        .when(F.col("incomplete"), "incomplete line")
        .when(within(F.abs(F.col("o_totalprice") + F.col("calculated_order_total"))), "wrong sign")
        .otherwise("unexplained")
    )
    return (
        mismatched.join(closest, "o_orderkey")
        .join(facts, F.col("o_orderkey") == F.col("l_orderkey"))
        .select("o_orderkey", "o_totalprice", "calculated_order_total", "difference", cause.alias("cause"))
    )
