"""Monitoring of order totals: flags, a monthly series, a summary and an alert.

The monthly series is a small aggregate (one row per order month) computed
with map-side partial aggregation, so it stays cheap however many orders
there are. Alerts are derived from the series, never from collected rows.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.finance import ORDER_TOTAL_TOLERANCE
from finlake.functions.rows import present
from finlake.operators import marts
from finlake.operators.reconcile import rebuild_order_totals

TREND_COLUMNS = (
    "order_year_month",
    "order_year",
    "order_month",
    "total_orders",
    "mismatched_orders_count",
    "total_discrepancy_amount",
    "max_difference",
    "mismatch_rate_pct",
)


def flag_orders(
    orders: DataFrame, lineitem: DataFrame, tolerance: Decimal = ORDER_TOTAL_TOLERANCE
) -> DataFrame:
    """Reconciliation detail with a mismatch flag and the order's calendar month.

    Orders without lines are absent; ``is_mismatched`` is NULL when the gap is.
    """
    rebuilt = rebuild_order_totals(lineitem)
    detail = orders.select("o_orderkey", "o_totalprice", "o_orderdate").join(
        rebuilt, F.col("o_orderkey") == F.col("l_orderkey")
    )
    return flag_totals(detail, tolerance)


def flag_totals(detail: DataFrame, tolerance: Decimal = ORDER_TOTAL_TOLERANCE) -> DataFrame:
    """Orders with their ``calculated_order_total``, flagged as :func:`flag_orders` describes."""
    difference = F.abs(F.col("o_totalprice") - F.col("calculated_order_total")).cast(marts.CENTS)
    return detail.select(
        "o_orderkey",
        "o_totalprice",
        "o_orderdate",
        "calculated_order_total",
        difference.alias("difference"),
    ).select(
        "*",
        (F.col("difference") > F.lit(Decimal(tolerance))).alias("is_mismatched"),
        F.year("o_orderdate").cast("int").alias("order_year"),
        F.month("o_orderdate").cast("int").alias("order_month"),
        F.date_format("o_orderdate", "yyyy-MM").alias("order_year_month"),
    )


def monthly_mismatch_trend(flags: DataFrame) -> DataFrame:
    """Orders, mismatches, discrepancy amount, largest gap and mismatch rate per month."""
    mismatched = F.coalesce(F.col("is_mismatched"), F.lit(False))
    grouped = flags.groupBy("order_year_month", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(mismatched).alias("mismatched_orders_count"),
        F.sum(F.when(mismatched, F.col("difference"))).alias("_amount"),
        F.max("difference").alias("max_difference"),
    )
    return grouped.select(
        "order_year_month",
        "order_year",
        "order_month",
        F.col("total_orders").cast("bigint"),
        F.col("mismatched_orders_count").cast("bigint"),
        F.coalesce("_amount", F.lit(0)).cast(marts.CENTS).alias("total_discrepancy_amount"),
        F.col("max_difference").cast(marts.CENTS),
        (F.lit(100.0) * F.col("mismatched_orders_count") / F.col("total_orders")).alias(
            "mismatch_rate_pct"
        ),
    )


def monitoring_summary(trend: DataFrame) -> DataFrame:
    """One row over all months; every column NULL when there are no months."""
    return trend.agg(
        F.sum("total_orders").cast("bigint").alias("total_orders_all_months"),
        F.sum("mismatched_orders_count").cast("bigint").alias("total_mismatched_orders"),
        F.sum("total_discrepancy_amount").cast(marts.CENTS).alias("total_discrepancy_amount"),
        F.max("max_difference").cast(marts.CENTS).alias("max_difference_overall"),
        F.max("mismatch_rate_pct").alias("max_mismatch_rate_pct"),
    )


def evaluate_alert(summary: DataFrame) -> DataFrame:
    """'ALERT' with the count when any order total mismatches, else 'OK'."""
    count = F.coalesce(F.col("total_mismatched_orders"), F.lit(0)).cast("bigint")
    return summary.select(
        F.when(count > 0, F.lit("ALERT")).otherwise(F.lit("OK")).alias("alert_status"),
        count.alias("mismatched_orders"),
    )


def mismatched_months(trend: DataFrame) -> DataFrame:
    return present(trend.where(F.col("mismatched_orders_count") > 0), "order_year_month")


def mismatched_orders(flags: DataFrame) -> DataFrame:
    """Every flagged order, biggest gap first; the whole set, never a sample."""
    return flags.where(F.col("is_mismatched")).orderBy(
        F.desc("difference"), F.asc("o_orderkey")
    )


def reconciling_orders(
    orders: DataFrame,
    lineitem: DataFrame,
    count: int,
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
) -> DataFrame:
    """The ``count`` smallest order keys that occur once, have lines and reconcile."""
    return _reconciling_flags(flag_orders(orders, lineitem, tolerance), count).select("o_orderkey")


def _reconciling_flags(flags: DataFrame, count: int) -> DataFrame:
    """Flag rows of the ``count`` smallest keys that have one row, which reconciles.

    An order with lines has a flag row for each of its order rows, so the
    flags tell by themselves which keys occur once.
    """
    columns = ("o_totalprice", "o_orderdate", "calculated_order_total", "is_mismatched")
    single = flags.groupBy("o_orderkey").agg(F.count(F.lit(1)).alias("_rows"), *(F.max(c).alias(c) for c in columns))
    fine = single.where((F.col("_rows") == 1) & ~F.col("is_mismatched"))
    # One partition holds the few rows; it also keeps later columns from being moved below the sort, which would sort all orders.
    return fine.orderBy("o_orderkey").limit(count).coalesce(1)


def inject_discrepancies(
    orders: DataFrame,
    lineitem: DataFrame,
    count: int = 5,
    offset: Decimal = Decimal("50.00"),
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
) -> DataFrame:
    """A copy of ``orders`` with ``offset`` added to the totals of chosen reconciling orders.

    The chosen keys are at most ``count`` rows, so they are broadcast.
    """
    chosen = reconciling_orders(orders, lineitem, count, tolerance).withColumn(
        "_hit", F.lit(True)
    )
    price_type = orders.schema["o_totalprice"].dataType.simpleString()
    joined = orders.join(F.broadcast(chosen), "o_orderkey", "left")
    shifted = F.when(
        F.col("_hit"), (F.col("o_totalprice") + F.lit(Decimal(offset))).cast(price_type)
    ).otherwise(F.col("o_totalprice"))
    return joined.select(
        *[shifted.alias(c) if c == "o_totalprice" else F.col(c) for c in orders.columns]
    )


def drill_series(
    orders: DataFrame, lineitem: DataFrame, count: int, offset: Decimal, tolerance: Decimal = ORDER_TOTAL_TOLERANCE
) -> DataFrame:
    """The monthly series (``injected`` false) and that of a few orders with a known error (``injected`` true)."""
    flags = flag_orders(orders, lineitem, tolerance)
    chosen = _reconciling_flags(flags, count)
    changed = flag_totals(chosen.withColumn("o_totalprice", F.col("o_totalprice") + F.lit(Decimal(offset))), tolerance)
    series = ((flags, F.lit(False)), (changed, F.lit(True)))
    return reduce(DataFrame.unionByName, (monthly_mismatch_trend(rows).withColumn("injected", injected) for rows, injected in series))


def alert_drill(
    orders: DataFrame,
    lineitem: DataFrame,
    count: int = 5,
    offset: Decimal = Decimal("50.00"),
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
) -> DataFrame:
    """Injects known errors in memory and checks that exactly those are detected.

    Flags, monthly series and alert are those of the monitoring itself; after
    the injection they run anew for the changed orders, which add to a series
    that had no mismatch of theirs. One row: injected_orders,
    baseline_mismatches, detected_mismatches, new_mismatches, drill_passed,
    alert_status. Nothing is written.
    """
    both = drill_series(orders, lineitem, count, offset, tolerance)  # a row per month at most for each
    series = orders.sparkSession.createDataFrame(both.collect(), both.schema)
    baseline = evaluate_alert(monitoring_summary(series.where("NOT injected"))).select("mismatched_orders").scalar()
    counted = evaluate_alert(monitoring_summary(series)).select(
        series.where("injected").agg(F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint")).scalar().alias("injected_orders"),
        baseline.alias("baseline_mismatches"),
        F.col("mismatched_orders").alias("detected_mismatches"),
        "alert_status",
    ).withColumn("new_mismatches", F.col("detected_mismatches") - F.col("baseline_mismatches"))
    return counted.select(
        "injected_orders",
        "baseline_mismatches",
        "detected_mismatches",
        "new_mismatches",
        (F.col("new_mismatches") == F.col("injected_orders")).alias("drill_passed"),
        "alert_status",
    )
