"""Corrected order totals: merging them into the stored orders and renewing the months they touch."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.finance import finance_suite
from finlake.functions.rows import present
from finlake.operators import monitoring
from finlake.plans import jobs
from finlake.sources import Lakehouse, lakehouse_of, read_sources

SUITE = finance_suite()
ORDERS = "orders_by_month"


def _month() -> Column:
    return F.date_format("o_orderdate", "yyyy-MM")


def _months(orders: DataFrame) -> list[str | None]:
    """The order months of some orders; there are few, however many orders."""
    return [row.month for row in orders.select(_month().alias("month")).distinct().collect()]


def _store(orders: DataFrame, lake: Lakehouse, months: Iterable[str | None]) -> None:
    """Writes the orders of some months as parts of the stored orders."""
    placed = orders.withColumn("order_year_month", _month()).hint("rebalance", "order_year_month")
    lake.publish(orders.sparkSession, jobs.SILVER, lake.stage_parts(placed, jobs.SILVER, ORDERS, "order_year_month", months))


def store_orders(orders: DataFrame, lineitem: DataFrame, lake: Lakehouse) -> None:
    """Replaces the stored orders, kept by month, and publishes their monthly mismatch series."""
    spark, old = orders.sparkSession, lake.published(orders.sparkSession, jobs.SILVER).get(ORDERS, {})
    months = _months(orders)
    _store(orders, lake, months)
    if gone := [(ORDERS, part) for part in old if part not in map(str, months)]:
        lake.publish(spark, jobs.SILVER, [], gone)
    jobs.publish_trend(monitoring.monthly_mismatch_trend(monitoring.flag_orders(orders, lineitem)), lake)


def merge_corrections(corrections: DataFrame, lineitem: DataFrame, lake: Lakehouse) -> DataFrame:
    """Gives every stored order row with a corrected key its corrected total; (order_year_month, corrected_orders) per touched month.

    corrections: (o_orderkey, corrected_total), one row per key. Only months
    that hold a corrected order are read back, changed and written, both of the
    orders and of the series. Merging the same corrections again changes nothing.
    """
    spark = lineitem.sparkSession
    corrected = corrections.withColumnRenamed("o_orderkey", "corrected_key")
    stored = lake.read(spark, jobs.SILVER, ORDERS)
    touched = stored.join(corrected, F.col("o_orderkey") == F.col("corrected_key")).groupBy("order_year_month").agg(F.count(F.lit(1)).alias("corrected_orders"))
    counts = spark.createDataFrame(touched.collect(), "order_year_month string, corrected_orders bigint")
    months = [row.order_year_month for row in counts.collect()]
    if months:
        own = lake.read_parts(spark, jobs.SILVER, ORDERS, map(str, months))
        total = F.coalesce("corrected_total", "o_totalprice").cast(own.schema["o_totalprice"].dataType)
        merged = own.join(corrected, F.col("o_orderkey") == F.col("corrected_key"), "left").withColumn("o_totalprice", total).select(own.columns)
        _store(merged, lake, months)
        renewed_orders = lake.read_parts(spark, jobs.SILVER, ORDERS, map(str, months))
        trend = monitoring.monthly_mismatch_trend(monitoring.flag_orders(renewed_orders, lineitem))
        found = trend.collect()
        renewed = spark.createDataFrame(found, trend.schema).coalesce(1)
        lake.publish(spark, jobs.MONITORING, lake.stage_parts(renewed, jobs.MONITORING, jobs.TREND_TABLE, "order_year_month", [row.order_year_month for row in found]))
    return counts


def apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrects the mismatched order totals of 1997 from their lines; mismatches per month before and after, and which months were written anew."""
    sources = read_sources(spark, source_dir)
    orders, lines = sources["orders"], sources["lineitem"]
    lake = lakehouse_of(spark, f"{source_dir}#corrections")
    store_orders(orders, lines, lake)
    wrong = monitoring.flag_orders(orders, lines).where("is_mismatched AND order_year = 1997")
    corrections = wrong.groupBy("o_orderkey").agg(F.max("calculated_order_total").alias("corrected_total"))

    def mismatches(name: str) -> DataFrame:
        published = lake.read(spark, jobs.MONITORING, jobs.TREND_TABLE)
        return spark.createDataFrame(published.select("order_year_month", "mismatched_orders_count").collect(), f"order_year_month string, {name} bigint")

    before = mismatches("mismatched_before")
    folders = lake.published(spark, jobs.MONITORING)[jobs.TREND_TABLE]
    counts = merge_corrections(corrections, lines, lake)
    present_folders = lake.published(spark, jobs.MONITORING)[jobs.TREND_TABLE]
    rewritten = spark.createDataFrame([(month, folders.get(month) != folder) for month, folder in present_folders.items()], "month string, rewritten boolean")
    months = before.join(mismatches("mismatched_after").withColumnRenamed("order_year_month", "after"), F.col("order_year_month").eqNullSafe(F.col("after")))
    months = months.join(counts.withColumnRenamed("order_year_month", "corrected"), F.col("order_year_month").eqNullSafe(F.col("corrected")), "left")
    months = months.join(rewritten, F.coalesce("order_year_month", F.lit("None")) == F.col("month"))
    return present(
        months.select("order_year_month", F.coalesce("corrected_orders", F.lit(0)).cast("bigint").alias("corrected_orders"), "mismatched_before", "mismatched_after", "rewritten"),
        "order_year_month",
    )
