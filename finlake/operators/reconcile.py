"""Reconciliation: stated order totals vs lines, and revenue across layers.

Every formula exists once: the rebuilt order total comes from
:func:`finlake.operators.marts.order_line_measures`, so the lines are
aggregated by order key in one place and joined to orders on that key; the
aggregate's hash partitioning is reused by the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.finance import ORDER_TOTAL_CHECK, ORDER_TOTAL_TABLE, ORDER_TOTAL_TOLERANCE
from finlake.functions.money import net_revenue
from finlake.functions.rows import union_all
from finlake.operators import marts


def rebuild_order_totals(lineitem: DataFrame) -> DataFrame:
    """Per order key: the sum of each line's net cut to the cent, taxed, cut again."""
    return marts.order_line_measures(lineitem).select(
        "l_orderkey",
        F.col("calculated_order_total").cast(marts.CENTS).alias("calculated_order_total"),
    )


def _difference(stated: str, rebuilt: str):
    return F.abs(F.col(stated) - F.col(rebuilt)).cast(marts.CENTS)


def reconcile_order_totals(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Detail rows: every order row that has lines, with its rebuilt total and gap.

    An inner join: orders without lines are absent; a repeated order row
    gives a repeated detail row. ``difference`` is NULL if either side is.
    """
    rebuilt = rebuild_order_totals(lineitem)
    detail = orders.select("o_orderkey", "o_totalprice").join(
        rebuilt, F.col("o_orderkey") == F.col("l_orderkey")
    )
    return detail.select(
        "o_orderkey",
        "o_totalprice",
        "l_orderkey",
        "calculated_order_total",
        _difference("o_totalprice", "calculated_order_total").alias("difference"),
    )


def above_tolerance(tolerance: Decimal = ORDER_TOTAL_TOLERANCE):
    """Strict: a gap of exactly the tolerance passes; NULL is not a mismatch."""
    return F.col("difference") > F.lit(Decimal(tolerance))


def order_total_check(detail: DataFrame, tolerance: Decimal = ORDER_TOTAL_TOLERANCE) -> DataFrame:
    """One check row: the number of detail rows whose gap exceeds the tolerance."""
    return detail.agg(F.count_if(above_tolerance(tolerance)).alias("failed_rows")).select(
        F.lit(ORDER_TOTAL_CHECK).alias("check_name"),
        F.lit(ORDER_TOTAL_TABLE).alias("table_name"),
        F.col("failed_rows").cast("bigint"),
    )


def order_totals_with_unlined(
    orders: DataFrame, lineitem: DataFrame, tolerance: Decimal = ORDER_TOTAL_TOLERANCE
) -> DataFrame:
    """Like :func:`reconcile_order_totals` but keeps orders without lines, flagged."""
    rebuilt = rebuild_order_totals(lineitem).withColumn("_has_lines", F.lit(True))
    joined = orders.select("o_orderkey", "o_totalprice").join(
        rebuilt, F.col("o_orderkey") == F.col("l_orderkey"), "left"
    )
    difference = _difference("o_totalprice", "calculated_order_total")
    return joined.select(
        "o_orderkey",
        "o_totalprice",
        F.coalesce("_has_lines", F.lit(False)).alias("has_lines"),
        "calculated_order_total",
        difference.alias("difference"),
        F.coalesce(difference > F.lit(Decimal(tolerance)), F.lit(False)).alias("is_mismatched"),
    )


def largest_discrepancies(detail: DataFrame, n: int = 20) -> DataFrame:
    return detail.orderBy(
        F.desc_nulls_last("difference"), F.asc("o_orderkey"), F.asc("o_totalprice")
    ).limit(n)


def discrepancy_stats(detail: DataFrame, tolerance: Decimal = ORDER_TOTAL_TOLERANCE) -> DataFrame:
    return detail.agg(
        F.max("difference").cast(marts.CENTS).alias("max_difference"),
        (F.sum("difference").cast("double") / F.count("difference").cast("double")).alias(
            "avg_difference"
        ),
        F.count_if(above_tolerance(tolerance)).cast("bigint").alias("orders_above_tolerance"),
    )


PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def percentile_name(fraction: float) -> str:
    """0.5 -> 'p50', 0.99 -> 'p99', 0.999 -> 'p999'."""
    digits = repr(float(fraction)).split(".")[1]
    return "p" + digits.ljust(2, "0")


def discrepancy_percentiles(
    detail: DataFrame, fractions: Sequence[float] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of the non-NULL gaps.

    ``percentile_approx`` returns actual values whose rank is within
    ``N / accuracy`` of the exact rank, in one pass with bounded memory.
    """
    names = [percentile_name(f) for f in fractions]
    quantiles = F.percentile_approx("difference", list(fractions), accuracy)
    return detail.agg(
        F.count("difference").cast("bigint").alias("n_differences"), quantiles.alias("_q")
    ).select(
        "n_differences",
        *[F.col("_q")[i].cast(marts.CENTS).alias(name) for i, name in enumerate(names)],
    )


def net_revenue_total(lineitem: DataFrame) -> DataFrame:
    """One row: the exact control total of net revenue; NULL when nothing adds."""
    return lineitem.agg(F.sum(net_revenue()).cast(marts.NET).alias("total_net_revenue"))


def reconcile_exact(bronze_lines: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """Bronze and silver control totals must be non-NULL and exactly equal."""
    silver_total = net_revenue_total(silver_lines).scalar()
    return net_revenue_total(bronze_lines).select(
        F.col("total_net_revenue").alias("bronze_total"),
        silver_total.alias("silver_total"),
    ).withColumn(
        "totals_match",
        F.coalesce(F.col("bronze_total") == F.col("silver_total"), F.lit(False)),
    )


def reconcile_layers(
    bronze_lines: DataFrame,
    silver_lines: DataFrame,
    customer_mart: DataFrame,
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
) -> DataFrame:
    """Net revenue per layer, each compared with the previous one; see :func:`compare_layers`."""
    gold_total = customer_mart.agg(
        F.sum("total_net_revenue").cast(marts.NET).alias("t")
    ).scalar()
    silver_total = net_revenue_total(silver_lines).scalar()
    totals = net_revenue_total(bronze_lines).select(
        F.col("total_net_revenue").alias("bronze"),
        silver_total.alias("silver"),
        gold_total.alias("gold"),
    )
    return compare_layers(totals, tolerance)


def compare_layers(totals: DataFrame, tolerance: Decimal = ORDER_TOTAL_TOLERANCE) -> DataFrame:
    """The one row (bronze, silver, gold) of net revenue as three rows, each compared with the one before.

    A layer passes when its total is within ``tolerance``; a NULL total fails its comparison.
    """
    tol = F.lit(Decimal(tolerance))
    silver_gap = F.abs(F.col("silver") - F.col("bronze")).cast(marts.NET)
    gold_gap = F.abs(F.col("gold") - F.col("silver")).cast(marts.NET)
    layer = "struct<layer:string,net_revenue:decimal(38,4),difference:decimal(38,4),within_tolerance:boolean>"
    rows = F.array(
        F.struct(
            F.lit("bronze").alias("layer"),
            F.col("bronze").alias("net_revenue"),
            F.lit(None).cast(marts.NET).alias("difference"),
            F.lit(True).alias("within_tolerance"),
        ).cast(layer),
        F.struct(
            F.lit("silver").alias("layer"),
            F.col("silver").alias("net_revenue"),
            silver_gap.alias("difference"),
            F.coalesce(silver_gap <= tol, F.lit(False)).alias("within_tolerance"),
        ).cast(layer),
        F.struct(
            F.lit("gold").alias("layer"),
            F.col("gold").alias("net_revenue"),
            gold_gap.alias("difference"),
            F.coalesce(gold_gap <= tol, F.lit(False)).alias("within_tolerance"),
        ).cast(layer),
    )
    return totals.select(F.inline(rows))


def row_counts(tables: Mapping[str, DataFrame], column: str = "row_count") -> DataFrame:
    """One row per named table with its row count, all in one job."""
    return union_all(
        df.agg(F.count(F.lit(1)).cast("bigint").alias(column)).select(
            F.lit(name).alias("table_name"), column
        )
        for name, df in tables.items()
    )


def reconcile_row_counts(
    expected: Mapping[str, DataFrame],
    actual: Mapping[str, DataFrame],
    expected_name: str = "expected_count",
    actual_name: str = "actual_count",
) -> DataFrame:
    """Expected vs actual rows per table; ``difference`` = expected - actual."""
    left = row_counts(expected, expected_name)
    right = row_counts(actual, actual_name)
    joined = left.join(right, "table_name", "full")
    return joined.select(
        "table_name",
        expected_name,
        actual_name,
        (F.col(expected_name) - F.col(actual_name)).alias("difference"),
    )


def reconcile_schemas(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    landed: Mapping[str, DataFrame],
    added_columns: Sequence[str] = ("_ingested_at", "_source_table"),
) -> DataFrame:
    """Landed tables must have exactly the source column names plus ``added_columns``.

    Names only, case-sensitive; types and order are ignored. Reads schemas,
    not rows.
    """
    rows = []
    for name, source in sources.items():
        expected = set(source.columns) | set(added_columns)
        present = set(landed[name].columns)
        missing = sorted(expected - present)
        unexpected = sorted(present - expected)
        rows.append((name, not missing and not unexpected, missing, unexpected))
    schema = (
        "table_name string, schema_matches boolean, "
        "missing_columns array<string>, unexpected_columns array<string>"
    )
    return spark.createDataFrame(rows, schema)
