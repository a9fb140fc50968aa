"""Dashboard datasets: named measures evaluated by chosen dimensions.

A measure set is plain data: dimensions are named column expressions,
base measures are named aggregate expressions, derived measures are named
expressions over base measures (a measure may use another measure). Any BI
tool can read the resulting DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions.money import ratio
from finlake.operators import marts


def measures_by(
    df: DataFrame,
    dimensions: Mapping[str, Column],
    measures: Mapping[str, Column],
    derived: Mapping[str, Callable[[], Column]] | None = None,
    hidden: tuple[str, ...] = (),
) -> DataFrame:
    """``groupBy(dimensions).agg(measures)``, then derived measures; hidden ones dropped."""
    grouped = df.groupBy(*[expr.alias(name) for name, expr in dimensions.items()]).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    for name, build in (derived or {}).items():
        grouped = grouped.withColumn(name, build())
    return grouped.drop(*hidden)


def dashboard_top_customers(top: DataFrame) -> DataFrame:
    """Top customers merged by name, with each name's share of all revenue.

    ``top`` is the output of :func:`finlake.operators.insights.top_customers`,
    which carries the grand total on every row.
    """
    return measures_by(
        top,
        {"customer_name": F.col("c_name")},
        {
            "net_revenue": F.sum("total_net_revenue").cast(marts.NET),
            "_total": F.any_value("total_revenue"),
        },
        {"revenue_share": lambda: ratio("net_revenue", "_total")},
        hidden=("_total",),
    )


# Labels of the three revenue methods, in presentation order.
REVENUE_METHOD_LABELS = (
    ("Gross Extended Price", "gross_revenue"),
    ("Net of Discount", "net_revenue_discount"),
    ("Net of Discount & Tax", "net_revenue_discount_tax"),
)


def dashboard_revenue_methods(year_row: DataFrame) -> DataFrame:
    """The three revenue figures of one year as (metric_name, revenue_value) rows."""
    structs = [
        F.struct(
            F.lit(label).alias("metric_name"),
            F.col(column).cast(marts.TAXED).alias("revenue_value"),
        )
        for label, column in REVENUE_METHOD_LABELS
    ]
    return year_row.select(F.inline(F.array(*structs)))


def dashboard_segment_trend(segment_mart: DataFrame) -> DataFrame:
    return measures_by(
        segment_mart,
        {"c_mktsegment": F.col("c_mktsegment"), "year": F.col("year")},
        {"avg_order_value": F.avg("avg_order_value")},
    )


def dashboard_top_suppliers(top: DataFrame) -> DataFrame:
    """Top suppliers merged by name; the discount is a plain mean of the rows' means."""
    return measures_by(
        top,
        {"supplier_name": F.col("s_name")},
        {
            "total_revenue": F.sum("supplier_net_revenue").cast(marts.NET),
            "avg_discount": F.avg("avg_discount"),
        },
    )
