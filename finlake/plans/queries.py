"""Named queries over a folder of raw source tables.

Each function takes a SparkSession and the folder holding the source
tables (``customer_src``, ``order_src``, ``lineitem_src``, ``supplier_src``,
``part_src``, ``partsupp_src``, ``nation_ref``, ``region_ref`` as Parquet)
and returns a DataFrame. Read-only queries are lazy; the job queries run
their writes and return their report.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.finance import finance_suite
from finlake.functions.money import gross_revenue, net_revenue, tax_inclusive_revenue
from finlake.functions.rows import present
from finlake.operators import (
    causes,
    conform,
    insights,
    marts,
    measures,
    monitoring,
    profiling,
    quality,
    reconcile,
)
from finlake.plans import jobs
from finlake.sources import (
    Lakehouse,
    lakehouse_folder,
    lakehouse_of,
    read_sources,
    source_path,
    stamp_lineage,
)
from finlake.streaming import mismatch_trend

SUITE = finance_suite()
LOG = logging.getLogger(__name__)


def _src(spark: SparkSession, source_dir: str) -> Mapping[str, DataFrame]:
    return read_sources(spark, source_dir)


def _one(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return read_sources(spark, source_dir, [SUITE.entity(entity)])[entity]


# ------------------------------------------------------------------ revenue

def line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, net and tax-inclusive revenue of every order line, exact."""
    lines = _one(spark, source_dir, "lineitem")
    return lines.select(
        "l_orderkey",
        "l_linenumber",
        gross_revenue().alias("gross_revenue"),
        net_revenue().cast(marts.NET).alias("net_revenue"),
        tax_inclusive_revenue().cast(marts.TAXED).alias("tax_inclusive_revenue"),
    )


def order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per order key, summed from its lines (orders need not exist)."""
    return marts.order_revenue(_one(spark, source_dir, "lineitem"))


def net_revenue_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control total of net revenue over all order lines; NULL when nothing adds."""
    return reconcile.net_revenue_total(_one(spark, source_dir, "lineitem"))


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer mart: net revenue, order count and average order value per customer."""
    s = _src(spark, source_dir)
    return marts.customer_revenue(s["customer"], s["orders"], s["lineitem"])


def yearly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mart: gross, net and tax-inclusive revenue per order year."""
    s = _src(spark, source_dir)
    return present(marts.yearly_revenue(s["orders"], s["lineitem"]), "year")


def supplier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier mart: net revenue and mean line discount per supplier."""
    s = _src(spark, source_dir)
    return marts.supplier_performance(s["supplier"], s["lineitem"])


def segment_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment mart: average order value and order count per year and segment."""
    s = _src(spark, source_dir)
    mart = marts.segment_order_value(s["customer"], s["orders"], s["lineitem"])
    return present(mart, "year", "c_mktsegment")


# ------------------------------------------------------------------ questions

def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n customers with the most net revenue and their share of all revenue."""
    return insights.top_customers(customer_revenue(spark, source_dir), n)


def revenue_concentration(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Combined revenue share of the n largest customers."""
    return insights.revenue_concentration(top_customers(spark, source_dir, n), n)


def revenue_for_year(spark: SparkSession, source_dir: str, year: int = 1997) -> DataFrame:
    """The gross, net and tax-inclusive revenue of one order year."""
    s = _src(spark, source_dir)
    return insights.revenue_for_year(marts.yearly_revenue(s["orders"], s["lineitem"], year), year)


def revenue_bridge(spark: SparkSession, source_dir: str, year: int = 1997) -> DataFrame:
    """Amount removed by discount and amount added by tax in one year."""
    return insights.revenue_bridge(revenue_for_year(spark, source_dir, year))


def segment_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of segments by average order value within each year."""
    s = _src(spark, source_dir)
    mart = marts.segment_order_value(s["customer"], s["orders"], s["lineitem"])
    return present(insights.segment_ranking(mart), "year", "segment_rank", "c_mktsegment")


def segment_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading segment(s) of each year by average order value, ties kept."""
    s = _src(spark, source_dir)
    mart = marts.segment_order_value(s["customer"], s["orders"], s["lineitem"])
    ranked = insights.segment_ranking(mart)
    return present(insights.segment_leaders(ranked), "year", "c_mktsegment")


def top_suppliers(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n suppliers with the most net revenue, with their mean discount."""
    return insights.top_suppliers(supplier_performance(spark, source_dir), n)


def mart_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n largest rows of the customer and the supplier marts."""
    return insights.mart_preview(
        customer_revenue(spark, source_dir), supplier_performance(spark, source_dir), n
    )


# ------------------------------------------------------------------ dashboard

def dashboard_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard dataset: top customers merged by name, with revenue share."""
    return measures.dashboard_top_customers(top_customers(spark, source_dir, 10))


def dashboard_revenue_methods(spark: SparkSession, source_dir: str, year: int = 1997) -> DataFrame:
    """Dashboard dataset: one year's revenue by the three methods, as rows."""
    return measures.dashboard_revenue_methods(revenue_for_year(spark, source_dir, year))


def dashboard_segment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard dataset: average order value per segment and year."""
    s = _src(spark, source_dir)
    mart = marts.segment_order_value(s["customer"], s["orders"], s["lineitem"])
    return measures.dashboard_segment_trend(mart)


def dashboard_top_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard dataset: top suppliers merged by name, revenue and discount."""
    return measures.dashboard_top_suppliers(top_suppliers(spark, source_dir, 5))


# ------------------------------------------------------------------ reconciliation

def rebuild_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's total rebuilt from its lines, cut to the cent twice per line."""
    return reconcile.rebuild_order_totals(_one(spark, source_dir, "lineitem"))


def _detail(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return reconcile.reconcile_order_totals(s["orders"], s["lineitem"])


def reconcile_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stated vs rebuilt total for every order row that has lines."""
    return _detail(spark, source_dir)


def order_totals_with_unlined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order reconciliation that keeps orders without lines, flagged."""
    s = _src(spark, source_dir)
    return reconcile.order_totals_with_unlined(s["orders"], s["lineitem"])


def largest_discrepancies(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The n order reconciliation rows with the largest gaps."""
    return reconcile.largest_discrepancies(_detail(spark, source_dir), n)


def discrepancy_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest and mean order-total gap and the count above one cent."""
    return reconcile.discrepancy_stats(_detail(spark, source_dir))


def discrepancy_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles of order-total gaps, for very large order sets."""
    return reconcile.discrepancy_percentiles(_detail(spark, source_dir))


def _bronze_and_silver_lines(spark: SparkSession, source_dir: str):
    lines = _one(spark, source_dir, "lineitem")
    bronze = stamp_lineage(lines, SUITE.entity("lineitem").source_table)
    silver = conform.conform_table(bronze, "lineitem", SUITE)
    return bronze, silver


def reconcile_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze and silver net revenue control totals must be exactly equal."""
    bronze, silver = _bronze_and_silver_lines(spark, source_dir)
    return reconcile.reconcile_exact(bronze, silver)


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue of bronze, silver and the customer mart, each against the last."""
    s = _src(spark, source_dir)
    bronze, silver = _bronze_and_silver_lines(spark, source_dir)
    silver_layer = conform.conform_layer(
        {e: s[e] for e in ("customer", "orders", "lineitem")}, SUITE
    )
    mart = marts.customer_revenue(
        silver_layer["customer"], silver_layer["orders"], silver_layer["lineitem"]
    )
    return reconcile.reconcile_layers(bronze, silver, mart)


# ------------------------------------------------------------------ lineage and contracts

def stamp_lineage_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze form of the order-line feed."""
    contract = SUITE.entity("lineitem")
    return stamp_lineage(_one(spark, source_dir, "lineitem"), contract.source_table)


def lineage_sample(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ten smallest bronze order keys with their load time and source."""
    contract = SUITE.entity("orders")
    bronze = stamp_lineage(_one(spark, source_dir, "orders"), contract.source_table)
    return (
        bronze.orderBy("o_orderkey")
        .limit(n)
        .select("o_orderkey", "_ingested_at", "_source_table")
    )


def conform_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line feed in silver form: contract columns, declared types."""
    return conform.conform_table(_one(spark, source_dir, "lineitem"), "lineitem", SUITE)


def lossy_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of the eight tables that conforming to silver types would turn into NULL."""
    return conform.lossy_casts(_src(spark, source_dir), SUITE)


# ------------------------------------------------------------------ profiling

def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source column with position, type and nullability; reads no rows."""
    return profiling.profile_schema(spark, _src(spark, source_dir))


def profile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each source table."""
    return profiling.profile_row_counts(_src(spark, source_dir))


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of every source table."""
    return profiling.profile_nulls(_src(spark, source_dir))


def profile_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed min and max of the rate, quantity and price columns."""
    s = _src(spark, source_dir)
    return profiling.profile_ranges(s["lineitem"], s["part"])


def profile_non_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of zero or negative quantities and prices."""
    s = _src(spark, source_dir)
    return profiling.profile_non_positive(s["lineitem"], s["part"])


def profile_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact frequency of each discount, tax and market segment value."""
    s = _src(spark, source_dir)
    return profiling.profile_distribution(s["lineitem"], s["customer"])


def profile_blanks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose market segment is missing or blank."""
    return profiling.profile_blanks(_one(spark, source_dir, "customer"))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys that occur more than once, with their counts."""
    return profiling.duplicate_keys(
        _one(spark, source_dir, "lineitem"), "l_orderkey", "l_linenumber"
    )


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows whose customer key finds no customer."""
    s = _src(spark, source_dir)
    return profiling.orphan_rows(s["orders"], s["customer"], ["o_custkey"], ["c_custkey"])


def profile_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date."""
    return profiling.profile_date_range(_one(spark, source_dir, "orders"))


def profile_rows_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows per calendar year, exposing partial years."""
    return profiling.profile_rows_per_year(_one(spark, source_dir, "orders"))


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read-only profile of the eight feeds: counts, NULLs, keys, orphans, totals."""
    return profiling.profile_sources(_src(spark, source_dir), SUITE)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, NULL and approximate distinct counts of every column, cheaply."""
    return profiling.approx_column_profile(_src(spark, source_dir))


# ------------------------------------------------------------------ checks

def check_predicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example of a caller's rule: a line must ship no later than it is received."""
    lines = _one(spark, source_dir, "lineitem")
    return quality.check_predicate(
        lines, "lineitem", "ship before receipt", F.col("l_shipdate") <= F.col("l_receiptdate")
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated key groups for the eight entity keys."""
    return quality.check_unique(_src(spark, source_dir), SUITE)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in each of the 24 required columns."""
    return quality.check_not_null(_src(spark, source_dir), SUITE)


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose market segment is not an allowed value."""
    return quality.check_rules(_src(spark, source_dir), SUITE, ["market segment allowed"])


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose discount or tax lies outside its bounds."""
    return quality.check_rules(_src(spark, source_dir), SUITE, ["discount range", "tax range"])


def check_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose order total, quantity or price is not strictly positive."""
    names = [
        "order total positive",
        "quantity positive",
        "extended price positive",
        "retail price positive",
    ]
    return quality.check_rules(_src(spark, source_dir), SUITE, names)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose single-column foreign key finds no parent."""
    refs = [r for r in SUITE.references if len(r.child_columns) == 1]
    return quality.orphan_counts(_src(spark, source_dir), refs).drop("details")


def check_composite_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose (part, supplier) pair is not listed."""
    refs = [r for r in SUITE.references if len(r.child_columns) > 1]
    return quality.orphan_counts(_src(spark, source_dir), refs).drop("details")


def validate_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phase one of validation: the 39 table-local checks as one report."""
    return quality.validate_tables(_src(spark, source_dir), SUITE)


def validate_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phase two of validation: the ten foreign-key checks as one report."""
    return quality.validate_references(_src(spark, source_dir), SUITE)


# ------------------------------------------------------------------ monitoring

def flag_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order reconciliation with a mismatch flag and the order's month."""
    s = _src(spark, source_dir)
    return monitoring.flag_orders(s["orders"], s["lineitem"])


def monthly_mismatch_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, mismatches, amounts, largest gap and rate per order month."""
    trend = monitoring.monthly_mismatch_trend(flag_orders(spark, source_dir))
    return present(trend, "order_year_month")


def monitoring_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of the monthly mismatch series."""
    return monitoring.monitoring_summary(
        monitoring.monthly_mismatch_trend(flag_orders(spark, source_dir))
    )


def evaluate_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    """OK, or ALERT with the number of mismatched order totals."""
    return monitoring.evaluate_alert(monitoring_summary(spark, source_dir))


def inject_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with a known offset added to a few reconciling totals, in memory."""
    s = _src(spark, source_dir)
    return monitoring.inject_discrepancies(s["orders"], s["lineitem"])


def mismatched_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order months with at least one mismatched order total."""
    return monitoring.mismatched_months(
        monitoring.monthly_mismatch_trend(flag_orders(spark, source_dir))
    )


def mismatched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every mismatched order, biggest gap first."""
    return monitoring.mismatched_orders(flag_orders(spark, source_dir))


def alert_drill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Injects known errors and checks that exactly those are detected."""
    s = _src(spark, source_dir)
    return monitoring.alert_drill(s["orders"], s["lineitem"])


def explain_layer_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bridge from silver to gold revenue, one row per cause."""
    s = _src(spark, source_dir)
    return causes.explain_layer_gap(s["customer"], s["orders"], s["lineitem"])


def mismatch_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every mismatched order row with its likely cause."""
    s = _src(spark, source_dir)
    return causes.mismatch_causes(s["orders"], s["lineitem"])


# ------------------------------------------------------------------ jobs

def _lake(spark: SparkSession, source_dir: str) -> Lakehouse:
    return lakehouse_of(spark, source_dir)


def _report(result: jobs.JobResult) -> DataFrame:
    """The job's report; a failure is logged with each failed check, as it would stop a run."""
    if not result.passed:
        LOG.error("%s", jobs.JobFailed(result))
    return result.report


def _bronze_in_memory(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {e: stamp_lineage(df, SUITE.entity(e).source_table) for e, df in sources.items()}


def ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the eight source tables as bronze; returns source vs written counts."""
    return _report(jobs.ingest_bronze(_src(spark, source_dir), _lake(spark, source_dir), SUITE))


def reconcile_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """After landing, each bronze table must have the source columns plus lineage."""
    sources = _src(spark, source_dir)
    lake = _lake(spark, source_dir)
    jobs.ingest_bronze(sources, lake, SUITE)
    landed = lake.read_layer(spark, jobs.BRONZE, list(sources))
    return reconcile.reconcile_schemas(spark, sources, landed)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The failed checks of the first gate that stops a promotion; no rows when all pass."""
    silver = conform.conform_layer(_src(spark, source_dir), SUITE)
    try:
        jobs.stop_at_failed_gate(silver, SUITE)
    except quality.QualityGateError as stop:
        LOG.error("%s", stop)
        return stop.report.drop("passed")
    return spark.createDataFrame([], "gate int, check_name string, table_name string, failed_rows bigint")


def promote_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50-check validation report; silver is written only when every gate passes."""
    bronze = _bronze_in_memory(_src(spark, source_dir))
    return _report(jobs.promote_silver(bronze, _lake(spark, source_dir), SUITE))


def promote_valid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotes the valid part of a delivery; source, promoted and quarantined rows per table."""
    return _report(jobs.promote_valid_rows(_src(spark, source_dir), _lake(spark, source_dir), SUITE))


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Built vs written rows of the four marts; nothing is written unless layers reconcile."""
    sources = _src(spark, source_dir)
    silver = conform.conform_layer(sources, SUITE)
    bronze_lines = stamp_lineage(sources["lineitem"], SUITE.entity("lineitem").source_table)
    return _report(jobs.publish_gold(silver, bronze_lines, _lake(spark, source_dir)))


def monitor_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the monthly mismatch series and returns it as written."""
    sources = _src(spark, source_dir)
    silver = conform.conform_layer({e: sources[e] for e in ("orders", "lineitem")}, SUITE)
    return _report(jobs.monitor_order_totals(silver["orders"], silver["lineitem"], _lake(spark, source_dir)))


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs profile, land, promote, publish and monitor in order; one row per stage."""
    return _report(jobs.nightly_refresh(spark, _src(spark, source_dir), _lake(spark, source_dir), SUITE))


# ------------------------------------------------------------------ streaming

def stream_mismatch_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the order and line feeds to the end and returns the published series."""
    feeds = [mismatch_trend.file_pattern(source_path(source_dir, table)) for table in ("order_src", "lineitem_src")]
    root = mismatch_trend.progress_folder(spark, f"{lakehouse_folder(spark, source_dir)}/stream_mismatch_trend", feeds)
    orders, lines = mismatch_trend.stream_sources(mismatch_trend.stream_session(spark), *feeds)
    query = mismatch_trend.start_mismatch_trend(orders, lines, root, trigger={"availableNow": True})
    query.awaitTermination()
    return mismatch_trend.read_trend(spark, root)
