"""Every named query with an SQL statement returns the same rows as that SQL.

Run on the regular tables and on the odd copy, which carries NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from source_tables import data_root, duck_for
from finlake.plans import queries as q
from finlake.plans import queries_sql as sql

CASES = {
    "line_revenue": (q.line_revenue, sql.LINE_REVENUE),
    "order_revenue": (q.order_revenue, sql.ORDER_REVENUE),
    "net_revenue_total": (q.net_revenue_total, sql.NET_REVENUE_TOTAL),
    "customer_revenue": (q.customer_revenue, sql.CUSTOMER_REVENUE),
    "yearly_revenue": (q.yearly_revenue, sql.YEARLY_REVENUE),
    "supplier_performance": (q.supplier_performance, sql.SUPPLIER_PERFORMANCE),
    "segment_order_value": (q.segment_order_value, sql.SEGMENT_ORDER_VALUE),
    "top_customers": (q.top_customers, sql.TOP_CUSTOMERS),
    "revenue_concentration": (q.revenue_concentration, sql.REVENUE_CONCENTRATION),
    "revenue_for_year": (q.revenue_for_year, sql.REVENUE_FOR_YEAR),
    "revenue_bridge": (q.revenue_bridge, sql.REVENUE_BRIDGE),
    "segment_ranking": (q.segment_ranking, sql.SEGMENT_RANKING),
    "segment_leaders": (q.segment_leaders, sql.SEGMENT_LEADERS),
    "top_suppliers": (q.top_suppliers, sql.TOP_SUPPLIERS),
    "mart_preview": (q.mart_preview, sql.MART_PREVIEW),
    "dashboard_top_customers": (q.dashboard_top_customers, sql.DASHBOARD_TOP_CUSTOMERS),
    "dashboard_revenue_methods": (q.dashboard_revenue_methods, sql.DASHBOARD_REVENUE_METHODS),
    "dashboard_segment_trend": (q.dashboard_segment_trend, sql.DASHBOARD_SEGMENT_TREND),
    "dashboard_top_suppliers": (q.dashboard_top_suppliers, sql.DASHBOARD_TOP_SUPPLIERS),
    "rebuild_order_totals": (q.rebuild_order_totals, sql.REBUILD_ORDER_TOTALS),
    "reconcile_order_totals": (q.reconcile_order_totals, sql.RECONCILE_ORDER_TOTALS),
    "order_totals_with_unlined": (q.order_totals_with_unlined, sql.ORDER_TOTALS_WITH_UNLINED),
    "largest_discrepancies": (q.largest_discrepancies, sql.LARGEST_DISCREPANCIES),
    "discrepancy_stats": (q.discrepancy_stats, sql.DISCREPANCY_STATS),
    "reconcile_exact": (q.reconcile_exact, sql.RECONCILE_EXACT),
    "reconcile_layers": (q.reconcile_layers, sql.RECONCILE_LAYERS),
    "conform_table": (q.conform_table, sql.CONFORM_TABLE),
    "lossy_casts": (q.lossy_casts, sql.LOSSY_CASTS),
    "flag_orders": (q.flag_orders, sql.FLAG_ORDERS),
    "monthly_mismatch_trend": (q.monthly_mismatch_trend, sql.MONTHLY_MISMATCH_TREND),
    "monitoring_summary": (q.monitoring_summary, sql.MONITORING_SUMMARY),
    "evaluate_alert": (q.evaluate_alert, sql.EVALUATE_ALERT),
    "mismatched_months": (q.mismatched_months, sql.MISMATCHED_MONTHS),
    "mismatched_orders": (q.mismatched_orders, sql.MISMATCHED_ORDERS),
    "inject_discrepancies": (q.inject_discrepancies, sql.INJECT_DISCREPANCIES),
    "alert_drill": (q.alert_drill, sql.ALERT_DRILL),
    "profile_row_counts": (q.profile_row_counts, sql.PROFILE_ROW_COUNTS),
    "profile_nulls": (q.profile_nulls, sql.PROFILE_NULLS),
    "profile_ranges": (q.profile_ranges, sql.PROFILE_RANGES),
    "profile_non_positive": (q.profile_non_positive, sql.PROFILE_NON_POSITIVE),
    "profile_distribution": (q.profile_distribution, sql.PROFILE_DISTRIBUTION),
    "profile_blanks": (q.profile_blanks, sql.PROFILE_BLANKS),
    "duplicate_keys": (q.duplicate_keys, sql.DUPLICATE_KEYS),
    "orphan_rows": (q.orphan_rows, sql.ORPHAN_ROWS),
    "profile_date_range": (q.profile_date_range, sql.PROFILE_DATE_RANGE),
    "profile_rows_per_year": (q.profile_rows_per_year, sql.PROFILE_ROWS_PER_YEAR),
    "profile_sources": (q.profile_sources, sql.PROFILE_SOURCES),
    "check_predicate": (q.check_predicate, sql.CHECK_PREDICATE),
    "check_unique": (q.check_unique, sql.CHECK_UNIQUE),
    "check_not_null": (q.check_not_null, sql.CHECK_NOT_NULL),
    "check_domain": (q.check_domain, sql.CHECK_DOMAIN),
    "check_range": (q.check_range, sql.CHECK_RANGE),
    "check_positive": (q.check_positive, sql.CHECK_POSITIVE),
    "check_foreign_key": (q.check_foreign_key, sql.CHECK_FOREIGN_KEY),
    "check_composite_foreign_key": (q.check_composite_foreign_key, sql.CHECK_COMPOSITE_FOREIGN_KEY),
    "validate_tables": (q.validate_tables, sql.VALIDATE_TABLES),
    "validate_references": (q.validate_references, sql.VALIDATE_REFERENCES),
}

# Queries whose rows are presented in a defined order.
ORDERED = {
    "yearly_revenue",
    "segment_order_value",
    "top_customers",
    "segment_ranking",
    "top_suppliers",
    "largest_discrepancies",
    "monthly_mismatch_trend",
    "mismatched_months",
    "profile_row_counts",
    "profile_rows_per_year",
    "profile_distribution",
    "validate_tables",
    "validate_references",
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_for(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, duck, name):
    query, reference = CASES[name]
    df = query(spark, folder)
    expected = duck.execute(reference).fetchall()
    actual = df.collect()
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_columns_are_stable(spark, folder, duck, name):
    query, reference = CASES[name]
    df = query(spark, folder)
    described = duck.execute(f"DESCRIBE {reference}").fetchall()
    assert df.columns == [row[0] for row in described]
