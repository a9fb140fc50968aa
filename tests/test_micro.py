"""Hand-checked values on the micro data set, plus odd rows added to it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import micro
from finlake.finance import finance_suite
from finlake.operators import insights, marts, monitoring, quality, reconcile
from finlake.functions.money import truncate_cents

SUITE = finance_suite()


def _by_key(df, key):
    return {row[key]: row for row in df.collect()}


def test_net_revenue_total(spark):
    t = micro.layer(spark)
    assert reconcile.net_revenue_total(t["lineitem"]).first()[0] == D("310.1405")


def test_customer_revenue_counts_lineless_orders_and_idle_customers(spark):
    t = micro.layer(spark)
    rows = _by_key(marts.customer_revenue(t["customer"], t["orders"], t["lineitem"]), "c_custkey")
    assert rows[1].total_net_revenue == D("108.9905")
    assert rows[1].total_orders == 2
    assert rows[1].avg_order_value == 54.49525
    assert (rows[2].total_net_revenue, rows[2].total_orders) == (D("201.1500"), 2)
    assert rows[2].avg_order_value == 100.575
    assert (rows[3].total_net_revenue, rows[3].total_orders, rows[3].avg_order_value) == (0, 0, 0.0)


def test_repeated_customer_rows_count_matches_per_copy(spark):
    extra = micro.rows()["customer"] + [micro._customer(2, "MACHINERY")]
    t = micro.layer(spark, {"customer": extra})
    rows = _by_key(marts.customer_revenue(t["customer"], t["orders"], t["lineitem"]), "c_custkey")
    assert (rows[2].total_net_revenue, rows[2].total_orders) == (D("402.3000"), 4)
    assert rows[2].avg_order_value == 100.575


def test_yearly_revenue(spark):
    t = micro.layer(spark)
    rows = _by_key(marts.yearly_revenue(t["orders"], t["lineitem"]), "year")
    assert (rows[1997].gross_revenue, rows[1997].net_revenue_discount,
            rows[1997].net_revenue_discount_tax) == (D("121.14"), D("110.1405"), D("118.669835"))
    assert (rows[1998].gross_revenue, rows[1998].net_revenue_discount,
            rows[1998].net_revenue_discount_tax) == (D("200.00"), D("200.0000"), D("210.000000"))


def test_supplier_performance_keeps_idle_supplier(spark):
    t = micro.layer(spark)
    rows = _by_key(marts.supplier_performance(t["supplier"], t["lineitem"]), "s_suppkey")
    assert (rows[1].supplier_net_revenue, rows[1].avg_discount) == (D("91.1500"), 0.05)
    assert (rows[2].supplier_net_revenue, rows[2].avg_discount) == (D("218.9905"), 0.025)
    assert (rows[3].supplier_net_revenue, rows[3].avg_discount) == (0, 0.0)


def test_segment_order_value_leaves_out_lineless_orders(spark):
    t = micro.layer(spark)
    mart = marts.segment_order_value(t["customer"], t["orders"], t["lineitem"])
    rows = {(r.year, r.c_mktsegment): (r.avg_order_value, r.order_count) for r in mart.collect()}
    assert rows == {
        (1997, "BUILDING"): (108.9905, 1),
        (1997, "MACHINERY"): (1.15, 1),
        (1998, "MACHINERY"): (200.0, 1),
    }


def test_one_cent_passes_two_cents_fail(spark):
    t = micro.layer(spark)
    detail = reconcile.reconcile_order_totals(t["orders"], t["lineitem"])
    gaps = {r.o_orderkey: r.difference for r in detail.collect()}
    assert gaps == {10: D("0.01"), 12: D("0.00"), 13: D("0.02")}
    assert reconcile.order_total_check(detail).first().failed_rows == 1


def test_truncation_is_floor_to_the_cent(spark):
    df = spark.createDataFrame([(D("-1.239"),), (D("1.239"),), (None,)], "x decimal(10,3)")
    assert [r[0] for r in df.select(truncate_cents("x")).collect()] == [D("-1.24"), D("1.23"), None]


def test_unlined_orders_are_visible_in_the_left_variant(spark):
    t = micro.layer(spark)
    rows = _by_key(reconcile.order_totals_with_unlined(t["orders"], t["lineitem"]), "o_orderkey")
    assert rows[11].has_lines is False and rows[11].calculated_order_total is None
    assert rows[11].is_mismatched is False
    assert rows[13].is_mismatched is True


def test_null_rate_drops_the_line_from_sums(spark):
    extra = micro.rows()["lineitem"] + [micro._line(12, 2, 3, 1, "5.00", "0.00", "0.00")]
    extra[-1] = extra[-1][:6] + (None,) + extra[-1][7:]
    t = micro.layer(spark, {"lineitem": extra})
    assert reconcile.net_revenue_total(t["lineitem"]).first()[0] == D("310.1405")
    checks = {r.check_name: r.failed_rows for r in quality.validate_tables(t, SUITE).collect()}
    assert checks["l_discount non-null"] == 1
    assert checks["discount range"] == 1


def test_validation_passes_on_clean_micro_data(spark):
    clean = micro.rows()["orders"]
    clean[3] = micro._order(13, 2, dt.date(1998, 1, 1), "210.00")
    t = micro.layer(spark, {"orders": clean})
    local = quality.validate_tables(t, SUITE).collect()
    refs = quality.validate_references(t, SUITE).collect()
    assert len(local) == 39 and all(r.passed for r in local)
    assert len(refs) == 10 and all(r.passed for r in refs)


def test_empty_tables_report_zero_not_null(spark):
    t = {name: df.limit(0) for name, df in micro.layer(spark).items()}
    local = quality.validate_tables(t, SUITE).collect()
    refs = quality.validate_references(t, SUITE).collect()
    assert all(r.failed_rows == 0 for r in local + refs)
    assert reconcile.net_revenue_total(t["lineitem"]).first()[0] is None
    trend = monitoring.monthly_mismatch_trend(monitoring.flag_orders(t["orders"], t["lineitem"]))
    alert = monitoring.evaluate_alert(monitoring.monitoring_summary(trend)).first()
    assert (alert.alert_status, alert.mismatched_orders) == ("OK", 0)


def test_top_customers_share_and_ties(spark):
    t = micro.layer(spark)
    mart = marts.customer_revenue(t["customer"], t["orders"], t["lineitem"])
    top = insights.top_customers(mart, 2).collect()
    assert [r.c_custkey for r in top] == [2, 1]
    assert top[0].total_revenue == D("310.1405")
    assert abs(sum(r.revenue_share for r in top) - 1.0) < 1e-12


def test_alert_drill_finds_exactly_the_injected_orders(spark):
    t = micro.layer(spark)
    drill = monitoring.alert_drill(t["orders"], t["lineitem"], count=5).first()
    assert drill.injected_orders == 2
    assert drill.baseline_mismatches == 1
    assert drill.detected_mismatches == 3
    assert drill.drill_passed is True and drill.alert_status == "ALERT"
