"""Properties that hold for any input, checked on generated small tables.

The generated rows are made up for the tests: small key ranges force
repeated keys, NULLs appear in keys, rates and prices, and some lines point
at orders that do not exist.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import micro
from source_tables import data_root
from finlake.finance import finance_suite
from finlake.operators import marts, monitoring, quality, reconcile
from finlake.plans import queries as q

SUITE = finance_suite()
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

money = st.one_of(st.none(), st.decimals(min_value=D("-5.00"), max_value=D("500.00"), places=2))
rate = st.one_of(st.none(), st.sampled_from([D("0.00"), D("0.05"), D("0.10"), D("0.11"), D("-0.01")]))
date = st.one_of(st.none(), st.dates(min_value=dt.date(1996, 1, 1), max_value=dt.date(1998, 12, 31)))

customers = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["BUILDING", "building", None])),
    max_size=6,
)
orders = st.lists(st.tuples(st.integers(1, 8), st.one_of(st.none(), st.integers(1, 5)), money, date),
                  max_size=10)
lines = st.lists(st.tuples(st.integers(1, 9), st.integers(1, 3), money, rate, rate), max_size=14)


def _tables(spark, customer_rows, order_rows, line_rows):
    c = [micro._customer(k, seg) for k, seg in customer_rows]
    o = [(k, cust, "O", total, d, "1-URGENT", "clerk", 0, "o") for k, cust, total, d in order_rows]
    day = dt.date(1998, 2, 1)
    li = [(k, 1, 1, n, D("1.00"), price, disc, tax, "N", "O", day, day, day, "NONE", "AIR", "l")
          for k, n, price, disc, tax in line_rows]
    return micro.layer(spark, {"customer": c, "orders": o, "lineitem": li})


@SETTINGS
@given(customers, orders, lines)
def test_customer_mart_conserves_revenue(spark, customer_rows, order_rows, line_rows):
    t = _tables(spark, customer_rows, order_rows, line_rows)
    mart = marts.customer_revenue(t["customer"], t["orders"], t["lineitem"])
    in_mart = mart.agg(F.sum("total_net_revenue")).first()[0] or D(0)
    # Brute force: every (customer row, order row, line row) with equal keys.
    c, o, li = (t[n].collect() for n in ("customer", "orders", "lineitem"))
    expected = sum(
        (line.l_extendedprice * (1 - line.l_discount))
        for cust in c for order in o for line in li
        if cust.c_custkey is not None and cust.c_custkey == order.o_custkey
        and order.o_orderkey == line.l_orderkey
        and line.l_extendedprice is not None and line.l_discount is not None
    )
    assert in_mart == expected


@SETTINGS
@given(customers, orders, lines)
def test_fused_checks_equal_single_checks(spark, customer_rows, order_rows, line_rows):
    t = _tables(spark, customer_rows, order_rows, line_rows)
    fused = {(r.table_name, r.check_name): r.failed_rows
             for r in quality.validate_tables(t, SUITE).collect()}
    for rule in SUITE.not_null_rules() + list(SUITE.row_rules):
        single = quality.check_predicate(
            t[rule.entity], rule.entity, rule.check_name, F.expr(rule.condition)
        ).first().failed_rows
        assert fused[(rule.entity, rule.check_name)] == single
    for contract in SUITE.entities:
        dups = t[contract.entity].groupBy(*contract.key).count().where("count > 1").count()
        assert fused[(contract.entity, contract.unique_check_name)] == dups
    separate = sorted(
        quality.duplicate_key_counts(t, SUITE.key_sets())
        .unionByName(quality.orphan_counts(t, SUITE.references)).collect()
    )
    combined = sorted(quality.key_checks(t, SUITE.key_sets(), SUITE.references).collect())
    assert combined == separate


@SETTINGS
@given(orders, lines, st.integers(0, 4))
def test_injected_errors_are_all_detected(spark, order_rows, line_rows, count):
    t = _tables(spark, [], order_rows, line_rows)
    drill = monitoring.alert_drill(t["orders"], t["lineitem"], count=count).first()
    assert drill.injected_orders <= count
    assert drill.new_mismatches == drill.injected_orders
    assert drill.drill_passed


def test_results_do_not_depend_on_partitioning(spark):
    folder = f"{data_root()}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append((
                sorted(q.customer_revenue(spark, folder).collect(), key=repr),
                sorted(q.validate_references(spark, folder).collect(), key=repr),
                q.monthly_mismatch_trend(spark, folder).collect(),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_sources_read_by_catalog_name_match_files(spark):
    folder = f"{data_root()}/sf0.001"
    by_path = spark.read.parquet(f"{folder}/lineitem_src.parquet")
    by_name = q._src(spark, folder)["lineitem"]
    assert by_name.schema == by_path.schema
    assert reconcile.net_revenue_total(by_name).first() == reconcile.net_revenue_total(by_path).first()
