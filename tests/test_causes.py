"""Gaps between layers, causes of wrong totals, valid rows of a faulty delivery and the income statement."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from source_tables import data_root, duck_for

from finlake.finance import finance_suite
from finlake.operators import causes, quality
from finlake.plans import causes_sql as sql
from finlake.plans import clean_delivery, jobs, queries
from finlake.sources import lakehouse_of

CASES = {
    "explain_layer_gap": (queries.explain_layer_gap, sql.EXPLAIN_LAYER_GAP),
    "mismatch_causes": (queries.mismatch_causes, sql.MISMATCH_CAUSES),
    "promote_valid_rows": (queries.promote_valid_rows, sql.PROMOTE_VALID_ROWS),
    "income_statement": (clean_delivery.income_statement, sql.INCOME_STATEMENT),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, folder, name):
    query, reference = CASES[name]
    path = f"{data_root()}/{folder}"
    with duck_for(path) as duck:
        expected = duck.execute(reference)
        columns = [c[0] for c in expected.description]
        found = query(spark, path)
        assert found.columns == columns
        assert_same_rows(found.collect(), expected.fetchall(), ordered=name == "explain_layer_gap")


def test_bridge_adds_up(spark):
    *causes_of_gap, gold = [r.amount for r in queries.explain_layer_gap(spark, f"{data_root()}/odd").collect()]
    assert sum(causes_of_gap) == gold


def test_promoted_rows_pass_every_check_and_a_rerun_replaces_them(spark):
    path, suite = f"{data_root()}/odd", finance_suite()
    counts = [sorted(queries.promote_valid_rows(spark, path).collect()) for _ in range(2)]
    assert counts[0] == counts[1]
    lake = lakehouse_of(spark, path)
    silver = lake.read_layer(spark, jobs.SILVER, suite.entity_names)
    assert jobs.validate_silver(silver, suite).where("NOT passed").isEmpty()
    quality.quality_gate(quality.validate_references(silver, suite))
    for row in counts[0]:
        held = lake.read(spark, jobs.QUARANTINE, row.table_name)
        assert sum(r.copies for r in held.collect()) == row.rejected_count
        assert held.where("reason IS NULL").isEmpty()


def test_each_cause_is_told_apart(spark):
    """Rows made up for the test: one order per cause, each line worth 10.00."""
    orders = spark.createDataFrame(
        [(1, "10.00"), (1, "99.00"), (2, "10.00"), (3, "10.00"), (4, "30.00"), (5, "-10.00"), (6, "55.00"), (7, "10.00"), (8, None)], "o_orderkey bigint, price string"
    ).selectExpr("o_orderkey", "CAST(price AS DECIMAL(15,2)) AS o_totalprice", "DATE'1997-01-01' AS o_orderdate")
    lines = spark.createDataFrame(
        [(1, 1, "10", "a"), (2, 1, "10", "a"), (2, 1, "10", "a"), (3, 1, "10", "a"), (3, 1, "10", "b"), (4, 1, "10", "a"), (4, 2, None, "a"),
         (5, 1, "10", "a"), (6, 1, "10", "a"), (7, 1, "10", "a"), (8, 1, "10", "a")],
        "l_orderkey bigint, l_linenumber int, price string, l_comment string",
    ).selectExpr("l_orderkey", "l_linenumber", "l_comment", "CAST(price AS DECIMAL(15,2)) AS l_extendedprice", "0.00BD AS l_discount", "0.00BD AS l_tax")
    found = {r.o_orderkey: r.cause for r in causes.mismatch_causes(orders, lines).collect()}
    assert found == {1: "resent order", 2: "repeated lines", 3: "reused line number", 4: "incomplete line", 5: "wrong sign", 6: "unexplained"}
