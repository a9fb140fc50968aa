"""Reports over the clean delivery, which passes every gate."""

from __future__ import annotations

from source_tables import data_root

from finlake.plans import clean_delivery as clean
from finlake.plans import queries


def test_promotion_writes_every_silver_row(spark):
    rows = clean.silver_row_counts(spark, f"{data_root()}/sf0.001").collect()
    assert len(rows) == 8
    assert all(row.difference == 0 and row.written_count > 0 for row in rows)


def test_refresh_registers_every_layer(spark):
    for _ in range(2):
        rows = clean.layer_tables(spark, f"{data_root()}/sf0.001").collect()
        layers = [row.layer for row in rows]
        assert [layers.count(x) for x in ("bronze", "silver", "gold", "monitoring")] == [8, 8, 4, 1]


def test_backlog_closes_at_zero_and_carries_over(spark):
    rows = clean.order_backlog(spark, f"{data_root()}/sf0.001").collect()
    assert rows[-1].closing_backlog == 0
    assert all(b.opening_backlog == a.closing_backlog for a, b in zip(rows, rows[1:], strict=False))


def test_gate_names_the_failed_checks_of_the_first_gate(spark):
    folder = f"{data_root()}/sf0.001"
    gate = {(r.check_name, r.table_name): r.failed_rows for r in queries.quality_gate(spark, folder).collect()}
    report = queries.validate_tables(spark, folder).collect()
    assert gate == {(r.check_name, r.table_name): r.failed_rows for r in report if not r.passed}
