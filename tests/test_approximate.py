"""Approximate operators stay within their stated error against exact answers."""

from __future__ import annotations

import pytest

from source_tables import data_root, duck_for
from finlake.finance import ENTITIES
from finlake.plans import queries as q
from finlake.plans import queries_sql as sql

FRACTIONS = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_counts_within_five_percent(spark, folder):
    path = f"{data_root()}/{folder}"
    con = duck_for(path)
    tables = {c.entity: c.source_table for c in ENTITIES}
    rows = q.approx_column_profile(spark, path).collect()
    assert len(rows) == sum(len(c.columns) for c in ENTITIES)
    for r in rows:
        exact_distinct, exact_rows, exact_nulls = con.execute(
            f'SELECT count(DISTINCT "{r.column_name}"), count(*), '
            f'count(*) FILTER (WHERE "{r.column_name}" IS NULL) FROM {tables[r.table_name]}'
        ).fetchall()[0]
        assert (r.row_count, r.null_count) == (exact_rows, exact_nulls)
        if exact_distinct <= 1:
            assert r.approx_distinct == exact_distinct, r
        else:
            assert abs(r.approx_distinct - exact_distinct) <= 0.05 * exact_distinct, r


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_percentiles_are_actual_gaps_with_rank_error_bounded(spark, folder):
    path = f"{data_root()}/{folder}"
    con = duck_for(path)
    gaps = [
        row[0]
        for row in con.execute(
            f"SELECT difference FROM ({sql.RECONCILE_ORDER_TOTALS}) "
            "WHERE difference IS NOT NULL ORDER BY difference"
        ).fetchall()
    ]
    n = len(gaps)
    result = q.discrepancy_percentiles(spark, path).first()
    assert result.n_differences == n
    for name, fraction in FRACTIONS.items():
        value = getattr(result, name)
        ranks = [i + 1 for i, g in enumerate(gaps) if g == value]
        assert ranks, f"{name}={value} is not an actual gap"
        target = fraction * n
        best = min(abs(rank - target) for rank in ranks)
        assert best <= 0.001 * n + 1, (name, value, best)
