"""Column expressions shared by the operators."""

from finlake.functions.money import (
    gross_revenue,
    line_order_total,
    net_revenue,
    ratio,
    tax_inclusive_revenue,
    truncate_cents,
)
from finlake.functions.rows import fails, present, rows_from_columns

__all__ = [
    "fails",
    "gross_revenue",
    "line_order_total",
    "net_revenue",
    "present",
    "ratio",
    "rows_from_columns",
    "tax_inclusive_revenue",
    "truncate_cents",
]
