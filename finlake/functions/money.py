"""Exact money expressions.

All amounts stay decimal from input to output: floating point would give
the wrong cent on a fraction of lines once amounts are truncated. With money
as ``decimal(p,2)`` and rates as ``decimal(q,2)``, Spark types net revenue as
``decimal(*,4)`` and tax-inclusive revenue as ``decimal(*,6)``, and sums of
both are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_revenue(price: str | Column = "l_extendedprice") -> Column:
    return _col(price)


def net_revenue(
    price: str | Column = "l_extendedprice", discount: str | Column = "l_discount"
) -> Column:
    """price * (1 - discount); NULL if either input is NULL."""
    return _col(price) * (F.lit(1) - _col(discount))


def tax_inclusive_revenue(
    price: str | Column = "l_extendedprice",
    discount: str | Column = "l_discount",
    tax: str | Column = "l_tax",
) -> Column:
    """price * (1 - discount) * (1 + tax): the tax is added, not removed."""
    return net_revenue(price, discount) * (F.lit(1) + _col(tax))


def truncate_cents(amount: str | Column) -> Column:
    """The largest multiple of 0.01 not above ``amount`` (-1.239 -> -1.24)."""
    return F.floor(_col(amount), 2)


def line_order_total(
    price: str | Column = "l_extendedprice",
    discount: str | Column = "l_discount",
    tax: str | Column = "l_tax",
) -> Column:
    """A line's share of its order total: net cut to the cent, taxed, cut again."""
    return truncate_cents(truncate_cents(net_revenue(price, discount)) * (F.lit(1) + _col(tax)))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL.

    Each input is referenced once, so projections around a top-k can be
    collapsed and the top-k stays a bounded heap.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
