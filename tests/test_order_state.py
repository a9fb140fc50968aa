"""The per-order fold of the streamed series, checked without Spark.

Whatever the arrival order and batching of an order's rows and lines, the
changes it emits must add up to the flag rows of the whole order.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from finlake.streaming import order_state

Event = Row("is_order", "total_price", "order_date", "line_total")


def _expected(events):
    orders = [(price, date) for is_order, price, date, _ in events if is_order]
    lines = [part for is_order, _, _, part in events if not is_order]
    if not lines:
        return Counter()
    adding = [p for p in lines if p is not None]
    rebuilt = sum(adding, D(0)) if adding else None
    flags = Counter()
    for price, date in orders:
        diff = None if price is None or rebuilt is None else abs(price - rebuilt)
        month = (None, None, None) if date is None else (
            f"{date.year:04d}-{date.month:02d}", date.year, date.month)
        flags[(*month, diff)] += 1
    return flags


cents = st.one_of(st.none(), st.decimals(min_value=D("-100"), max_value=D("1000"), places=2))
order_event = st.tuples(st.just(True), cents,
                        st.one_of(st.none(), st.dates(dt.date(1995, 1, 1), dt.date(1999, 12, 31))),
                        st.just(None))
line_event = st.tuples(st.just(False), st.just(None), st.just(None), cents)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(order_event, line_event), max_size=12), st.data())
def test_emitted_changes_add_up_to_the_whole_order(events, data):
    cuts = sorted(data.draw(st.lists(st.integers(0, len(events)), max_size=4)))
    state, total = None, Counter()
    for start, end in zip([0, *cuts], [*cuts, len(events)], strict=True):
        state, changes = order_state.fold(state, [Event(*event) for event in events[start:end]])
        for *flag, change in changes:
            total[tuple(flag)] += change
    assert Counter({flag: rows for flag, rows in total.items() if rows}) == _expected(events)


def test_repeated_order_rows_do_not_grow_the_state():
    order = Event(True, D("1.00"), dt.date(2001, 2, 3), None)
    state, _ = order_state.fold(None, [order] * 500)
    assert state == (D("0.00"), 0, 0, [(D("1.00"), dt.date(2001, 2, 3), 500)])
    state, changes = order_state.fold(state, [Event(False, None, None, D("0.25"))])
    assert changes == [("2001-02", 2001, 2, D("0.75"), 500)]


def test_orders_of_one_entry_are_visited_together_and_kept_apart():
    keyed = Row("order_key", "is_order", "total_price", "order_date", "line_total")
    day = dt.date(2001, 2, 3)
    order, line = (lambda key, price: keyed(key, True, D(price), day, None)), (lambda key, part: keyed(key, False, None, None, D(part)))
    saved, changes = order_state.fold_entry([], [order(1, "5.00"), line(2, "3.00"), line(1, "4.00")])
    assert changes == [("2001-02", 2001, 2, D("1.00"), 1)]
    saved, changes = order_state.fold_entry(saved, [order(2, "3.00"), line(None, "9.00")])
    assert changes == [("2001-02", 2001, 2, D("0.00"), 1)]
    assert [(key, total) for key, total, *_ in saved] == [(1, D("4.00")), (2, D("3.00")), (None, D("9.00"))]
