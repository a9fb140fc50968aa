"""Per-order state of the streaming mismatch series (runs in Python workers).

Orders with neighbouring keys share one entry of the state store, as each visit
to the store costs far more than the rows of an order.

State per order key: the running sum of its lines' truncated totals, the
number of lines that added to it, the number of lines seen and the order
rows seen, as (stated total, date) with their number of copies. Whenever
new rows of the order arrive, the order's flag rows before and after are
compared and only the change is emitted, as (month, difference, change in
row count).

This module imports nothing from its package so that it can be shipped to
executors by value.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal, localcontext

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

STATE_SCHEMA = (
    "seen array<struct<order_key: bigint, line_sum: decimal(38,2), adding_lines: bigint, lines: bigint, "
    "orders: array<struct<total_price: decimal(38,2), order_date: date, copies: bigint>>>>"
)
#: Order keys that differ only in so many low bits share an entry of the state store.
ENTRY_BITS = 7
DELTA_SCHEMA = "order_year_month string, order_year int, order_month int, difference decimal(38,2), delta bigint"
FlagChange = Row("order_year_month", "order_year", "order_month", "difference", "delta")
# Digits kept by running sums: Python's default of 28 is less than decimal(38,2) holds.
PRECISION = 38


@dataclass
class SeenOrder:
    """What has arrived of one order. Repeated order rows do not make it larger."""

    line_sum: Decimal = Decimal("0.00")
    adding_lines: int = 0
    lines: int = 0
    orders: Counter[tuple[Decimal | None, dt.date | None]] = field(default_factory=Counter)

    @classmethod
    def from_state(cls, saved: tuple | None) -> SeenOrder:
        if saved is None:
            return cls()
        line_sum, adding_lines, lines, orders = saved
        return cls(line_sum, adding_lines, lines, Counter({(price, date): copies for price, date, copies in orders}))

    def to_state(self) -> tuple:
        return self.line_sum, self.adding_lines, self.lines, [(*order, copies) for order, copies in self.orders.items()]

    def add(self, row: Row) -> None:
        if row.is_order:
            self.orders[row.total_price, row.order_date] += 1
            return
        self.lines += 1
        if row.line_total is not None:
            self.line_sum += row.line_total
            self.adding_lines += 1

    def flags(self) -> Counter[tuple]:
        """(year_month, year, month, difference) -> order rows; none before the first line."""
        found: Counter[tuple] = Counter()
        for (price, date), copies in self.orders.items() if self.lines else ():
            difference = abs(price - self.line_sum) if price is not None and self.adding_lines else None
            month = (f"{date.year:04d}-{date.month:02d}", date.year, date.month) if date else (None, None, None)
            found[(*month, difference)] += copies
        return found


def fold(saved: tuple | None, rows: Iterable[Row]) -> tuple[tuple, list[tuple]]:
    """The order's new state and the changes of its flag rows, from its saved state and its new rows."""
    with localcontext() as context:
        context.prec = PRECISION
        order = SeenOrder.from_state(saved)
        changes = order.flags()
        for flag in changes:
            changes[flag] *= -1
        for row in rows:
            order.add(row)
        changes.update(order.flags())
    return order.to_state(), [(*flag, change) for flag, change in changes.items() if change]


def fold_entry(saved: Iterable[tuple], rows: Iterable[Row]) -> tuple[list[tuple], list[tuple]]:
    """:func:`fold` for the orders of one entry: their new states, each after its key, and all changes."""
    # Plain tuples, as the state store does not take back the nested rows that it gives.
    states = {key: (*sums, [tuple(order) for order in orders]) for key, *sums, orders in saved}
    arrived: dict[int | None, list[Row]] = {}
    for row in rows:
        arrived.setdefault(row.order_key, []).append(row)
    changes: list[tuple] = []
    for key, own in arrived.items():
        states[key], changed = fold(states.get(key), own)
        changes += changed
    return [(key, *state) for key, state in states.items()], changes


class OrderFlagChanges(StatefulProcessor):
    """Keeps :class:`SeenOrder` per order key and emits how its flag rows change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", STATE_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        saved = self._seen.get()
        states, changes = fold_entry(saved[0] if saved else (), rows)
        self._seen.update((states,))
        return iter([FlagChange(*change) for change in changes])
