"""Judging a faulty delivery: whole rows are moved once, and every row keeps the reason against it."""

from __future__ import annotations

import os
import tempfile

import micro
import pytest

from finlake.finance import finance_suite
from finlake.operators import quarantine
from finlake.plans import deliveries, jobs
from finlake.sources import Lakehouse

SUITE = finance_suite()


class WatchedLakehouse(Lakehouse):
    """Notes how often the rows of each staged table are exchanged with their comment."""

    exchanged: list[int] = []

    def stage(self, df, layer, name, *rest, **more):
        plan = df._jdf.queryExecution().executedPlan()
        nodes, found = [plan.initialPlan() if "AdaptiveSparkPlan" in plan.nodeName() else plan], 0
        while nodes:
            node = nodes.pop()
            found += node.nodeName() == "Exchange" and "l_comment" in node.schema().simpleString()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        self.exchanged.append(found)
        return super().stage(df, layer, name, *rest, **more)


def test_whole_lines_are_moved_once(spark):
    lake = WatchedLakehouse(tempfile.mkdtemp(prefix="finlake-judged-"), register=False)
    WatchedLakehouse.exchanged.clear()
    assert jobs.promote_valid_rows(micro.layer(spark), lake, SUITE).passed
    assert sum(lake.exchanged) == 1


def test_rows_sorted_by_one_task_do_not_grow_with_the_delivery(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "ROWS_PER_TASK", 20)
    tasks = spark.sparkContext.defaultParallelism
    orders = [micro._order(n, 1, micro.dt.date(1998, 1, 1), "10.00") for n in range(40 * tasks)]
    lines = [micro._line(n, 1, 1, 1, "10.00", "0.00", "0.00") for n in range(40 * tasks)]
    judged = []

    class JudgedLakehouse(Lakehouse):
        """Notes how many rows of orders and lines each task judged."""

        def stage(self, df, layer, name, *rest, **more):
            staged = super().stage(df, layer, name, *rest, **more)
            if name == "orders_lineitem":
                files = self.read_staged(spark, layer, staged).groupBy("_metadata.file_path").count()
                judged.extend(row["count"] for row in files.collect())
            return staged

    lake = JudgedLakehouse(tempfile.mkdtemp(prefix="finlake-judged-"), register=False)
    assert jobs.promote_valid_rows(micro.layer(spark, {"orders": orders, "lineitem": lines}), lake, SUITE).passed
    assert sum(judged) == 80 * tasks and len(judged) > 2 * tasks
    assert lake.read(spark, jobs.SILVER, "lineitem").count() == 40 * tasks


def test_each_line_keeps_its_reason(spark):
    # Made up for the test: a repeated line, two lines of one number, a part, a supplier and an order that do not exist.
    orders = [micro._order(n, 1, micro.dt.date(1998, 1, 1), "10.00") for n in (1, 2, 3, 4, 5)]
    lines = [micro._line(1, 1, 1, 1, "10.00", "0.00", "0.00")] * 2 + [
        micro._line(2, 1, 1, 1, "4.00", "0.00", "0.00"), micro._line(2, 1, 1, 1, "6.00", "0.00", "0.00"),
        micro._line(3, 1, 99, 1, "5.00", "0.00", "0.00"), micro._line(3, 2, 1, 1, "5.00", "0.00", "0.00"),
        micro._line(4, 1, 1, 99, "10.00", "0.00", "0.00"), micro._line(6, 1, 1, 1, "10.00", "0.00", "0.00"),
        micro._line(5, 1, 1, 1, "9.00", "0.00", "0.00"),
    ]
    lake = Lakehouse(tempfile.mkdtemp(prefix="finlake-judged-"), register=False)
    assert jobs.promote_valid_rows(micro.layer(spark, {"orders": orders, "lineitem": lines}), lake, SUITE).passed
    held = lake.read(spark, jobs.QUARANTINE, "lineitem").collect()
    assert sorted((r.l_orderkey, r.l_linenumber, r.copies, r.reason) for r in held) == [
        (1, 1, 1, "repeated row"),
        (2, 1, 1, "lineitem composite PK unique"), (2, 1, 1, "lineitem composite PK unique"),
        (3, 1, 1, "lineitem -> part"), (3, 2, 1, "another row of the order is held back"),
        (4, 1, 1, "lineitem -> supplier"), (5, 1, 1, "order-total reconciliation"), (6, 1, 1, "lineitem -> orders"),
    ]
    assert [r.o_orderkey for r in lake.read(spark, jobs.SILVER, "orders").collect()] == [1]


def test_drill_stops_between_silver_tables_before_orders_are_judged(spark):
    lake = deliveries.StoppingLakehouse(tempfile.mkdtemp(prefix="finlake-judged-"), register=False)
    with pytest.raises(deliveries.StoppedRun):
        jobs.promote_valid_rows(micro.layer(spark), lake, SUITE)
    written = {path.split("/")[-2] for path in lake.superseded(spark, jobs.SILVER)}
    assert written == {"region", "nation", "customer", "supplier", "part"} and lake.published(spark, jobs.SILVER) == {}
    assert not any("order" in name for name in os.listdir(lake.path(jobs.JUDGED, "")))
