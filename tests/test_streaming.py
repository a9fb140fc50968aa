"""The streamed monthly series equals the batch series, across restarts and late lines."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from source_tables import data_root
from finlake.operators import monitoring
from finlake.plans import queries
from finlake.streaming import mismatch_trend

PARTS = 3


def _split(df, key: str, folder: str, parts: int) -> None:
    """Writes ``df`` as ``parts`` files in ``folder``, one per hash bucket of ``key``."""
    for i in range(parts):
        df.where(F.pmod(F.hash(key), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(
            folder
        )


def _run(spark, orders_dir, lines_dir, root):
    session = mismatch_trend.stream_session(spark)
    orders, lines = mismatch_trend.stream_sources(session, orders_dir, lines_dir, files_per_batch=1)
    query = mismatch_trend.start_mismatch_trend(orders, lines, root, trigger={"availableNow": True})
    query.awaitTermination()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_matches_batch_with_late_lines_and_a_restart(spark, folder):
    source = f"{data_root()}/{folder}"
    orders = spark.read.parquet(f"{source}/order_src.parquet")
    lines = spark.read.parquet(f"{source}/lineitem_src.parquet")
    expected = monitoring.monthly_mismatch_trend(monitoring.flag_orders(orders, lines)).collect()

    work = tempfile.mkdtemp(prefix="finlake-stream-")
    orders_dir, lines_dir, root = f"{work}/orders", f"{work}/lines", f"{work}/state"
    # Most lines arrive first, before half of their orders; after a restart
    # the other orders arrive, and with them a quarter of the lines, late.
    late = F.pmod(F.hash("l_orderkey", "l_linenumber"), F.lit(4)) == 0
    _split(lines.where(~late), "l_orderkey", lines_dir, PARTS)
    _split(orders.where(F.col("o_orderkey") % 2 == 0), "o_orderkey", orders_dir, 2)
    _run(spark, orders_dir, lines_dir, root)
    partial = mismatch_trend.read_trend(spark, root).collect()
    assert sum(r.total_orders for r in partial) < sum(r.total_orders for r in expected)

    _split(orders.where(F.col("o_orderkey") % 2 == 1), "o_orderkey", orders_dir, 2)
    _split(lines.where(late), "l_orderkey", lines_dir, 1)
    _run(spark, orders_dir, lines_dir, root)
    actual = mismatch_trend.read_trend(spark, root).collect()
    assert_same_rows(actual, expected)


def test_rerun_without_new_files_changes_nothing(spark):
    source = f"{data_root()}/sf0.001"
    work = tempfile.mkdtemp(prefix="finlake-stream-")
    root = f"{work}/state"
    orders_path = mismatch_trend.file_pattern(f"{source}/order_src.parquet")
    lines_path = mismatch_trend.file_pattern(f"{source}/lineitem_src.parquet")
    _run(spark, orders_path, lines_path, root)
    first = mismatch_trend.read_trend(spark, root).collect()
    _run(spark, orders_path, lines_path, root)
    assert mismatch_trend.read_trend(spark, root).collect() == first


def test_replaced_feed_is_read_anew(spark):
    source, feeds = f"{data_root()}/sf0.001", tempfile.mkdtemp(prefix="finlake-stream-")
    orders = spark.read.parquet(f"{source}/order_src.parquet")
    lines = spark.read.parquet(f"{source}/lineitem_src.parquet")
    lines.toPandas().to_parquet(f"{feeds}/lineitem_src.parquet")
    for kept in (orders, orders.where("o_orderkey % 2 = 0"), orders):
        kept.toPandas().to_parquet(f"{feeds}/order_src.parquet")
        expected = monitoring.monthly_mismatch_trend(monitoring.flag_orders(kept, lines)).collect()
        assert_same_rows(queries.stream_mismatch_trend(spark, feeds).collect(), expected)


def test_batch_writes_only_its_months_and_counts_once(spark):
    sink = mismatch_trend.TrendSink(tempfile.mkdtemp(prefix="finlake-stream-"))
    schema = mismatch_trend.order_state.DELTA_SCHEMA
    deltas = lambda *rows: spark.createDataFrame([(m, m and int(m[:4]), m and int(m[5:]), D(gap), n) for m, gap, n in rows], schema)
    parts = lambda: sink.tables.published(spark, mismatch_trend.STREAMED)[mismatch_trend.SERIES]
    counts = lambda: {r.order_year_month: (r.total_orders, r.mismatched_orders_count, r.max_difference) for r in mismatch_trend.read_trend(spark, sink.root).collect()}

    sink(deltas(("2001-01", "0.00", 3), ("2001-02", "9.00", 2), (None, "0.00", 1)), 0)
    first = parts()
    change = deltas(("2001-02", "9.00", -2), ("2001-02", "5.00", 2), (None, "0.00", -1))
    for _ in range(2):  # the second time as after a stop before the stream noted the batch
        sink(change, 1)
        assert counts() == {"2001-01": (3, 0, D("0.00")), "2001-02": (2, 2, D("5.00"))}
    assert parts()["2001-01"] == first["2001-01"] and parts()["2001-02"] != first["2001-02"]
