"""Gated jobs: nothing is written when a gate fails, reruns replace tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import micro
from source_tables import data_root
from finlake.finance import finance_suite
from finlake.plans import jobs
from finlake.sources import Lakehouse, read_sources

SUITE = finance_suite()


def _clean_orders():
    orders = micro.rows()["orders"]
    orders[3] = micro._order(13, 2, dt.date(1998, 1, 1), "210.00")
    return orders


def _lake(prefix: str) -> Lakehouse:
    return Lakehouse(tempfile.mkdtemp(prefix="finlake-lake-"), prefix=prefix)


def test_dirty_sources_fail_the_silver_gate_and_write_nothing(spark):
    lake = _lake("dirty")
    sources = read_sources(spark, f"{data_root()}/sf0.001")
    landed = jobs.ingest_bronze(sources, lake, SUITE)
    assert landed.passed
    assert {r.difference for r in landed.report.collect()} == {0}
    bronze = lake.read_layer(spark, jobs.BRONZE, sources.keys())
    result = jobs.promote_silver(bronze, lake, SUITE)
    assert not result.passed and result.failures
    assert result.report.count() == 50
    assert lake.published(spark, jobs.SILVER) == {} and not os.path.exists(lake.path(jobs.SILVER, "lineitem"))


def test_clean_refresh_runs_every_stage_and_reruns_identically(spark):
    folder = tempfile.mkdtemp(prefix="finlake-clean-")
    micro.write_folder(spark, folder, {"orders": _clean_orders()})
    lake = _lake("clean")
    sources = read_sources(spark, folder)
    first = jobs.nightly_refresh(spark, sources, lake, SUITE)
    assert [(r.stage, r.ran, r.passed) for r in first.report.collect()] == [
        (stage, True, True) for stage in jobs.STAGES
    ]
    counts = {name: lake.read(spark, jobs.GOLD, name).count() for name in jobs.MARTS}
    second = jobs.nightly_refresh(spark, read_sources(spark, folder), lake, SUITE)
    assert second.passed
    assert {name: lake.read(spark, jobs.GOLD, name).count() for name in jobs.MARTS} == counts
    assert lake.read(spark, jobs.SILVER, "lineitem").count() == 4
    assert lake.read(spark, jobs.BRONZE, "orders").count() == 4
    assert "lineitem" in lake.layer_tables(spark, jobs.SILVER)


def test_failed_promotion_leaves_earlier_silver_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="finlake-clean-")
    micro.write_folder(spark, folder, {"orders": _clean_orders()})
    lake = _lake("keep")
    clean = read_sources(spark, folder)
    assert jobs.nightly_refresh(spark, clean, lake, SUITE).passed
    before = sorted(lake.read(spark, jobs.SILVER, "orders").collect())

    dirty_folder = tempfile.mkdtemp(prefix="finlake-dirty-")
    micro.write_folder(spark, dirty_folder)
    outcome = jobs.nightly_refresh(spark, read_sources(spark, dirty_folder), lake, SUITE)
    stages = {r.stage: (r.ran, r.passed) for r in outcome.report.collect()}
    assert stages["promote_silver"] == (True, False)
    assert stages["publish_gold"] == (False, False)
    assert sorted(lake.read(spark, jobs.SILVER, "orders").collect()) == before


def test_publish_gold_gate_blocks_when_revenue_leaks(spark):
    lake = _lake("leak")
    t = micro.layer(spark)
    orders = micro.rows()["orders"] + [micro._order(14, 99, dt.date(1998, 3, 1), "10.00")]
    lines = micro.rows()["lineitem"] + [micro._line(14, 1, 1, 1, "10.00", "0.00", "0.00")]
    t = micro.layer(spark, {"orders": orders, "lineitem": lines})
    result = jobs.publish_gold(t, t["lineitem"], lake)
    assert not result.passed
    assert lake.published(spark, jobs.GOLD) == {} and lake.superseded(spark, jobs.GOLD) == []
    layers = {r.layer: r.within_tolerance for r in result.extras["layers"].collect()}
    assert layers == {"bronze": True, "silver": True, "gold": False}


def test_monitor_replaces_the_trend_table(spark):
    lake = _lake("monitor")
    t = micro.layer(spark)
    first = jobs.monitor_order_totals(t["orders"], t["lineitem"], lake)
    assert first.extras["alert_status"] == "ALERT" and first.extras["mismatched_orders"] == 1
    again = jobs.monitor_order_totals(t["orders"], t["lineitem"], lake)
    assert again.report.count() == first.report.count() == 3
    assert lake.read(spark, jobs.MONITORING, jobs.TREND_TABLE).count() == 3


def test_ingest_stamps_one_load_time(spark):
    lake = _lake("stamp")
    t = micro.layer(spark)
    when = dt.datetime(2024, 5, 1, 12, 0, 0)
    jobs.ingest_bronze(t, lake, SUITE, ingested_at=when)
    bronze = lake.read(spark, jobs.BRONZE, "lineitem")
    stamps = {(r._ingested_at, r._source_table) for r in bronze.collect()}
    assert stamps == {(when, "lineitem_src")}


def test_written_layers_and_sources_are_queryable_by_name(spark):
    from finlake.sources import read_catalog_sources

    folder = f"{data_root()}/sf0.001"
    sources = read_sources(spark, folder)
    counts = {entity: df.count() for entity, df in sources.items()}
    spark.sql("CREATE SCHEMA IF NOT EXISTS feeds")
    for contract in SUITE.entities:
        path = f"{folder}/{contract.source_table}.parquet"
        spark.sql(f"CREATE TABLE IF NOT EXISTS feeds.{contract.source_table} USING parquet LOCATION '{path}'")
    by_name = read_catalog_sources(spark, "feeds")
    assert {entity: df.count() for entity, df in by_name.items()} == counts

    lake = _lake("named")
    jobs.ingest_bronze(sources, lake, SUITE)
    landed = spark.sql(f"SELECT count(*) AS n FROM {lake.table_name(jobs.BRONZE, 'lineitem')}")
    assert landed.first().n == counts["lineitem"]
