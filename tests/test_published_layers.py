"""Layers change at once or not at all; failed gates name what failed and leave a record."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import micro
import pytest
from pyspark.sql import functions as F
from source_tables import data_root

from finlake.__main__ import run
from finlake.finance import finance_suite
from finlake.operators import monitoring, quality
from finlake.plans import corrections, deliveries, jobs
from finlake.sources import Lakehouse

SUITE = finance_suite()


@pytest.fixture
def lake():
    return Lakehouse(tempfile.mkdtemp(prefix="finlake-published-"), prefix="published", register=False)


def _numbers(spark, *numbers):
    return spark.createDataFrame([(n,) for n in numbers], "n int")


def test_stopped_write_leaves_all_tables_of_a_layer(spark, lake):
    lake.write_layer({"a": _numbers(spark, 1), "b": _numbers(spark, 1)}, "layer")
    broken = _numbers(spark, 2).select(F.raise_error(F.lit("stopped")).cast("int").alias("n"))
    reader = lake.read(spark, "layer", "a")
    with pytest.raises(Exception, match="stopped"):
        lake.write_layer({"a": _numbers(spark, 2, 2), "b": broken}, "layer")
    assert [lake.read(spark, "layer", name).collect() for name in "ab"] == [[(1,)], [(1,)]]
    lake.write_layer({"a": _numbers(spark, 2, 2), "b": _numbers(spark, 2)}, "layer")
    assert lake.read(spark, "layer", "a").count() == 2
    assert reader.collect() == [(1,)]  # a reader that began earlier keeps its rows
    assert len(lake.superseded(spark, "layer")) >= 3


def test_parts_are_replaced_apart_and_sql_readers_follow(spark):
    lake = Lakehouse(tempfile.mkdtemp(prefix="finlake-parts-"), prefix="parts")
    rows = spark.createDataFrame([("x", 1), ("y", 2), (None, 3), ("it's", 4)], "k string, n int")
    lake.publish(spark, "layer", lake.stage_parts(rows, "layer", "t", "k", ["x", "y", None, "it's"]))
    lake.publish(spark, "layer", lake.stage_parts(rows.where("k = 'y'").withColumn("n", F.lit(9)), "layer", "t", "k", ["y"]), [("t", "x")])
    for found in (lake.read(spark, "layer", "t"), spark.table(lake.table_name("layer", "t"))):
        assert sorted(found.collect(), key=str) == sorted([("y", 9), (None, 3), ("it's", 4)], key=str)
    assert lake.read_parts(spark, "layer", "t", ["None"]).collect() == [(None, 3)]
    lake.overwrite(rows.limit(1), "layer", "t")
    assert spark.table(lake.table_name("layer", "t")).count() == 1


def test_values_that_a_type_would_change_stop_the_promotion(spark, lake):
    orders = micro.rows()["orders"]
    orders[3] = micro._order(13, 2, micro.dt.date(1998, 1, 1), "210.00")
    bronze = micro.layer(spark, {"orders": orders})
    finer = bronze | {"part": bronze["part"].withColumn("p_retailprice", F.col("p_retailprice").cast("decimal(15,3)") + F.lit(Decimal("0.004")))}
    result = jobs.promote_silver(finer, lake, SUITE)
    assert not result.passed and result.failures == [("p_retailprice changed by its type", "part", finer["part"].count())]
    assert lake.published(spark, jobs.SILVER) == {} and lake.superseded(spark, jobs.SILVER) == []
    same = bronze | {"part": bronze["part"].withColumn("p_retailprice", F.col("p_retailprice").cast("string"))}
    assert jobs.promote_silver(same, lake, SUITE).passed


def test_failed_jobs_name_every_check(spark, lake):
    with pytest.raises(jobs.JobFailed, match="c_mktsegment") as failed:
        run(spark, "ingest_bronze", f"{data_root()}/sf0.001", lake.root)
        run(spark, "promote_silver", f"{data_root()}/sf0.001", lake.root, delivery=7)
    wrong = {(r.check_name, r.table_name): r.failed_rows for r in failed.value.result.report.collect() if not r.passed}
    assert all(check in str(failed.value) for check, _ in wrong)
    kept = {(r.check_name, r.table_name): r.failed_rows for r in jobs.check_history(spark, lake).where("delivery = 7 AND failed_rows > 0").collect()}
    assert kept == wrong
    with pytest.raises(quality.QualityGateError) as stop:
        jobs.stop_at_failed_gate(lake.read_layer(spark, jobs.BRONZE, SUITE.entity_names), SUITE)
    assert {r.gate for r in stop.value.report.collect()} == {1} and len(stop.value.failures) == stop.value.report.count()


@pytest.mark.parametrize("broken", ["flag_totals", "evaluate_alert"])
def test_drill_fails_with_broken_monitoring(spark, monkeypatch, broken):
    tables = micro.layer(spark)
    assert monitoring.alert_drill(tables["orders"], tables["lineitem"], count=1).first().drill_passed
    right = getattr(monitoring, broken)
    wrong = {
        "flag_totals": lambda detail, tolerance: right(detail, Decimal(1000)),
        "evaluate_alert": lambda summary: right(summary.withColumn("total_mismatched_orders", F.lit(0))),
    }
    monkeypatch.setattr(monitoring, broken, wrong[broken])
    assert not monitoring.alert_drill(tables["orders"], tables["lineitem"], count=1).first().drill_passed


def test_only_changed_months_are_written(spark, lake):
    tables = micro.layer(spark)
    trend = monitoring.monthly_mismatch_trend(monitoring.flag_orders(tables["orders"], tables["lineitem"]))
    months = jobs.publish_trend(trend, lake)
    before = lake.published(spark, jobs.MONITORING)[jobs.TREND_TABLE]
    assert len(months) == len(before) == 3 and jobs.publish_trend(trend, lake) == []
    changed = trend.withColumn("total_orders", F.when(F.col("order_year_month") == sorted(before)[0], 99).otherwise(F.col("total_orders")).cast("bigint"))
    assert jobs.publish_trend(changed, lake) == [sorted(before)[0]]
    after = lake.published(spark, jobs.MONITORING)[jobs.TREND_TABLE]
    assert [month for month in before if before[month] != after[month]] == [sorted(before)[0]]
    assert sorted(lake.read(spark, jobs.MONITORING, jobs.TREND_TABLE).collect(), key=str) == sorted(changed.collect(), key=str)


def test_corrections_equal_a_series_over_corrected_orders(spark, lake):
    folder = f"{data_root()}/sf0.001"
    orders, lines = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("order_src", "lineitem_src"))
    corrections.store_orders(orders, lines, lake)
    wrong = monitoring.flag_orders(orders, lines).where("is_mismatched AND order_year = 1996")
    right = wrong.groupBy("o_orderkey").agg(F.max("calculated_order_total").alias("corrected_total"))
    for _ in range(2):
        corrections.merge_corrections(right, lines, lake)
        fixed = orders.join(right, "o_orderkey", "left").withColumn("o_totalprice", F.coalesce("corrected_total", "o_totalprice"))
        expected = monitoring.monthly_mismatch_trend(monitoring.flag_orders(fixed, lines)).collect()
        assert sorted(lake.read(spark, jobs.MONITORING, jobs.TREND_TABLE).collect(), key=str) == sorted(expected, key=str)
        assert lake.read(spark, jobs.SILVER, corrections.ORDERS).count() == orders.count()


def test_readers_find_the_earlier_layer_after_a_stop(spark):
    rows = deliveries.recovery_drill(spark, f"{data_root()}/sf0.001").collect()
    counts = {moment: {r.table_name: r.row_count for r in rows if r.moment == moment} for moment in ("published", "stopped", "rerun")}
    assert counts["stopped"] == counts["published"] != counts["rerun"] and len(counts["rerun"]) == 8
