"""Physical plans have the shape the operators promise."""

from __future__ import annotations

from decimal import Decimal

from source_tables import data_root
from finlake.operators import monitoring
from finlake.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _source(name: str) -> str:
    return f"{data_root()}/sf0.01"


def test_top_k_uses_a_bounded_heap_not_a_global_sort(spark):
    plan = _plan(q.top_customers(spark, _source("top")))
    assert "TakeOrderedAndProject" in plan


def test_rank_filter_is_a_window_group_limit(spark):
    assert "WindowGroupLimit" in _plan(q.segment_leaders(spark, _source("leaders")))


def test_batch_queries_run_no_python(spark):
    for query in (q.customer_revenue, q.validate_tables, q.validate_references,
                  q.profile_sources, q.alert_drill, q.approx_column_profile):
        plan = _plan(query(spark, _source("py")))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, query.__name__


def test_scans_read_only_needed_columns(spark):
    plan = q.customer_revenue(spark, _source("cols"))._jdf.queryExecution().executedPlan().toString()
    assert "l_comment" not in plan and "l_shipdate" not in plan
    assert "c_comment" not in plan


def test_year_filter_reaches_the_scan(spark):
    plan = _plan(q.revenue_for_year(spark, _source("year")))
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate,1997-01-01)" in plan


def _scans_of(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet")


def test_lineitem_scanned_once_for_all_references(spark):
    plan = q.validate_references(spark, _source("refs"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [l_orderkey") == 1


def test_lineitem_scanned_twice_for_all_table_local_checks(spark):
    plan = q.validate_tables(spark, _source("local"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [l_orderkey") == 2


def test_alert_drill_reads_each_table_once_and_sorts_no_orders(spark):
    orders, lines = (spark.read.parquet(f"{_source('drill')}/{name}.parquet") for name in ("order_src", "lineitem_src"))
    series = monitoring.drill_series(orders, lines, 5, Decimal(50))
    series.collect()
    final = series._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 2 and "rangepartitioning" not in final


def test_order_measures_share_one_lineitem_aggregate(spark):
    plan = _plan(q.segment_ranking(spark, _source("seg")))
    assert plan.count("HashAggregate(keys=[l_orderkey") <= 2


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_a_customer_with_a_third_of_all_orders_is_split_across_tasks(spark):
    import tempfile

    from pyspark.sql import functions as F

    from finlake.operators import marts, profiling

    source = f"{data_root()}/sf0.01"
    orders = spark.read.parquet(f"{source}/order_src.parquet")
    hot_orders = orders.withColumn(
        "o_custkey", F.when(F.col("o_orderkey") % 3 == 0, F.lit(42)).otherwise(F.col("o_custkey"))
    )
    folder = tempfile.mkdtemp(prefix="finlake-skew-")
    hot_orders.repartition(8).write.mode("overwrite").parquet(folder)
    orders = spark.read.parquet(folder)
    customer = spark.read.parquet(f"{source}/customer_src.parquet")
    lines = spark.read.parquet(f"{source}/lineitem_src.parquet")

    def build():
        return {
            "segment_order_value": marts.segment_order_value(customer, orders, lines),
            "orphan_rows": profiling.orphan_rows(orders, customer, ["o_custkey"], ["c_custkey"]),
        }

    plain = {name: sorted(df.collect(), key=repr) for name, df in build().items()}
    before = {key: spark.conf.get(key) for key in SKEW_SETTINGS}
    try:
        for key, value in SKEW_SETTINGS.items():
            spark.conf.set(key, value)
        for name, df in build().items():
            rows = sorted(df.collect(), key=repr)
            final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            assert "skew=true" in final or "isSkewJoin=true" in final, name
            assert rows == plain[name], name
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
