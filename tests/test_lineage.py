"""Lineage stamping, schema profiles and schema reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from source_tables import data_root
from finlake.finance import ENTITIES, finance_suite
from finlake.operators import conform, profiling, reconcile
from finlake.plans import queries as q
from finlake.sources import LINEAGE_COLUMNS, stamp_lineage

SUITE = finance_suite()


def _folder(name: str = "odd") -> str:
    return f"{data_root()}/{name}"


def test_stamped_lines_round_trip_to_the_source(spark):
    source = spark.read.parquet(f"{_folder()}/lineitem_src.parquet")
    bronze = q.stamp_lineage_query(spark, _folder())
    assert bronze.columns == source.columns + list(LINEAGE_COLUMNS)
    assert bronze.select(*source.columns).schema == source.schema
    assert bronze.select(*source.columns).exceptAll(source).isEmpty()
    assert source.exceptAll(bronze.select(*source.columns)).isEmpty()
    stamps = bronze.select(*LINEAGE_COLUMNS).distinct().collect()
    assert len(stamps) == 1 and stamps[0]._source_table == "lineitem_src"


def test_fixed_load_time_is_kept(spark):
    when = dt.datetime(2024, 1, 2, 3, 4, 5)
    df = spark.createDataFrame([(1,), (2,)], "k bigint")
    assert {r._ingested_at for r in stamp_lineage(df, "t", when).collect()} == {when}


def test_lineage_sample_is_the_ten_smallest_keys(spark):
    source = spark.read.parquet(f"{_folder()}/order_src.parquet")
    keys = sorted(r.o_orderkey for r in source.select("o_orderkey").collect())[:10]
    sample = q.lineage_sample(spark, _folder()).collect()
    assert sorted(r.o_orderkey for r in sample) == keys
    assert {r._source_table for r in sample} == {"order_src"}


def test_profile_schema_lists_every_column_in_order(spark):
    rows = q.profile_schema(spark, _folder()).collect()
    for contract in ENTITIES:
        source = spark.read.parquet(f"{_folder()}/{contract.source_table}.parquet")
        listed = sorted((r.ordinal, r.column_name, r.data_type, r.nullable)
                        for r in rows if r.table_name == contract.entity)
        expected = [(i, f.name, f.dataType.simpleString(), f.nullable)
                    for i, f in enumerate(source.schema.fields, start=1)]
        assert listed == expected


def test_reconcile_schemas_reports_missing_and_unexpected_names(spark):
    sources = {"lineitem": spark.read.parquet(f"{_folder()}/lineitem_src.parquet")}
    landed = {"lineitem": stamp_lineage(sources["lineitem"], "lineitem_src")
              .drop("l_comment").withColumnRenamed("l_tax", "L_TAX")}
    row = reconcile.reconcile_schemas(spark, sources, landed).first()
    assert row.schema_matches is False
    assert row.missing_columns == ["l_comment", "l_tax"]
    assert row.unexpected_columns == ["L_TAX"]


def test_conform_rejects_an_entity_without_contract(spark):
    df = spark.createDataFrame([(1,)], "k bigint")
    try:
        conform.conform_table(df, "invoices", SUITE)
    except ValueError:
        return
    raise AssertionError("expected ValueError")


def test_conform_turns_unfit_values_into_null(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 1, "1.00", "10.00", "123.45", "0.05")],
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity string, l_extendedprice string, l_discount string, l_tax string",
    )
    for name in ("l_returnflag", "l_linestatus", "l_shipinstruct", "l_shipmode", "l_comment"):
        df = df.withColumn(name, F.lit(""))
    for name in ("l_shipdate", "l_commitdate", "l_receiptdate"):
        df = df.withColumn(name, F.lit(None).cast("date"))
    row = conform.conform_table(df, "lineitem", SUITE).first()
    assert row.l_discount is None and str(row.l_tax) == "0.05"
    lossy = {r.column_name: r.lossy_values for r in conform.lossy_casts({"lineitem": df}, SUITE).collect()}
    assert lossy["l_discount"] == 1 and lossy["l_tax"] == 0


def test_profile_distribution_keeps_exact_spellings(spark):
    rows = profiling.profile_distribution(
        spark.read.parquet(f"{_folder()}/lineitem_src.parquet"),
        spark.read.parquet(f"{_folder()}/customer_src.parquet"),
    ).collect()
    segments = {r.value for r in rows if r.column_name == "c_mktsegment"}
    assert "BUILDING" in segments and len(segments) > 5
