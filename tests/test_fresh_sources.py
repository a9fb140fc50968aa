"""Sources are read as they are now, and lost rows show in the landing report."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F
from source_tables import data_root

from finlake.finance import finance_suite
from finlake.plans import jobs, queries
from finlake.sources import Lakehouse, lakehouse_of, read_sources


def _copied_feeds() -> str:
    """A copy of the smallest tables in which the order feed is a folder of files."""
    folder = tempfile.mkdtemp(prefix="finlake-feeds-")
    shutil.copytree(f"{data_root()}/sf0.001", folder, dirs_exist_ok=True)
    return folder


def test_appended_rows_and_new_columns_are_seen_in_one_session(spark):
    folder = _copied_feeds()
    feed = f"{folder}/order_src.parquet"
    orders = spark.read.parquet(f"{data_root()}/sf0.001/order_src.parquet")
    grown = tempfile.mkdtemp(prefix="finlake-feeds-")
    orders.write.mode("overwrite").parquet(f"{grown}/order_src.parquet")
    before = read_sources(spark, grown)["orders"]
    n = before.count()
    orders.withColumn("o_channel", F.lit("web")).write.mode("append").parquet(f"{grown}/order_src.parquet")
    after = read_sources(spark, grown)["orders"]
    assert after.count() == 2 * n
    assert "o_channel" in after.columns
    assert read_sources(spark, folder)["orders"].count() == spark.read.parquet(feed).count()


def test_reading_leaves_no_catalog_entries(spark):
    before = {d.name for d in spark.catalog.listDatabases()}
    queries.profile_row_counts(spark, f"{data_root()}/sf0.001").collect()
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_rows_lost_on_the_way_to_bronze_are_reported(spark, scratch_dir):
    class LosingLakehouse(Lakehouse):
        def stage(self, df, layer, name, *rest):
            return super().stage(df.limit(3), layer, name, *rest)

    sources = read_sources(spark, f"{data_root()}/sf0.001")
    result = jobs.ingest_bronze(sources, LosingLakehouse(f"{scratch_dir}/losing", "losing"), finance_suite())
    lost = {row.table_name: row.difference for row in result.report.collect()}
    assert not result.passed
    assert lost["nation"] == 22


def test_each_source_has_its_own_catalog_names(spark):
    one, two = (lakehouse_of(spark, source) for source in ("/feeds/a", "/feeds/b"))
    assert one.table_name("bronze", "orders") != two.table_name("bronze", "orders")
    assert one.table_name("bronze", "orders") == lakehouse_of(spark, "/feeds/a/").table_name("bronze", "orders")
