"""Reading source feeds and layers as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from finlake.finance import ENTITIES
from finlake.model import EntityContract


def scan_table(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """Reads a table unchanged: a catalog name, or a path when it contains '/', whose files may have gained columns."""
    if "/" in table:
        return spark.read.format(fmt).option("mergeSchema", True).load(table)
    return spark.table(table)


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


class SourceLayer(Mapping[str, DataFrame]):
    """Entity name -> raw source DataFrame, each read with its own schema on first use.

    Only the tables a query touches are opened, so a query over three
    tables never lists or reads the footers of the other five. Each layer
    lists the files anew and merges their schemas, so that rows and columns
    that have arrived since the last call are seen.
    """

    def __init__(self, spark: SparkSession, source_dir: str, entities: Iterable[EntityContract]):
        self._spark = spark
        self._dir = source_dir
        self._tables = {c.entity: c.source_table for c in entities}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, entity: str) -> DataFrame:
        if entity not in self._opened:
            self._opened[entity] = scan_table(self._spark, source_path(self._dir, self._tables[entity]))
        return self._opened[entity]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_sources(
    spark: SparkSession,
    source_dir: str,
    entities: Iterable[EntityContract] = ENTITIES,
) -> SourceLayer:
    """Entity name -> raw source DataFrame read from ``source_dir`` (lazily)."""
    return SourceLayer(spark, source_dir, entities)


def read_catalog_sources(
    spark: SparkSession,
    namespace: str,
    entities: Iterable[EntityContract] = ENTITIES,
) -> dict[str, DataFrame]:
    """Entity name -> source table read by catalog name ``namespace.source_table``."""
    return {c.entity: scan_table(spark, f"{namespace}.{c.source_table}") for c in entities}
