"""Layered table storage: bronze, silver, gold and monitoring tables.

A write never touches files that readers may have open. Rows go to a new
folder under ``<root>/<layer>/<name>``, and the layer changes when one small
file names the folders that now make up its tables. So a run that stops
midway leaves the layer as it was, and the tables of one write appear together.
A table can consist of parts, such as months or branches, that are replaced
apart from each other.

Tables are also registered in the session catalog as ``<prefix>_<layer>.<name>``
so that SQL users can query them. The root is a shared folder (by default under
``spark.checkpoint.dir`` or the warehouse), never a machine-local temporary
folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import threading
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finlake.functions.rows import literal, quote
from finlake.sources.small_files import create_text, file_names, read_text, remove_folder

LINEAGE_COLUMNS = ("_ingested_at", "_source_table")

#: The column that tells the parts of a table apart where they share files.
PART = "_part"

# Changes of a layer and of the catalog are made one at a time.
_PUBLISH_LOCK = threading.Lock()


def stamp_lineage(
    df: DataFrame, source_table: str, ingested_at: dt.datetime | None = None
) -> DataFrame:
    """Appends ``_ingested_at`` (one value for the whole load) and ``_source_table``.

    Rows, columns and types are unchanged. With ``ingested_at`` unset the
    query's ``current_timestamp()`` is used, which Spark evaluates once per
    query, so all rows of a load share it.
    """
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    return df.select(
        "*",
        stamp.cast("timestamp").alias("_ingested_at"),
        F.lit(source_table).alias("_source_table"),
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, from ``spark.checkpoint.dir``.

    When the cluster names none (and no checkpoint folder was set on the
    context), one is chosen under the SQL warehouse and set on the context.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def source_digest(source: str) -> str:
    """A short name for a source, equal in every run."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]


def lakehouse_folder(spark: SparkSession, source: str) -> str:
    """A stable shared folder for the layers built from ``source``.

    Reruns over the same source write to the same folder and replace its
    tables; different sources never share tables.
    """
    return f"{shared_folder(spark)}/finlake/lakehouse/{source_digest(source)}"


def lakehouse_of(spark: SparkSession, source: str) -> Lakehouse:
    """The layers built from ``source``, with a folder and catalog names of their own."""
    return Lakehouse(lakehouse_folder(spark, source), prefix=f"finlake_{source_digest(source)}")


@dataclass(frozen=True)
class Staged:
    """A table, or one part of it, that is written but not yet published."""

    name: str
    part: str
    folder: str
    rows: int
    observed: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Lakehouse:
    """Where and how layered tables are written. One run at a time may write a layer."""

    root: str
    prefix: str = "finlake"
    fmt: str = "parquet"
    register: bool = True

    def path(self, layer: str, name: str) -> str:
        """The folder that holds the present and the earlier folders of a table."""
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    # -------------------------------------------------------------- writing

    def stage(self, df: DataFrame, layer: str, name: str, part: str = "", observe: Mapping[str, Column] | None = None) -> Staged:
        """Writes rows to a folder of their own, which readers do not see until it is published.

        Rows, and the aggregates in ``observe``, are counted while they are
        written, so they cost no extra pass over the input.
        """
        observation = Observation(f"{layer}.{name}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"), *(c.alias(n) for n, c in (observe or {}).items()))
        folder = f"{name}/{uuid.uuid4().hex}"
        observed.write.format(self.fmt).save(self.path(layer, folder))
        found = observation.get
        return Staged(name, part, folder, int(found["rows"]), {n: found[n] for n in observe or {}})

    def stage_parts(self, df: DataFrame, layer: str, name: str, column: str, parts: Iterable[object]) -> list[Staged]:
        """Writes rows as one part for each value of ``column`` in ``parts``.

        The parts share files, so that many small ones stay cheap; each row
        carries its part, and readers take only parts that are still present.
        """
        staged = self.stage(df.withColumn(PART, F.coalesce(F.col(column).cast("string"), F.lit("None"))), layer, name)
        return [replace(staged, part=str(part), folder=f"{staged.folder}#{part}") for part in parts]

    def publish(self, spark: SparkSession, layer: str, staged: Iterable[Staged], removed: Iterable[tuple[str, str]] = ()) -> None:
        """Makes staged tables the present ones, all at once, and takes ``removed`` (name, part) out.

        A staged table without a part replaces all parts of its table.
        """
        with _PUBLISH_LOCK:
            version, tables = self._published(spark, layer)
            changed = set()
            for name, part in removed:
                tables.get(name, {}).pop(part, None)
                changed.add(name)
            for one in staged:
                parts = {p: f for p, f in tables.get(one.name, {}).items() if p} if one.part else {}
                tables[one.name] = parts | {one.part: one.folder}
                changed.add(one.name)
            create_text(spark, f"{self.path(layer, '_published')}/{version + 1:012d}.json", json.dumps(tables))
            self._register(spark, layer, {name: tables[name] for name in sorted(changed)})

    def discard(self, spark: SparkSession, layer: str, staged: Iterable[Staged]) -> None:
        """Removes staged tables of this run that are not to be published."""
        for one in staged:
            remove_folder(spark, self.path(layer, one.folder.split("#")[0]))

    def overwrite(self, df: DataFrame, layer: str, name: str, part: str = "") -> int:
        """Replaces the table, or one part of it; returns the rows written."""
        staged = self.stage(df, layer, name, part)
        self.publish(df.sparkSession, layer, [staged])
        return staged.rows

    def stage_layer(self, tables: Mapping[str, DataFrame], layer: str, part: str = "", parallelism: int = 4) -> list[Staged]:
        """Stages several tables, up to ``parallelism`` at once, so that small tables do not wait for a large one."""
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
            return list(pool.map(lambda item: self.stage(item[1], layer, item[0], part), tables.items()))

    def write_layer(self, tables: Mapping[str, DataFrame], layer: str, part: str = "") -> dict[str, int]:
        """Replaces every table of ``tables`` (or its ``part``) together; returns rows written per table."""
        staged = self.stage_layer(tables, layer, part)
        self.publish(SparkSession.active(), layer, staged)
        return {one.name: one.rows for one in staged}

    # -------------------------------------------------------------- reading

    def _published(self, spark: SparkSession, layer: str) -> tuple[int, dict[str, dict[str, str]]]:
        """The number of the layer's latest publication and its tables: name -> part -> folder."""
        folder = self.path(layer, "_published")
        latest = max((n for n in file_names(spark, folder) if n.endswith(".json")), default=None)
        return (int(latest.split(".")[0]), json.loads(read_text(spark, f"{folder}/{latest}"))) if latest else (0, {})

    def published(self, spark: SparkSession, layer: str) -> dict[str, dict[str, str]]:
        """The layer's tables as name -> part -> folder; a table without parts has the one part ''."""
        return self._published(spark, layer)[1]

    def read_staged(self, spark: SparkSession, layer: str, *staged: Staged) -> DataFrame:
        return self._load(spark, layer, [one.folder for one in staged])

    def _load(self, spark: SparkSession, layer: str, folders: Iterable[str]) -> DataFrame:
        """The rows of some parts of a table, by their folders or ``folder#part`` where parts share one."""
        return reduce(DataFrame.unionByName, (spark.sql(query) for query in self._selections(layer, folders)))

    def _selections(self, layer: str, folders: Iterable[str]) -> list[str]:
        shared: dict[str, list[str]] = {}
        for folder, _, part in (f.partition("#") for f in folders):
            shared.setdefault(folder, []).extend([literal(part)] if part else [])
        tables = {folder: f"{self.fmt}.{quote(self.path(layer, folder))}" for folder in shared}
        return [
            f"SELECT * EXCEPT ({PART}) FROM {tables[folder]} WHERE {PART} IN ({', '.join(parts)})" if parts else f"SELECT * FROM {tables[folder]}"
            for folder, parts in shared.items()
        ]

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return self.read_layer(spark, layer, [name])[name]

    def read_layer(self, spark: SparkSession, layer: str, names: Iterable[str]) -> dict[str, DataFrame]:
        """The named tables as one publication left them, whatever is published meanwhile."""
        tables = self.published(spark, layer)
        if missing := [name for name in names if not tables.get(name)]:
            raise LookupError(f"nothing is published in {layer} for {', '.join(missing)}")
        return {name: self._load(spark, layer, tables[name].values()) for name in names}

    def read_parts(self, spark: SparkSession, layer: str, name: str, parts: Iterable[str]) -> DataFrame:
        """Some parts of a table, without opening the others."""
        folders = self.published(spark, layer)[name]
        return self._load(spark, layer, [folders[part] for part in parts])

    def superseded(self, spark: SparkSession, layer: str) -> list[str]:
        """Folders of tables that the latest publication no longer holds, for a clean-up while no run writes or reads them."""
        present = {folder.split("/")[1].split("#")[0] for parts in self.published(spark, layer).values() for folder in parts.values()}
        tables = [name for name in file_names(spark, self.path(layer, "")) if name != "_published"]
        return [self.path(layer, f"{name}/{run}") for name in sorted(tables) for run in file_names(spark, self.path(layer, name)) if run not in present]

    # -------------------------------------------------------------- catalog

    def layer_tables(self, spark: SparkSession, layer: str) -> list[str]:
        """Names of the catalog tables registered for ``layer``."""
        namespace = self.namespace(layer)
        if not spark.catalog.databaseExists(namespace):
            return []
        return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)

    def unregister(self, spark: SparkSession, layer: str) -> None:
        """Takes the layer's tables out of the catalog; their files stay."""
        for name in self.layer_tables(spark, layer):
            spark.sql(f"DROP VIEW IF EXISTS {self.table_name(layer, name)}")

    def register_tables(self, spark: SparkSession, layer: str, names: Iterable[str]) -> None:
        """Puts published tables into the catalog again, where they were taken out."""
        tables = self.published(spark, layer)
        with _PUBLISH_LOCK:
            self._register(spark, layer, {name: tables[name] for name in names})

    def _register(self, spark: SparkSession, layer: str, tables: Mapping[str, Mapping[str, str]]) -> None:
        """Points the catalog's views at the tables' folders; a view is replaced in place and never missing."""
        if self.register:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.namespace(layer)}")
        for name, parts in tables.items() if self.register else ():
            if parts:
                rows = " UNION ALL ".join(self._selections(layer, parts.values()))
                spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(layer, name)} AS {rows}")
