"""Keeps the monthly order-total mismatch series current as rows arrive.

Orders and lines arrive as two unbounded streams, in any order: a line may
come before its order or long after it. The job keeps, per order key, the
order rows seen so far and the running rebuilt total of its lines in
Spark's state store (``transformWithState``), where orders with neighbouring
keys share an entry. Whenever an order's state
changes it emits *deltas*: for each (month, difference) the change in the
number of its flag rows (its old rows count -1, its new rows +1).

The sink folds the deltas into a compact table of
``(month, difference) -> rows``. Because that table keeps every distinct gap
with its multiplicity, counts, amounts and even the largest gap stay exact
under retractions. Only the months that a batch touches are read and written
again, in the table of gaps as in the series. One publication replaces both
and carries the number of the batch, so a stop at any point neither loses nor
double counts a row, and readers always find a whole series.

Once every row has arrived and been processed, the published series equals
:func:`finlake.operators.monitoring.monthly_mismatch_trend` over the whole
input.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.finance import ORDER_TOTAL_TOLERANCE
from finlake.functions.money import line_order_total
from finlake.operators import marts
from finlake.sources.lakehouse import Lakehouse, Staged
from finlake.sources.small_files import create_text, file_names, read_text
from finlake.streaming import order_state

# The per-order function runs in Python workers; ship its module by value so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(order_state)

EVENT_SCHEMA = (
    "order_key bigint, is_order boolean, total_price decimal(38,2), order_date date, "
    "line_total decimal(38,2)"
)
#: The only state store that holds typed state.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GAP_KEYS = ["order_year_month", "order_year", "order_month", "difference"]

#: The layer under a stream's folder and its tables: rows per month and gap, the series, the last batch in them.
STREAMED, GAPS, SERIES, BATCH = "streamed", "gaps", "series", "batch"


def order_events(orders: DataFrame) -> DataFrame:
    """Order rows as events: key, stated total and order date."""
    return orders.select(
        F.col("o_orderkey").alias("order_key"),
        F.lit(True).alias("is_order"),
        F.col("o_totalprice").cast(marts.CENTS).alias("total_price"),
        F.col("o_orderdate").cast("date").alias("order_date"),
        F.lit(None).cast(marts.CENTS).alias("line_total"),
    )


def line_events(lineitem: DataFrame) -> DataFrame:
    """Line rows as events: key and the line's truncated share of the order total."""
    return lineitem.select(
        F.col("l_orderkey").alias("order_key"),
        F.lit(False).alias("is_order"),
        F.lit(None).cast(marts.CENTS).alias("total_price"),
        F.lit(None).cast("date").alias("order_date"),
        line_order_total().cast(marts.CENTS).alias("line_total"),
    )


# ------------------------------------------------------------------ per-order state

def flag_deltas(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Changes in (month, difference) row counts of per-order flags, from the state store."""
    events = order_events(orders).unionByName(line_events(lineitem))
    return events.withColumn("entry", F.shiftright("order_key", order_state.ENTRY_BITS)).groupBy("entry").transformWithState(
        order_state.OrderFlagChanges(), order_state.DELTA_SCHEMA, outputMode="Append", timeMode="None"
    )


# ------------------------------------------------------------------ published series

def trend_from_gaps(gaps: DataFrame, tolerance: Decimal = ORDER_TOTAL_TOLERANCE) -> DataFrame:
    """The monthly series from ``(month, difference) -> rows`` counts."""
    mismatched = F.col("difference") > F.lit(Decimal(tolerance))
    grouped = gaps.groupBy("order_year_month", "order_year", "order_month").agg(
        F.sum("rows").alias("total_orders"),
        F.sum(F.when(mismatched, F.col("rows")).otherwise(0)).alias("mismatched_orders_count"),
        F.sum(F.when(mismatched, F.col("difference") * F.col("rows"))).alias("_amount"),
        F.max("difference").alias("max_difference"),
    )
    return grouped.select(
        "order_year_month",
        "order_year",
        "order_month",
        F.col("total_orders").cast("bigint"),
        F.col("mismatched_orders_count").cast("bigint"),
        F.coalesce("_amount", F.lit(0)).cast(marts.CENTS).alias("total_discrepancy_amount"),
        F.col("max_difference").cast(marts.CENTS),
        (F.lit(100.0) * F.col("mismatched_orders_count") / F.col("total_orders")).alias(
            "mismatch_rate_pct"
        ),
    )


@dataclass(frozen=True)
class TrendSink:
    """foreachBatch sink that folds deltas into the months they touch and publishes these."""

    root: str
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE

    @property
    def tables(self) -> Lakehouse:
        return Lakehouse(self.root, register=False)

    def __call__(self, deltas: DataFrame, batch_id: int) -> None:
        spark, tables = deltas.sparkSession, self.tables
        published = tables.published(spark, STREAMED)
        if batch_id <= max((int(folder.split("/")[1]) for folder in published.get(BATCH, {}).values()), default=-1):
            # Published before the stream was stopped; only the per-order state still needs the batch.
            deltas.write.format("noop").mode("overwrite").save()
            return

        # Written first, as the per-order state must be worked off once only.
        changes = tables.stage(deltas.groupBy(*GAP_KEYS).agg(F.sum("delta").cast("bigint").alias("rows")), STREAMED, "changes")
        gaps = tables.read_staged(spark, STREAMED, changes)
        months = [row.order_year_month for row in gaps.select("order_year_month").distinct().collect()]
        staged = [Staged(BATCH, "", f"{BATCH}/{batch_id}", 0)]
        if months:
            if known := [str(month) for month in months if str(month) in published.get(GAPS, {})]:
                gaps = gaps.unionByName(tables.read_parts(spark, STREAMED, GAPS, known))
            counted = gaps.groupBy(*GAP_KEYS).agg(F.sum("rows").cast("bigint").alias("rows")).where(F.col("rows") != 0)
            new_gaps = tables.stage_parts(counted, STREAMED, GAPS, "order_year_month", months)
            series = trend_from_gaps(tables.read_staged(spark, STREAMED, *new_gaps), self.tolerance)
            staged += new_gaps + tables.stage_parts(series, STREAMED, SERIES, "order_year_month", months)
        tables.publish(spark, STREAMED, staged)
        tables.discard(spark, STREAMED, [changes])


def progress_folder(spark: SparkSession, root: str, feeds: Iterable[str]) -> str:
    """The folder under ``root`` where a stream over these feeds goes on, or a new one to start in.

    Spark passes over a file whose name it has read before, even if it was
    replaced since. So the size and time of every file are kept, and a stream
    starts anew once a file that an earlier run saw has changed or is gone, or
    when the per-order state is kept in another form than before.
    """
    listed = [spark.read.format("binaryFile").load(feed).select("path", "length", "modificationTime").collect() for feed in feeds]
    files = {row.path: [row.length, str(row.modificationTime)] for rows in listed for row in rows}
    seen = f"{root}/_files"
    latest = max((name for name in file_names(spark, seen) if name.endswith(".json")), default=None)
    known = json.loads(read_text(spark, f"{seen}/{latest}")) if latest else {"folder": None, "files": {}}
    form = [order_state.STATE_SCHEMA, order_state.ENTRY_BITS]
    unchanged = known.get("form") == form and all(files.get(path) == identity for path, identity in known["files"].items())
    folder = known["folder"] if unchanged else uuid.uuid4().hex
    if not unchanged or files != known["files"]:
        number = int(latest.split(".")[0]) + 1 if latest else 1
        create_text(spark, f"{seen}/{number:012d}.json", json.dumps({"folder": folder, "files": files, "form": form}))
    return f"{root}/{folder}"


def start_mismatch_trend(
    orders_stream: DataFrame,
    lines_stream: DataFrame,
    root: str,
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
    trigger: dict | None = None,
):
    """Starts the streaming query; state and progress are kept under ``root``.

    Restarting with the same ``root`` resumes where the last committed batch
    ended. ``trigger`` is passed to ``DataStreamWriter.trigger`` (for
    example ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``).
    """
    sink = TrendSink(root, tolerance)
    writer = (
        flag_deltas(orders_stream, lines_stream)
        .writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


TREND_SCHEMA = (
    "order_year_month string, order_year int, order_month int, total_orders bigint, "
    "mismatched_orders_count bigint, total_discrepancy_amount decimal(38,2), "
    "max_difference decimal(38,2), mismatch_rate_pct double"
)


def read_trend(spark: SparkSession, root: str) -> DataFrame:
    """The published monthly series, sorted by month; empty before the first batch."""
    tables = Lakehouse(root, register=False)
    if not tables.published(spark, STREAMED).get(SERIES):
        return spark.createDataFrame([], TREND_SCHEMA)
    return tables.read(spark, STREAMED, SERIES).orderBy("order_year_month")


def file_pattern(path: str) -> str:
    """A pattern matching exactly ``path``: file streams read folders or patterns."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for the stream with its own number of state partitions, kept in RocksDB.

    The per-order state is split into ``spark.sql.shuffle.partitions``
    partitions, fixed when the stream first starts. This returns a new
    session (same cluster and catalog, separate SQL settings) with that
    number set, by default to the cluster's parallelism, leaving the
    caller's session unchanged.
    """
    session = spark.newSession()
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return session


def stream_sources(spark: SparkSession, orders_path: str, lines_path: str, files_per_batch: int | None = None):
    """Streams over order and line files (folders or patterns), with their stored schemas."""
    def read(path: str) -> DataFrame:
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    return read(orders_path), read(lines_path)
