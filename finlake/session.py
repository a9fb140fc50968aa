"""Session settings the plans of this library are designed around.

Adaptive execution re-plans joins from measured sizes, coalesces small
shuffle partitions and splits skewed ones: row-level joins on a key that may
hold a large share of rows (a customer's orders, copies of one order) rely
on its skew-join splitting. The stream's per-order state is large (one entry
per order key), so it belongs in the RocksDB state store, which keeps it off
the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Applies :data:`RECOMMENDED` (then ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    return builder
