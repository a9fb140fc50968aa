"""Layered jobs: land, promote, publish and monitor, each gated before it writes.

A job returns a :class:`JobResult` holding its report. Where a run must stop on
a failure, :meth:`JobResult.raise_if_failed` raises :class:`JobFailed`, which
names each failed check and keeps the result; ``python -m finlake`` runs jobs
that way. Tables are published only after every gate has passed, those of a job
together, so a failed or interrupted job leaves the tables of earlier runs and
stages readable and unchanged, and a rerun replaces tables instead of appending
to them.

Reports are small (one row per table, check or month); they are collected
once and returned as DataFrames so that callers do not recompute them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from finlake.finance import ORDER_TOTAL_TOLERANCE
from finlake.functions.rows import present, union_all
from finlake.model import Suite
from finlake.operators import conform, marts, monitoring, profiling, quality, quarantine, reconcile
from finlake.sources.lakehouse import Lakehouse, Staged, stamp_lineage

BRONZE, SILVER, GOLD, MONITORING = "bronze", "silver", "gold", "monitoring"
QUARANTINE, JUDGED, ALERTS, CHECKS = "quarantine", "judged", "alerts", "checks"
TREND_TABLE = "order_mismatch_monthly_trend"
#: Reference tables that all branches of the business share.
COMMON = ("region", "nation")
MARTS = ("customer_revenue", "yearly_revenue", "supplier_performance", "segment_order_value")


@dataclass
class JobResult:
    """What a job did. ``failures`` names each failed check as (check, table, its count or difference)."""

    name: str
    passed: bool
    report: DataFrame
    failures: list[tuple[str, str, object]] = field(default_factory=list)
    extras: dict[str, object] = field(default_factory=dict)

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise JobFailed(self)


class JobFailed(RuntimeError):
    """A job that did not pass; ``result`` still has its report."""

    def __init__(self, result: JobResult):
        self.result = result
        listed = "".join(f"\n  {table}: {check}: {amount}" for check, table, amount in result.failures)
        super().__init__(f"{result.name} failed, {len(result.failures)} checks did not pass{listed}")


def _count_failures(counts: DataFrame) -> list[tuple[str, str, object]]:
    """The tables whose ``difference`` between expected and written rows is not 0."""
    lost = counts.where("difference IS NULL OR difference != 0").orderBy("table_name").collect()
    return [("rows expected but not written", row.table_name, row.difference) for row in lost]


def _frozen(df: DataFrame) -> DataFrame:
    """Evaluates a small report once and returns it as a local DataFrame."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


# ------------------------------------------------------------------ bronze

def ingest_bronze(
    sources: Mapping[str, DataFrame],
    lake: Lakehouse,
    suite: Suite,
    ingested_at: dt.datetime | None = None,
) -> JobResult:
    """Lands every source table unchanged plus ``_ingested_at`` and ``_source_table``.

    Returns source vs read-back row counts per entity; passes when every
    difference is 0.
    """
    stamp = ingested_at or dt.datetime.now(dt.timezone.utc)
    bronze = {
        entity: stamp_lineage(df, suite.entity(entity).source_table, stamp)
        for entity, df in sources.items()
    }
    lake.write_layer(bronze, BRONZE)
    landed = lake.read_layer(SparkSession.active(), BRONZE, list(bronze))
    # Counted apart from the write, so that a row lost on the way shows.
    counts = _frozen(reconcile.reconcile_row_counts(sources, landed, "source_count", "bronze_count"))
    failures = _count_failures(counts)
    return JobResult("ingest_bronze", not failures, counts, failures, {"ingested_at": stamp})


# ------------------------------------------------------------------ silver

TABLE_LOCAL_PHASE = "table-local"


def validate_silver(
    silver: Mapping[str, DataFrame], suite: Suite, tolerance: Decimal = ORDER_TOTAL_TOLERANCE
) -> DataFrame:
    """The report of all checks with its gate: 1 for table-local ones, 2 for the others."""
    # One census serves the key checks of both gates; the gate of each check
    # is known from its name.
    local_names = {ks.name for ks in suite.key_sets()} | {
        r.check_name for r in suite.not_null_rules() + list(suite.row_rules)
    }
    rules = quality.row_rule_counts(silver, suite.not_null_rules() + list(suite.row_rules))
    keys = quality.key_checks(silver, suite.key_sets(), suite.references)
    totals = reconcile.order_total_check(
        reconcile.reconcile_order_totals(silver["orders"], silver["lineitem"]), tolerance
    ).withColumn("details", F.lit(f"|o_totalprice - rebuilt total| > {tolerance}"))
    gate = F.when(F.col("check_name").isin(*sorted(local_names)), F.lit(1)).otherwise(F.lit(2))
    checks = quality.as_report(rules.unionByName(keys).unionByName(totals))
    return _frozen(checks.withColumn("_phase", gate))


def stop_at_failed_gate(silver: Mapping[str, DataFrame], suite: Suite, tolerance: Decimal = ORDER_TOTAL_TOLERANCE) -> None:
    """Evaluates one gate after the other and raises at the first one that fails.

    The first gate holds the table-local checks, the second the foreign keys
    and order totals. The error lists every failed check of that gate; its
    report has them as rows (gate, check_name, table_name, failed_rows).
    """

    def second_gate() -> DataFrame:
        flagged = reconcile.reconcile_order_totals(silver["orders"], silver["lineitem"])
        totals = quality.as_report(reconcile.order_total_check(flagged, tolerance).withColumn("details", F.lit("")))
        return quality.validate_references(silver, suite).union(totals)

    for number, checks in enumerate((lambda: quality.validate_tables(silver, suite), second_gate), 1):
        gate = _frozen(checks().where(~F.col("passed")).select(F.lit(number).alias("gate"), "check_name", "table_name", "failed_rows", "passed"))
        quality.quality_gate(gate)


def keep_results(report: DataFrame, lake: Lakehouse, delivery: int) -> None:
    """Adds a validation report to the stored history, replacing earlier results of the same delivery."""
    results = report.select(F.lit(delivery).cast("int").alias("delivery"), "check_name", "table_name", "failed_rows")
    lake.overwrite(results, CHECKS, "history", str(delivery))


def check_history(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The stored results of all deliveries, each compared with the same check in the delivery before."""
    before = F.lag("failed_rows").over(Window.partitionBy("check_name", "table_name").orderBy("delivery"))
    failed, failed_before = F.col("failed_rows") > 0, F.coalesce("previous_failed_rows", F.lit(0)) > 0
    change = F.when(failed & failed_before, "still failing").when(failed, "new failure").when(failed_before, "fixed").otherwise("passing")
    return lake.read(spark, CHECKS, "history").withColumn("previous_failed_rows", before).withColumn("change", change)


def promote_silver(
    bronze: Mapping[str, DataFrame],
    lake: Lakehouse,
    suite: Suite,
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
    delivery: int | None = None,
) -> JobResult:
    """Conforms bronze to silver, runs all checks and publishes silver only if every gate passes.

    Gates, in order: the table-local checks; the foreign keys and the order
    totals; exact equality of bronze and silver net revenue; no value altered
    by its new type, which is counted while the tables are written. The report
    holds every check whether or not a gate failed; with the number of
    the ``delivery`` it is also kept in the history of check results.
    """
    silver = conform.conform_layer(bronze, suite)
    checked = validate_silver(silver, suite, tolerance)
    report = present(checked.drop("_phase"), "table_name", "check_name")
    if delivery is not None:
        keep_results(report, lake, delivery)
    failed = checked.where(~F.col("passed")).orderBy("_phase", "table_name", "check_name").collect()
    extras: dict[str, object] = {}

    def stopped(gate: str, failures: list[tuple[str, str, object]]) -> JobResult:
        return JobResult("promote_silver", False, report, failures, extras | {"failed_gate": gate})

    if failed:
        gate = TABLE_LOCAL_PHASE if failed[0]._phase == 1 else "references and order totals"
        return stopped(gate, [(r.check_name, r.table_name, r.failed_rows) for r in failed])
    revenue = reconcile.reconcile_exact(bronze["lineitem"], silver["lineitem"]).first()
    extras["revenue"] = revenue
    if not revenue.totals_match:
        return stopped("bronze-silver net revenue", [("net revenue equal", "lineitem", f"{revenue.bronze_total} and {revenue.silver_total}")])

    spark = report.sparkSession
    watched, altered = {}, {}
    for entity, df in bronze.items():
        if counts := conform.altered_values(df, entity, suite):
            altered[entity] = Observation(f"altered values of {entity}")
            df = df.observe(altered[entity], *(count.alias(name) for name, count in counts.items()))
        watched[entity] = conform.conform_table(df, entity, suite)
    staged = lake.stage_layer(watched, SILVER)
    lost = [(f"{name} changed by its type", entity, n) for entity, seen in altered.items() for name, n in seen.get.items() if n]
    if lost:
        lake.discard(spark, SILVER, staged)
        return stopped("values kept by their types", lost)
    lake.publish(spark, SILVER, staged)
    # Counted apart from the write, so that a row lost on the way shows.
    written = lake.read_layer(spark, SILVER, list(silver))
    extras["counts"] = _frozen(reconcile.reconcile_row_counts(silver, written, actual_name="written_count"))
    failures = _count_failures(extras["counts"])
    return JobResult("promote_silver", not failures, report, failures, extras)


def promote_valid_rows(
    sources: Mapping[str, DataFrame],
    lake: Lakehouse,
    suite: Suite,
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
    branch: str = "",
) -> JobResult:
    """Writes the rows that pass every silver check to silver, all others to quarantine.

    Tables are judged after those they refer to, orders together with their
    lines, and written at once. A quarantine row carries the reason it was held
    back and stands for as many equal source rows as its ``copies`` say. Judged
    tables are kept beside the layers until the run ends, so that a lost
    executor costs no earlier step.

    With a ``branch``, its rows get a column of that name and replace only that
    branch's part of the layers; nations and regions are common to all branches.
    """
    spark = SparkSession.active()
    scratch: list[Staged] = []
    silver: list[Staged] = []
    rejected: list[Staged] = []

    def staged(tables: Mapping[str, DataFrame], layer: str) -> list[Staged]:
        own = {e: df.withColumn("branch", F.lit(branch)) for e, df in tables.items() if branch and e not in COMMON}
        return lake.stage_layer({e: df for e, df in tables.items() if e not in own}, layer) + (lake.stage_layer(own, layer, branch) if own else [])

    arrived = {row.table_name: row.row_count for row in reconcile.row_counts(sources).collect()}
    held = F.col("copies") - F.col("reason").isNull().cast("int")
    promoted: dict[str, DataFrame] = {}
    try:
        for together in (("region",), ("nation",), ("customer",), ("supplier",), ("part",), ("partsupp",), ("orders", "lineitem")):
            partitions = quarantine.partitions_for(spark, sum(arrived[e] for e in together))
            rows = quarantine.judge_rows({e: sources[e] for e in together}, suite, promoted, tolerance, partitions)
            scratch.append(lake.stage(rows, JUDGED, "_".join(together)))
            judged = {e: quarantine.rows_of(lake.read_staged(spark, JUDGED, scratch[-1]), e) for e in together}
            promoted |= {e: df.where("reason IS NULL") for e, df in judged.items()}
            silver += staged(conform.conform_layer({e: promoted[e] for e in together}, suite), SILVER)
            rejected += staged(
                {e: df.withColumns({"copies": held, "reason": F.coalesce("reason", F.lit("repeated row"))}).where("copies > 0") for e, df in judged.items()},
                QUARANTINE,
            )
    finally:
        lake.discard(spark, JUDGED, scratch)
    lake.publish(spark, QUARANTINE, rejected)
    lake.publish(spark, SILVER, silver)

    written = {layer: {one.name: lake.read_staged(spark, layer, one) for one in tables} for layer, tables in ((SILVER, silver), (QUARANTINE, rejected))}
    numbers = ("source_count", "promoted_count", "rejected_count")
    parts = [
        df.agg(amount.alias("n")).select(F.lit(entity).alias("table_name"), *(F.when(F.lit(x == name), F.col("n")).alias(x) for x in numbers))
        for entity in suite.entity_names
        for name, df, amount in (
            ("source_count", spark.range(1), F.max(F.lit(arrived[entity]))),
            ("promoted_count", written[SILVER][entity], F.count(F.lit(1))),
            ("rejected_count", written[QUARANTINE][entity], F.sum("copies")),
        )
    ]
    counts = _frozen(union_all(parts).groupBy("table_name").agg(*(F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(x) for x in numbers)))
    lost = counts.where("source_count != promoted_count + rejected_count").collect()
    return JobResult("promote_valid_rows", not lost, counts, [("rows neither promoted nor rejected", r.table_name, r.source_count - r.promoted_count - r.rejected_count) for r in lost])


# ------------------------------------------------------------------ gold

def build_marts(
    silver: Mapping[str, DataFrame], measures: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The four marts; ``measures`` (per-order line measures) may be shared by three."""
    customer, orders, lines, supplier = (
        silver["customer"], silver["orders"], silver["lineitem"], silver["supplier"]
    )
    return {
        "customer_revenue": marts.customer_revenue(customer, orders, lines, measures),
        "yearly_revenue": marts.yearly_revenue(orders, lines, measures=measures),
        "supplier_performance": marts.supplier_performance(supplier, lines),
        "segment_order_value": marts.segment_order_value(customer, orders, lines, measures),
    }


def publish_gold(
    silver: Mapping[str, DataFrame],
    bronze_lines: DataFrame,
    lake: Lakehouse,
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
) -> JobResult:
    """Builds the four marts, gates on cross-layer revenue, publishes them together, compares counts.

    Lines are summed by order once, and each mart is written once, before the
    gate: rows and revenue are counted on the way. If the layers do not
    reconcile, the new marts are removed and the published ones stay. Silver
    lines are read twice (by order, by supplier), bronze lines once.
    """
    spark = SparkSession.active()
    by_order = lake.stage(marts.order_line_measures(silver["lineitem"]), GOLD, "_order_measures", observe={"net": F.sum("order_net_revenue")})
    measures = lake.read_staged(spark, GOLD, by_order)
    staged = [
        lake.stage(df, GOLD, name, observe={"net": F.sum("total_net_revenue")} if name == "customer_revenue" else None)
        for name, df in build_marts(silver, measures).items()
    ]
    lake.discard(spark, GOLD, [by_order])
    expected = {one.name: one.rows for one in staged}
    totals = {"silver": by_order.observed["net"], "gold": next(one.observed["net"] for one in staged if one.name == "customer_revenue")}
    bronze = reconcile.net_revenue_total(bronze_lines).select(F.col("total_net_revenue").alias("bronze"), *(F.lit(t).cast(marts.NET).alias(n) for n, t in totals.items()))
    layers = _frozen(reconcile.compare_layers(bronze, tolerance))
    failures: list[tuple[str, str, object]] = [
        ("net revenue differs from the layer before by", row.layer, row.difference) for row in layers.where(~F.col("within_tolerance")).collect()
    ]
    written = dict.fromkeys(MARTS)
    if failures:
        lake.discard(spark, GOLD, staged)
    else:
        lake.publish(spark, GOLD, staged)
        written = {name: df.count() for name, df in lake.read_layer(spark, GOLD, MARTS).items()}
    report = spark.createDataFrame(
        [(name, expected[name], written[name], None if written[name] is None else expected[name] - written[name]) for name in MARTS],
        "table_name string, expected_count bigint, written_count bigint, difference bigint",
    )
    failures = failures or _count_failures(report)
    return JobResult("publish_gold", not failures, report, failures, {"layers": layers})


# ------------------------------------------------------------------ monitoring

def publish_trend(trend: DataFrame, lake: Lakehouse) -> list[str]:
    """Publishes the monthly series and returns the months that changed; the others are not written again.

    The series has one row per month, which the driver compares with the published one.
    """
    spark = trend.sparkSession
    new = {str(row.order_year_month): row for row in trend.collect()}
    old = lake.published(spark, MONITORING).get(TREND_TABLE, {})
    before = {str(row.order_year_month): row for row in lake.read(spark, MONITORING, TREND_TABLE).collect()} if old else {}
    changed = [month for month, row in new.items() if before.get(month) != row]
    if changed:
        rows = spark.createDataFrame([new[month] for month in changed], trend.schema).coalesce(1)
        staged = lake.stage_parts(rows, MONITORING, TREND_TABLE, "order_year_month", [new[month].order_year_month for month in changed])
        lake.publish(spark, MONITORING, staged, [(TREND_TABLE, month) for month in old if month not in new])
    elif not new:
        lake.overwrite(trend.limit(0), MONITORING, TREND_TABLE)
    elif gone := [(TREND_TABLE, month) for month in old if month not in new]:
        lake.publish(spark, MONITORING, [], gone)
    else:
        lake.register_tables(spark, MONITORING, [TREND_TABLE])
    return changed


def monitor_order_totals(
    orders: DataFrame,
    lineitem: DataFrame,
    lake: Lakehouse,
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
) -> JobResult:
    """Publishes the monthly mismatch series and derives summary and alert from it.

    The reconciliation is evaluated once. Summary and alert are published beside
    the series, so that they can be queried after the run.
    """
    publish_trend(monitoring.monthly_mismatch_trend(monitoring.flag_orders(orders, lineitem, tolerance)), lake)
    spark = orders.sparkSession
    report = _frozen(present(lake.read(spark, MONITORING, TREND_TABLE), "order_year_month"))
    summary = _frozen(monitoring.monitoring_summary(report))
    alert = monitoring.evaluate_alert(summary).first()
    status = summary.select(F.lit(alert.alert_status).alias("alert_status"), F.lit(alert.mismatched_orders).alias("mismatched_orders"), "*")
    lake.overwrite(status, ALERTS, "order_totals")
    return JobResult(
        "monitor_order_totals",
        alert.alert_status == "OK",
        report,
        [("order totals that miss their lines", "orders", alert.mismatched_orders)] if alert.mismatched_orders else [],
        {"summary": summary, "alert_status": alert.alert_status, "mismatched_orders": alert.mismatched_orders},
    )


# ------------------------------------------------------------------ the whole refresh

STAGES = ("profile_sources", "ingest_bronze", "promote_silver", "publish_gold", "monitor_order_totals")


def nightly_refresh(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    lake: Lakehouse,
    suite: Suite,
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
) -> JobResult:
    """Runs the stages in order, each only after every earlier one passed.

    One report row per stage: (stage, ran, passed). Later stages read what
    earlier stages wrote, so a restart from the start gives the same tables.
    """
    outcome: dict[str, tuple[bool, bool]] = {}
    results: dict[str, JobResult] = {}

    def run(stage: str, job) -> bool:
        if any(not passed for _, passed in outcome.values()):
            outcome[stage] = (False, False)
            return False
        result = job()
        results[stage] = result
        outcome[stage] = (True, result.passed)
        return result.passed

    def profile() -> JobResult:
        report = _frozen(profiling.profile_sources(sources, suite))
        return JobResult("profile_sources", True, report)

    run("profile_sources", profile)
    run("ingest_bronze", lambda: ingest_bronze(sources, lake, suite))
    run("promote_silver", lambda: promote_silver(
        lake.read_layer(spark, BRONZE, sources.keys()), lake, suite, tolerance))

    def gold() -> JobResult:
        silver = lake.read_layer(spark, SILVER, sources.keys())
        return publish_gold(silver, lake.read(spark, BRONZE, "lineitem"), lake, tolerance)

    run("publish_gold", gold)

    def monitor() -> JobResult:
        return monitor_order_totals(
            lake.read(spark, SILVER, "orders"), lake.read(spark, SILVER, "lineitem"), lake, tolerance
        )

    run("monitor_order_totals", monitor)
    report = spark.createDataFrame(
        [(stage, *outcome[stage]) for stage in STAGES], "stage string, ran boolean, passed boolean"
    )
    passed = all(p for _, p in outcome.values())
    failures = [failure for result in results.values() for failure in result.failures]
    return JobResult("nightly_refresh", passed, report, failures, {"results": results})
