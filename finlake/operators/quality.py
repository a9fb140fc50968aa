"""Data-quality checks as reports.

Checks never raise; they return rows of
``check_name, table_name, failed_rows, passed, details``. Raising is the
separate :func:`quality_gate` step.

Plan shape:

* Row rules (not-null, domain, range, positivity) of one table are fused
  into one global aggregate: one scan per table whatever the number of rules.
* Key checks go through a *key census*: every table contributes one row per
  key set per input row (an ``inline`` generator), and a single aggregation
  counts rows per key value. Map-side partial aggregation collapses hot
  keys (a supplier on a tenth of all lines costs one partial row per task).
  Duplicate keys are census entries with more than one row; orphans are
  census entries with no parent key, found with one left-anti join against
  the parents' keys tagged by relation. So all duplicate checks share one
  shuffle, all foreign-key checks share another, and each table is scanned
  once per phase.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.functions.rows import (
    fails,
    fails_sql,
    literal,
    present,
    quote,
    rows_from_columns,
    union_all,
)
from finlake.model import KeySet, Reference, RowRule, Suite

REPORT_SCHEMA = (
    "check_name string, table_name string, failed_rows bigint, passed boolean, details string"
)
CHECK_COLUMNS = [("check_name", "string"), ("table_name", "string"), ("failed_rows", "bigint"),
                 ("details", "string")]


class QualityGateError(RuntimeError):
    """Raised by :func:`quality_gate` with every failed check and its count.

    ``failures`` holds them as (check, table, failed rows), ``report`` the
    report they come from, so that they stay readable after the stop.
    """

    def __init__(self, failures: Sequence[tuple[str, str, int]], report: DataFrame | None = None):
        self.failures = list(failures)
        self.report = report
        listed = "; ".join(f"{table}: {check} failed on {rows} rows" for check, table, rows in failures)
        super().__init__(f"{len(self.failures)} quality checks failed: {listed}")


def as_report(checks: DataFrame) -> DataFrame:
    """Adds ``passed`` and orders the columns of a validation report."""
    return checks.select(
        "check_name",
        "table_name",
        F.col("failed_rows").cast("bigint"),
        (F.col("failed_rows") == 0).alias("passed"),
        F.coalesce(F.col("details"), F.lit("")).alias("details"),
    )


def check_predicate(df: DataFrame, table_name: str, check_name: str, condition: Column) -> DataFrame:
    """One row: how many rows of ``df`` do not satisfy ``condition`` (NULL fails)."""
    return df.agg(fails(condition).cast("bigint").alias("failed_rows")).select(
        F.lit(check_name).alias("check_name"), F.lit(table_name).alias("table_name"), "failed_rows"
    )


def row_rule_counts(layer: Mapping[str, DataFrame], rules: Sequence[RowRule]) -> DataFrame:
    """Failed-row counts of many row rules, one fused aggregate per table."""
    by_entity: dict[str, list[RowRule]] = {}
    for rule in rules:
        by_entity.setdefault(rule.entity, []).append(rule)
    parts = []
    for entity, entity_rules in by_entity.items():
        counts = layer[entity].selectExpr(
            *[f"{fails_sql(rule.condition)} AS _r{i}" for i, rule in enumerate(entity_rules)]
        )
        parts.append(
            rows_from_columns(
                counts,
                [
                    {
                        "check_name": literal(rule.check_name),
                        "table_name": literal(entity),
                        "failed_rows": f"_r{i}",
                        "details": literal(rule.details),
                    }
                    for i, rule in enumerate(entity_rules)
                ],
                CHECK_COLUMNS,
            )
        )
    return union_all(parts)


# ---------------------------------------------------------------- key census

def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def _part_types(layer: Mapping[str, DataFrame], sets: Sequence[tuple[str, Sequence[str]]]) -> list[str]:
    """Common type per key position: bigint when every part is integral, else string."""
    width = max(len(cols) for _, cols in sets)
    types = []
    for i in range(width):
        integral = all(
            _is_integral(layer[entity].schema[cols[i]].dataType)
            for entity, cols in sets
            if i < len(cols)
        )
        types.append("bigint" if integral else "string")
    return types


def _key_struct(name: str, columns: Sequence[str], types: Sequence[str]) -> str:
    """SQL struct (key_set, k0, k1, ...) of one key set; narrower sets are padded."""
    parts = [f"'key_set', {literal(name)}"]
    for i, dtype in enumerate(types):
        if i < len(columns):
            parts.append(f"'k{i}', CAST({quote(columns[i])} AS {dtype})")
        else:
            filler = "0" if dtype == "bigint" else "''"
            parts.append(f"'k{i}', CAST({filler} AS {dtype})")
    return f"named_struct({', '.join(parts)})"


def _stack_keys(
    layer: Mapping[str, DataFrame], key_sets: Sequence[KeySet], types: Sequence[str]
) -> DataFrame:
    by_entity: dict[str, list[KeySet]] = {}
    for ks in key_sets:
        by_entity.setdefault(ks.entity, []).append(ks)
    parts = []
    for entity, sets in by_entity.items():
        structs = ", ".join(_key_struct(ks.name, ks.columns, types) for ks in sets)
        parts.append(layer[entity].selectExpr(f"inline(array({structs}))"))
    return union_all(parts)


def key_census(
    layer: Mapping[str, DataFrame],
    key_sets: Sequence[KeySet],
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Rows per key value for many key sets of many tables, in one aggregation.

    Columns: key_set, k0..k{w-1}, rows. Key parts of a narrower set are
    padded with a constant. NULL key values form their own group.
    """
    if types is None:
        types = _part_types(layer, [(ks.entity, ks.columns) for ks in key_sets])
    stacked = _stack_keys(layer, key_sets, types)
    keys = ["key_set"] + [f"k{i}" for i in range(len(types))]
    return stacked.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def _per_set(summary: DataFrame, names: Sequence[str], tables: Sequence[str],
             details: Sequence[str], value: str) -> DataFrame:
    """One global aggregate with one conditional count per key set, then one row per set.

    ``value`` is SQL over the census columns, evaluated for rows of that set.
    A global aggregate always yields a row, so empty tables report 0.
    """
    counts = summary.selectExpr(
        *[
            f"coalesce(sum(CASE WHEN key_set = {literal(name)} THEN {value} END), 0) AS _c{i}"
            for i, name in enumerate(names)
        ]
    )
    return rows_from_columns(
        counts,
        [
            {"check_name": literal(name), "table_name": literal(table),
             "failed_rows": f"_c{i}", "details": literal(detail)}
            for i, (name, table, detail) in enumerate(zip(names, tables, details))
        ],
        CHECK_COLUMNS,
    )


def duplicate_key_counts(layer: Mapping[str, DataFrame], key_sets: Sequence[KeySet]) -> DataFrame:
    """Per key set: the number of key values seen in more than one row."""
    census = key_census(layer, key_sets)
    return _per_set(
        census,
        [ks.name for ks in key_sets],
        [ks.entity for ks in key_sets],
        ["key: " + ", ".join(ks.columns) for ks in key_sets],
        "CASE WHEN rows > 1 THEN 1 ELSE 0 END",
    )


def orphan_counts(layer: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """Per reference: child rows whose key finds no parent (a NULL child key is an orphan).

    Repeated child rows count each time; repeated parent keys never multiply
    counts because the parents are used in a left-anti join.
    """
    sets = [(r.child, r.child_columns) for r in references] + [
        (r.parent, r.parent_columns) for r in references
    ]
    types = _part_types(layer, sets)
    children = key_census(
        layer, [KeySet(r.check_name, r.child, r.child_columns) for r in references], types
    )
    parents = union_all(
        layer[r.parent].selectExpr(f"inline(array({_key_struct(r.check_name, r.parent_columns, types)}))")
        for r in references
    )
    keys = ["key_set"] + [f"k{i}" for i in range(len(types))]
    orphans = children.join(parents, keys, "left_anti")
    return _per_set(
        orphans,
        [r.check_name for r in references],
        [r.child for r in references],
        [r.details for r in references],
        "rows",
    )


def key_checks(
    layer: Mapping[str, DataFrame], key_sets: Sequence[KeySet], references: Sequence[Reference]
) -> DataFrame:
    """Duplicate-key and foreign-key checks together, from one census.

    Every table's key columns are read once for both kinds of check: one
    aggregation counts rows per value of every key set and every child key,
    and one left join attaches the parents' distinct keys. Both sides of the
    join are partitioned by the same columns by their own aggregations, so
    the join adds no shuffle. Counts equal those of
    :func:`duplicate_key_counts` and :func:`orphan_counts`.
    """
    child_sets = [KeySet(r.check_name, r.child, r.child_columns) for r in references]
    sets = [(ks.entity, ks.columns) for ks in key_sets] + [
        (r.child, r.child_columns) for r in references
    ] + [(r.parent, r.parent_columns) for r in references]
    types = _part_types(layer, sets)
    census = key_census(layer, list(key_sets) + child_sets, types)
    keys = ["key_set"] + [f"k{i}" for i in range(len(types))]
    if references:
        parents = (
            union_all(
                layer[r.parent].selectExpr(
                    f"inline(array({_key_struct(r.check_name, r.parent_columns, types)}))"
                )
                for r in references
            )
            .groupBy(*keys)
            .agg(F.max(F.lit(True)).alias("_found"))
        )
        census = census.join(parents, keys, "left")
    else:
        census = census.withColumn("_found", F.lit(None).cast("boolean"))
    names = [ks.name for ks in key_sets] + [r.check_name for r in references]
    tables = [ks.entity for ks in key_sets] + [r.child for r in references]
    details = ["key: " + ", ".join(ks.columns) for ks in key_sets] + [r.details for r in references]
    dup_names = {ks.name for ks in key_sets}
    values = [
        "CASE WHEN rows > 1 THEN 1 ELSE 0 END" if name in dup_names
        else "CASE WHEN _found IS NULL THEN rows ELSE 0 END"
        for name in names
    ]
    counts = census.selectExpr(
        *[
            f"coalesce(sum(CASE WHEN key_set = {literal(name)} THEN {value} END), 0) AS _c{i}"
            for i, (name, value) in enumerate(zip(names, values))
        ]
    )
    return rows_from_columns(
        counts,
        [
            {"check_name": literal(name), "table_name": literal(table),
             "failed_rows": f"_c{i}", "details": literal(detail)}
            for i, (name, table, detail) in enumerate(zip(names, tables, details))
        ],
        CHECK_COLUMNS,
    )


# ---------------------------------------------------------------- phases

def check_unique(layer: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    return duplicate_key_counts(layer, suite.key_sets()).drop("details")


def check_not_null(layer: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    return row_rule_counts(layer, suite.not_null_rules()).drop("details")


def _value_rules(suite: Suite, names: Sequence[str]) -> list[RowRule]:
    return [r for r in suite.row_rules if r.check_name in names]


def check_rules(layer: Mapping[str, DataFrame], suite: Suite, names: Sequence[str]) -> DataFrame:
    return row_rule_counts(layer, _value_rules(suite, names)).drop("details")


def validate_tables(layer: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Phase one: key uniqueness, required columns and value rules as one report."""
    checks = duplicate_key_counts(layer, suite.key_sets()).unionByName(
        row_rule_counts(layer, suite.not_null_rules() + list(suite.row_rules))
    )
    return present(as_report(checks), "table_name", "check_name")


def validate_references(
    layer: Mapping[str, DataFrame], suite: Suite, references: Sequence[Reference] | None = None
) -> DataFrame:
    """Phase two: every foreign key as one report."""
    checks = orphan_counts(layer, list(references or suite.references))
    return present(as_report(checks), "table_name", "check_name")


def quality_gate(report: DataFrame) -> None:
    """Raises :class:`QualityGateError` listing every failed check; returns otherwise.

    Only failed rows are collected, at most one per check.
    """
    failed = (
        report.where(~F.col("passed"))
        .select("check_name", "table_name", "failed_rows")
        .collect()
    )
    if failed:
        raise QualityGateError([(r.check_name, r.table_name, r.failed_rows) for r in failed], report)
