"""Read-only profiles of source tables.

Every per-column metric of a table comes from one global aggregate (one
scan); key duplicates and orphans reuse the key census of
:mod:`finlake.operators.quality`, so a full profile of the eight tables
needs one scan per table for column metrics, one shuffle for all keys and
one for all references.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.functions.rows import literal, present, quote, rows_from_columns, union_all
from finlake.model import KeySet, Reference, Suite
from finlake.operators import quality
from finlake.operators.reconcile import order_total_check, reconcile_order_totals, row_counts

PROFILE_COLUMNS = [("table_name", "string"), ("metric", "string"), ("column_name", "string"),
                   ("value", "bigint")]


def profile_schema(spark: SparkSession, layer: Mapping[str, DataFrame]) -> DataFrame:
    """Every column with its 1-based position, Spark type and nullability; reads no rows."""
    rows = [
        (table, field.name, position, field.dataType.simpleString(), field.nullable)
        for table, df in layer.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "table_name string, column_name string, ordinal int, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def profile_row_counts(layer: Mapping[str, DataFrame]) -> DataFrame:
    return present(row_counts(layer), "table_name")


def _null_rows(df: DataFrame, table: str) -> DataFrame:
    counts = df.selectExpr(
        *[f"count_if({quote(c)} IS NULL) AS _n{i}" for i, c in enumerate(df.columns)]
    )
    return rows_from_columns(
        counts,
        [
            {"table_name": literal(table), "column_name": literal(c), "null_count": f"_n{i}"}
            for i, c in enumerate(df.columns)
        ],
        [("table_name", "string"), ("column_name", "string"), ("null_count", "bigint")],
    )


def profile_nulls(layer: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column; 0 (never NULL) for an empty table."""
    return union_all(_null_rows(df, table) for table, df in layer.items())


def profile_ranges(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Observed min and max of discount, tax, quantity, extended price and retail price."""
    retail = part.agg(F.min("p_retailprice").alias("lo"), F.max("p_retailprice").alias("hi"))
    return lineitem.agg(
        F.min("l_discount").alias("min_discount"),
        F.max("l_discount").alias("max_discount"),
        F.min("l_tax").alias("min_tax"),
        F.max("l_tax").alias("max_tax"),
        F.min("l_quantity").alias("min_quantity"),
        F.max("l_quantity").alias("max_quantity"),
        F.min("l_extendedprice").alias("min_extendedprice"),
        F.max("l_extendedprice").alias("max_extendedprice"),
    ).select(
        "*",
        retail.select("lo").scalar().alias("min_retailprice"),
        retail.select("hi").scalar().alias("max_retailprice"),
    )


def profile_non_positive(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Values <= 0 of quantity, extended price and retail price; NULLs not counted."""
    retail = part.agg(F.count_if(F.col("p_retailprice") <= 0).cast("bigint"))
    return lineitem.agg(
        F.count_if(F.col("l_quantity") <= 0).cast("bigint").alias("non_positive_quantity"),
        F.count_if(F.col("l_extendedprice") <= 0).cast("bigint").alias("non_positive_extendedprice"),
    ).select("*", retail.scalar().alias("non_positive_retailprice"))


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact (column_name, value, row_count) for several columns in one scan.

    Values are rendered as strings (decimals in plain notation); NULL is its
    own value. Partial aggregation keeps the shuffle at distinct values.
    """
    return (
        rows_from_columns(
            df,
            [{"column_name": literal(c), "value": quote(c)} for c in columns],
            [("column_name", "string"), ("value", "string")],
        )
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


def profile_distribution(lineitem: DataFrame, customer: DataFrame) -> DataFrame:
    frequencies = value_frequencies(lineitem, ["l_discount", "l_tax"]).unionByName(
        value_frequencies(customer, ["c_mktsegment"])
    )
    return present(frequencies, "column_name", "value")


def blank(column: str) -> str:
    """SQL: NULL, or empty after removing leading and trailing U+0020 spaces only."""
    return f"({quote(column)} IS NULL OR btrim({quote(column)}, ' ') = '')"


def profile_blanks(customer: DataFrame) -> DataFrame:
    return customer.selectExpr(f"CAST(count_if({blank('c_mktsegment')}) AS bigint) AS blank_segments")


def duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Key values occurring in more than one row, with their row count; NULLs group."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def orphan_rows(
    child: DataFrame, parent: DataFrame, child_columns: Sequence[str], parent_columns: Sequence[str]
) -> DataFrame:
    """Child rows, unchanged, whose key finds no parent; a NULL child key never matches."""
    condition = None
    renamed = parent.select(*[F.col(p).alias(f"_parent_{i}") for i, p in enumerate(parent_columns)])
    for i, c in enumerate(child_columns):
        term = F.col(c) == F.col(f"_parent_{i}")
        condition = term if condition is None else condition & term
    return child.join(renamed, condition, "left_anti")


def profile_date_range(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.min("o_orderdate").alias("min_order_date"), F.max("o_orderdate").alias("max_order_date")
    )


def profile_rows_per_year(orders: DataFrame) -> DataFrame:
    per_year = orders.groupBy(F.year("o_orderdate").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count")
    )
    return present(per_year, "order_year")


def _column_metrics(
    df: DataFrame,
    table: str,
    non_positive: Sequence[str],
    blanks: Sequence[str],
) -> DataFrame:
    aggs = ["count(1) AS _rows"]
    specs = [{"metric": "'row_count'", "column_name": "'*'", "value": "_rows"}]
    for i, c in enumerate(df.columns):
        aggs.append(f"count_if({quote(c)} IS NULL) AS _n{i}")
        specs.append({"metric": "'null_count'", "column_name": literal(c), "value": f"_n{i}"})
    for i, c in enumerate(non_positive):
        aggs.append(f"count_if({quote(c)} <= 0) AS _p{i}")
        specs.append({"metric": "'non_positive'", "column_name": literal(c), "value": f"_p{i}"})
    for i, c in enumerate(blanks):
        aggs.append(f"count_if({blank(c)}) AS _b{i}")
        specs.append({"metric": "'blank_segment'", "column_name": literal(c), "value": f"_b{i}"})
    for spec in specs:
        spec["table_name"] = literal(table)
    return rows_from_columns(df.selectExpr(*aggs), specs, PROFILE_COLUMNS)


def _name_map(names: Mapping[str, str]):
    return F.create_map(*[F.lit(x) for pair in names.items() for x in pair])


# Columns profiled for values <= 0 and for blank text, per entity.
NON_POSITIVE_COLUMNS = {"lineitem": ("l_quantity", "l_extendedprice"), "part": ("p_retailprice",)}
BLANK_COLUMNS = {"customer": ("c_mktsegment",)}


def profile_sources(
    layer: Mapping[str, DataFrame],
    suite: Suite,
    duplicate_entities: Sequence[str] = ("customer", "orders", "supplier", "part", "lineitem", "partsupp"),
    orphan_references: Sequence[Reference] | None = None,
) -> DataFrame:
    """Row, NULL, non-positive and blank counts, duplicate keys, orphans and order-total mismatches.

    One row per (table_name, metric, column_name). References default to
    the suite's relations except those whose child is partsupp.
    """
    refs = list(
        orphan_references
        if orphan_references is not None
        else [r for r in suite.references if r.child != "partsupp"]
    )
    columns = union_all(
        _column_metrics(
            df, table, NON_POSITIVE_COLUMNS.get(table, ()), BLANK_COLUMNS.get(table, ())
        )
        for table, df in layer.items()
    )
    contracts = [suite.entity(e) for e in duplicate_entities]
    column_names = {c.unique_check_name: ",".join(c.key) for c in contracts}
    column_names.update({r.check_name: ",".join(r.child_columns) for r in refs})
    dup_names = [c.unique_check_name for c in contracts]
    keys = quality.key_checks(
        layer, [KeySet(c.unique_check_name, c.entity, c.key) for c in contracts], refs
    ).select(
        "table_name",
        F.when(F.col("check_name").isin(*dup_names), F.lit("duplicate_keys"))
        .otherwise(F.lit("orphan_rows"))
        .alias("metric"),
        _name_map(column_names)[F.col("check_name")].alias("column_name"),
        F.col("failed_rows").alias("value"),
    )
    mismatches = order_total_check(reconcile_order_totals(layer["orders"], layer["lineitem"])).select(
        F.lit("orders").alias("table_name"),
        F.lit("order_total_mismatch").alias("metric"),
        F.lit("o_totalprice").alias("column_name"),
        F.col("failed_rows").alias("value"),
    )
    return columns.unionByName(keys).unionByName(mismatches)


def _sketch_input(df: DataFrame, column: str) -> str:
    """hll_sketch_agg takes int, bigint, string or binary; other types go as text.

    Text gets a constant one-character prefix: the sketch ignores empty
    strings, and the prefix keeps '' a value of its own without merging
    any two values.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return quote(column)
    text = quote(column) if isinstance(dtype, T.StringType) else f"CAST({quote(column)} AS string)"
    return f"concat('~', {text})"


def approx_column_profile(layer: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Exact row and NULL counts and approximate distinct counts of every column.

    Distinct counts come from HyperLogLog sketches (``hll_sketch_agg``) with
    2**lg_config_k buckets: about 0.8% relative standard error at 14, exact
    for small counts, and a fixed few kilobytes of state per column however
    large the table, merged across tasks without a shuffle of values.
    """
    parts = []
    for table, df in layer.items():
        aggs = ["count(1) AS _rows"]
        specs = []
        for i, c in enumerate(df.columns):
            aggs.append(f"count_if({quote(c)} IS NULL) AS _n{i}")
            aggs.append(
                f"hll_sketch_estimate(hll_sketch_agg({_sketch_input(df, c)}, {lg_config_k})) AS _d{i}"
            )
            specs.append(
                {
                    "table_name": literal(table),
                    "column_name": literal(c),
                    "row_count": "_rows",
                    "null_count": f"_n{i}",
                    "approx_distinct": f"_d{i}",
                }
            )
        parts.append(
            rows_from_columns(
                df.selectExpr(*aggs),
                specs,
                [("table_name", "string"), ("column_name", "string"), ("row_count", "bigint"),
                 ("null_count", "bigint"), ("approx_distinct", "bigint")],
            )
        )
    return union_all(parts)
