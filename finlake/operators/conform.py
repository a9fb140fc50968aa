"""Projection of landed tables onto the silver column contract."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions.rows import literal, quote, rows_from_columns, union_all
from finlake.model import Suite


def conform_table(df: DataFrame, entity: str, suite: Suite) -> DataFrame:
    """The contract's columns in contract order, cast to the declared types.

    Lineage and any other extra columns are dropped. No row is filtered or
    de-duplicated and text is not trimmed. A value that does not fit its
    declared type becomes NULL (``try_cast``); every other value is kept
    exactly. An entity without a contract raises ``ValueError``.
    """
    contract = suite.entity(entity)
    return df.select(
        *[F.col(name).try_cast(dtype).alias(name) for name, dtype in contract.columns]
    )


def conform_layer(layer: Mapping[str, DataFrame], suite: Suite) -> dict[str, DataFrame]:
    """Applies :func:`conform_table` to every table supplied (lazily)."""
    return {entity: conform_table(df, entity, suite) for entity, df in layer.items()}


def altered_values(df: DataFrame, entity: str, suite: Suite) -> dict[str, Column]:
    """Per contract column whose type changes, an aggregate of the values that do not survive it.

    Numbers are compared before and after the cast, so 0.104 is altered by
    ``decimal(15,2)`` and the text '0.50' is not; any other value is compared
    with its cast back. NULLs are never altered.
    """
    own = dict(df.dtypes)
    counts = {}
    for name, dtype in suite.entity(entity).columns:
        if own[name] != dtype:
            kept, wide = f"try_cast({quote(name)} AS {dtype})", "decimal(38,12)" if dtype.startswith(("decimal", "int", "bigint")) else own[name]
            same = f"{kept} IS NOT NULL AND try_cast({quote(name)} AS {wide}) <=> try_cast({kept} AS {wide})"
            counts[name] = F.expr(f"count_if({quote(name)} IS NOT NULL AND NOT ({same}))")
    return counts


def lossy_casts(layer: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Per contract column: non-NULL values that would become NULL in silver.

    Conforming never fails on a value that does not fit its declared type;
    it turns it into NULL. This report counts such values so that a gate can
    refuse them instead of letting the cast hide them. One aggregate per
    table.
    """
    parts = []
    for entity, df in layer.items():
        columns = suite.entity(entity).columns
        counts = df.selectExpr(
            *[
                f"count_if({quote(name)} IS NOT NULL AND try_cast({quote(name)} AS {dtype}) IS NULL)"
                f" AS _l{i}"
                for i, (name, dtype) in enumerate(columns)
            ]
        )
        parts.append(
            rows_from_columns(
                counts,
                [
                    {"table_name": literal(entity), "column_name": literal(name),
                     "declared_type": literal(dtype), "lossy_values": f"_l{i}"}
                    for i, (name, dtype) in enumerate(columns)
                ],
                [("table_name", "string"), ("column_name", "string"),
                 ("declared_type", "string"), ("lossy_values", "bigint")],
            )
        )
    return union_all(parts)
