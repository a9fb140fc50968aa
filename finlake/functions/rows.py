"""Helpers for counting rule failures and reshaping wide aggregates.

Wide reports are built from SQL expression text: one ``selectExpr`` call
carries dozens of aggregates or report rows, where composing ``Column``
objects one by one would cost a driver round trip per function call.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fails(condition: Column) -> Column:
    """Counts rows for which ``condition`` is false or NULL."""
    return F.count_if(~F.coalesce(condition, F.lit(False)))


def fails_sql(condition: str) -> str:
    """SQL for the number of rows where ``condition`` is false or NULL."""
    return f"count_if(NOT coalesce(({condition}), false))"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rows_from_columns(
    df: DataFrame, rows: Sequence[Mapping[str, str]], schema: Sequence[tuple[str, str]]
) -> DataFrame:
    """Turns each input row into ``len(rows)`` output rows.

    Every element of ``rows`` maps output column name -> SQL expression over
    ``df``; the result has the columns of ``schema`` with those types. It is
    an unpivot done with ``inline`` over an array of structs, so one scan
    feeds many report rows.
    """
    structs = [
        "named_struct("
        + ", ".join(f"{literal(name)}, CAST({spec[name]} AS {dtype})" for name, dtype in schema)
        + ")"
        for spec in rows
    ]
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def present(report: DataFrame, *columns: str) -> DataFrame:
    """Sorts a small report (one row per check, table or month) for presentation.

    The report is gathered into one partition behind a shuffle and sorted
    there, which avoids the sampling job of a global range sort; the work
    before the shuffle keeps its parallelism.
    """
    return report.repartition(1).sortWithinPartitions(*columns)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by column name of one or more DataFrames (one plan, one job)."""
    return reduce(lambda a, b: a.unionByName(b), frames)
