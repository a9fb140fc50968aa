"""Telling the valid rows of a faulty delivery from those to hold back.

Of each table the distinct rows are judged, with `copies`, how often each
arrived, and `reason`, NULL for a row that may pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.finance import ORDER_TOTAL_TOLERANCE
from finlake.functions.money import line_order_total
from finlake.functions.rows import literal
from finlake.model import Reference, Suite

#: Whole rows are sorted while they are judged; so many fit into a task's memory.
ROWS_PER_TASK = 400_000


def _vouched(reference: Reference, others: list[Reference], suite: Suite) -> bool:
    """Whether a parent found by one of ``others`` has itself been checked to have the parent of this reference."""
    return any(
        inner.child == other.parent and inner.parent == reference.parent
        and tuple(dict(zip(other.parent_columns, other.child_columns, strict=True)).get(c) for c in inner.child_columns) == reference.child_columns
        and inner.parent_columns == reference.parent_columns
        for other in others for inner in suite.references
    )


def _as_text(columns: list[str], table: str = "") -> Column:
    """Some columns of a row as one value that is comparable between tables."""
    return F.array(*(F.col(f"{table}{c}").cast("string") for c in columns)).cast("array<string>")


def missing_parents(df: DataFrame, entity: str, references: list[Reference], suite: Suite, promoted: Mapping[str, DataFrame]) -> DataFrame:
    """The rows that refer to a row not in ``promoted``: their key, their referring columns and the first reason.

    Only these columns are moved to the parents. References that another one
    vouches for are looked up only for rows that it did not find.
    """
    key, used = suite.entity(entity).key, sorted({c for r in references for c in r.child_columns})
    rows = df.select(*(F.col(c).alias(f"key{i}") for i, c in enumerate(key)), *used)
    vouched = [r for r in references if _vouched(r, references, suite)]
    direct = [r for r in references if r not in vouched]
    absent = {}
    for i, reference in enumerate(direct + vouched):
        if i == len(direct):
            rows = rows.where(reduce(Column.__or__, absent.values()))
        # Promoted keys are unique, so the join adds no rows.
        names = [f"parent{i}_{c}" for c in reference.parent_columns]
        parents = promoted[reference.parent].select(*(F.col(c).alias(n) for c, n in zip(reference.parent_columns, names, strict=True)))
        rows = rows.join(parents, [F.col(c) == F.col(n) for c, n in zip(reference.child_columns, names, strict=True)], "left")
        absent[reference.check_name] = F.col(names[0]).isNull()
    reason = F.coalesce(*(F.when(absent[r.check_name], r.check_name) for r in references))
    return rows.select(
        F.lit(entity).alias("entity"), F.col("key0").alias("place"),
        F.struct(_as_text([f"key{i}" for i in range(1, len(key))]).alias("id"), _as_text(used).alias("refers"), reason.alias("reason")).alias("lacks"),
    ).where("lacks.reason IS NOT NULL")


def partitions_for(spark: SparkSession, rows: int) -> int | None:
    """In how many partitions to judge ``rows``; None leaves it to the session, as long as one round of tasks can hold them.

    Beyond that, adaptive execution would merge partitions by their compressed
    size until the sorted rows spill.
    """
    if rows <= ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return None
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def judge_rows(
    tables: Mapping[str, DataFrame],
    suite: Suite,
    promoted: Mapping[str, DataFrame],
    tolerance: Decimal = ORDER_TOTAL_TOLERANCE,
    partitions: int | None = None,
) -> DataFrame:
    """The distinct rows of one table, or of orders and lines, with `copies` and the first `reason` against each.

    A row is held back if it breaks a row rule, shares its key with another
    row, or refers to a row that is not in ``promoted``; references to tables
    missing there are not checked. An order and its lines stand or fall
    together: they fall if one of their rows did, if lines have no order, or if
    the order's total misses that of its lines.

    Whole rows are moved once, to the first column of their key, where all that
    concerns them meets. Each is a struct in the column of its table (see
    :func:`rows_of`). For ``partitions`` see :func:`partitions_for`.
    """
    arrived, ids, refers = [], [], []
    for entity, df in tables.items():
        rules = [r for r in [*suite.not_null_rules(), *suite.row_rules] if r.entity == entity]
        broken = [F.expr(f"CASE WHEN NOT coalesce({r.condition}, false) THEN {literal(r.check_name)} END") for r in rules]
        key = suite.entity(entity).key
        arrived.append(df.select(F.lit(entity).alias("entity"), F.col(key[0]).alias("place"), F.struct(*df.columns).alias(entity), F.coalesce(*broken, F.lit(None).cast("string")).alias("reason")))
        ids.append(F.when(F.col("entity") == entity, _as_text(list(key[1:]), f"{entity}.")))
        if references := [r for r in suite.references if r.child == entity and r.parent in promoted]:
            arrived.append(missing_parents(df, entity, references, suite, promoted))
            refers.append(F.when(F.col("entity") == entity, _as_text(sorted({c for r in references for c in r.child_columns}), f"{entity}.")))
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), arrived)
    rows = rows.repartition(partitions, "place") if partitions else rows.repartition("place")
    if not refers:
        rows = rows.withColumn("lacks", F.lit(None).cast("struct<id: array<string>, refers: array<string>, reason: string>"))
    rows = rows.withColumn("id", F.coalesce("lacks.id", *ids))

    # Each window is ordered by a part of the columns of the one before, so the rows are sorted once.
    equal = Window.partitionBy("place", "entity", "id", *tables, "lacks").orderBy("reason")
    rows = rows.withColumns({
        "copies": F.count(F.lit(1)).over(equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "copy": F.row_number().over(equal),
    }).where("copy = 1")
    same_key = Window.partitionBy("place", "entity", "id")
    rows = rows.withColumns({"sharing": F.count_if(F.col("lacks").isNull()).over(same_key), "lacking": F.collect_list("lacks").over(same_key)}).where("lacks IS NULL")
    whole_key = F.col("place").isNotNull() & ~F.exists("id", lambda part: part.isNull())
    shared = [F.when((F.col("entity") == e) & (F.col("sharing") > 1) & whole_key, suite.entity(e).unique_check_name) for e in tables]
    own = F.coalesce(*refers, F.lit(None).cast("array<string>"))
    absent = F.get(F.filter("lacking", lambda lack: lack["refers"].eqNullSafe(own)), F.lit(0))["reason"]
    rows = rows.withColumn("reason", F.coalesce("reason", *shared, absent))
    if "lineitem" in tables:
        rows = rows.withColumn("reason", F.coalesce("reason", _order_verdict(tolerance)))
    return rows.select("entity", *tables, "copies", "reason")


def _order_verdict(tolerance: Decimal) -> Column:
    """Why all rows of an order fall, from its judged rows; NULL if they stand."""
    order = Window.partitionBy("place")
    is_order = F.col("entity") == "orders"
    rebuilt = F.sum(F.when(~is_order, line_order_total(*(f"lineitem.{c}" for c in ("l_extendedprice", "l_discount", "l_tax"))))).over(order)
    stated = F.max("orders.o_totalprice").over(order)
    return (
        F.when(~F.max(is_order).over(order), "lineitem -> orders")
        .when(F.max(F.col("reason").isNotNull()).over(order), "another row of the order is held back")
        .when(F.abs(stated - rebuilt) > F.lit(Decimal(tolerance)), "order-total reconciliation")
    )


def rows_of(judged: DataFrame, entity: str) -> DataFrame:
    """The judged rows of one table, with the table's own columns."""
    return judged.where(F.col("entity") == entity).select(f"{entity}.*", "copies", "reason")
