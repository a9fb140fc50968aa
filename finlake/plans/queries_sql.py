"""SQL statements of the named queries, written as plain row-level SQL.

Each constant states, in DuckDB's dialect, what the query of the same name
in :mod:`finlake.plans.queries` returns, over views named after the source
tables (customer_src, order_src, lineitem_src, supplier_src, part_src,
partsupp_src, nation_ref, region_ref). The SQL joins rows as the
definitions say (no pre-aggregation tricks), so it is an independent
statement of the result; tests compare the Spark plans with it.
"""

from __future__ import annotations

from finlake.finance import ENTITIES, REFERENCES, finance_suite

NET = "l.l_extendedprice * (1 - l.l_discount)"
TAXED = "l.l_extendedprice * (1 - l.l_discount) * (1 + l.l_tax)"


def _cents(x: str) -> str:
    return f"(CAST(floor(({x}) * 100) AS DECIMAL(38,0)) * 0.01)"


LINE_TOTAL = _cents(f"{_cents(NET)} * (1 + l.l_tax)")

LINE_REVENUE = f"""
SELECT l.l_orderkey, l.l_linenumber, l.l_extendedprice AS gross_revenue,
       {NET} AS net_revenue, {TAXED} AS tax_inclusive_revenue
FROM lineitem_src l
"""

ORDER_REVENUE = f"""
SELECT l.l_orderkey, sum({NET}) AS order_net_revenue
FROM lineitem_src l GROUP BY l.l_orderkey
"""

NET_REVENUE_TOTAL = f"SELECT sum({NET}) AS total_net_revenue FROM lineitem_src l"

CUSTOMER_REVENUE = f"""
WITH orev AS ({ORDER_REVENUE}),
o AS (
  SELECT o.o_orderkey, o.o_custkey, coalesce(orev.order_net_revenue, 0) AS rev
  FROM order_src o LEFT JOIN orev ON o.o_orderkey = orev.l_orderkey
)
SELECT c.c_custkey, c.c_name, c.c_mktsegment,
       coalesce(sum(o.rev), 0) AS total_net_revenue,
       count(o.o_orderkey) AS total_orders,
       coalesce(CAST(sum(o.rev) AS DOUBLE) / count(o.rev), 0) AS avg_order_value
FROM customer_src c LEFT JOIN o ON c.c_custkey = o.o_custkey
GROUP BY c.c_custkey, c.c_name, c.c_mktsegment
"""

YEARLY_REVENUE = f"""
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS year,
       sum(l.l_extendedprice) AS gross_revenue,
       sum({NET}) AS net_revenue_discount,
       sum({TAXED}) AS net_revenue_discount_tax
FROM lineitem_src l JOIN order_src o ON l.l_orderkey = o.o_orderkey
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SUPPLIER_PERFORMANCE = f"""
SELECT s.s_suppkey, s.s_name,
       coalesce(sum({NET}), 0) AS supplier_net_revenue,
       coalesce(CAST(sum(l.l_discount) AS DOUBLE) / count(l.l_discount), 0) AS avg_discount
FROM supplier_src s LEFT JOIN lineitem_src l ON l.l_suppkey = s.s_suppkey
GROUP BY s.s_suppkey, s.s_name
"""

SEGMENT_ORDER_VALUE = f"""
WITH orev AS ({ORDER_REVENUE}),
o AS (
  SELECT o.o_orderkey, o.o_custkey, year(o.o_orderdate) AS y, orev.order_net_revenue AS rev
  FROM order_src o JOIN orev ON o.o_orderkey = orev.l_orderkey
)
SELECT CAST(o.y AS INTEGER) AS year, c.c_mktsegment,
       CAST(sum(o.rev) AS DOUBLE) / count(o.rev) AS avg_order_value,
       count(DISTINCT o.o_orderkey) AS order_count
FROM o JOIN customer_src c ON o.o_custkey = c.c_custkey
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

_TOP_CUSTOMER_ORDER = (
    "total_net_revenue DESC, c_custkey ASC NULLS FIRST, c_name ASC NULLS FIRST, "
    "c_mktsegment ASC NULLS FIRST"
)


def _top_customers(n: int) -> str:
    return f"""
WITH cr AS ({CUSTOMER_REVENUE}), t AS (SELECT sum(total_net_revenue) AS total FROM cr)
SELECT cr.*, t.total AS total_revenue,
       CASE WHEN t.total <> 0 THEN CAST(cr.total_net_revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END
         AS revenue_share
FROM cr, t
ORDER BY {_TOP_CUSTOMER_ORDER}
LIMIT {n}
"""


TOP_CUSTOMERS = _top_customers(10)

REVENUE_CONCENTRATION = (
    f"SELECT sum(revenue_share) AS top_10_revenue_share FROM ({TOP_CUSTOMERS})"
)

REVENUE_FOR_YEAR = f"SELECT * FROM ({YEARLY_REVENUE}) WHERE year = 1997"

REVENUE_BRIDGE = f"""
SELECT year, gross_revenue - net_revenue_discount AS gross_minus_discount,
       net_revenue_discount - net_revenue_discount_tax AS discount_minus_tax_inclusive
FROM ({REVENUE_FOR_YEAR})
"""

SEGMENT_RANKING = f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY avg_order_value DESC NULLS LAST)
               AS INTEGER) AS segment_rank
FROM ({SEGMENT_ORDER_VALUE})
ORDER BY year NULLS FIRST, segment_rank, c_mktsegment NULLS FIRST
"""

SEGMENT_LEADERS = f"SELECT * FROM ({SEGMENT_RANKING}) WHERE segment_rank = 1"


def _top_suppliers(n: int) -> str:
    return f"""
SELECT * FROM ({SUPPLIER_PERFORMANCE})
ORDER BY supplier_net_revenue DESC, s_suppkey ASC, s_name ASC NULLS FIRST
LIMIT {n}
"""


TOP_SUPPLIERS = _top_suppliers(5)

MART_PREVIEW = f"""
SELECT 'customer_revenue' AS mart,
       CAST(row_number() OVER (ORDER BY {_TOP_CUSTOMER_ORDER}) AS INTEGER) AS position,
       c_custkey AS entity_key, c_name AS entity_name, total_net_revenue AS net_revenue
FROM ({_top_customers(10)})
UNION ALL
SELECT 'supplier_performance',
       CAST(row_number() OVER (ORDER BY supplier_net_revenue DESC, s_suppkey, s_name NULLS FIRST)
            AS INTEGER),
       s_suppkey, s_name, supplier_net_revenue
FROM ({_top_suppliers(10)})
"""

DASHBOARD_TOP_CUSTOMERS = f"""
SELECT c_name AS customer_name, sum(total_net_revenue) AS net_revenue,
       CASE WHEN any_value(total_revenue) <> 0
            THEN CAST(sum(total_net_revenue) AS DOUBLE) / CAST(any_value(total_revenue) AS DOUBLE)
       END AS revenue_share
FROM ({TOP_CUSTOMERS}) GROUP BY c_name
"""

DASHBOARD_REVENUE_METHODS = f"""
SELECT 'Gross Extended Price' AS metric_name, CAST(gross_revenue AS DECIMAL(38,6)) AS revenue_value
FROM ({REVENUE_FOR_YEAR})
UNION ALL
SELECT 'Net of Discount', CAST(net_revenue_discount AS DECIMAL(38,6)) FROM ({REVENUE_FOR_YEAR})
UNION ALL
SELECT 'Net of Discount & Tax', net_revenue_discount_tax FROM ({REVENUE_FOR_YEAR})
"""

DASHBOARD_SEGMENT_TREND = f"""
SELECT c_mktsegment, year, sum(avg_order_value) / count(avg_order_value) AS avg_order_value
FROM ({SEGMENT_ORDER_VALUE}) GROUP BY c_mktsegment, year
"""

DASHBOARD_TOP_SUPPLIERS = f"""
SELECT s_name AS supplier_name, sum(supplier_net_revenue) AS total_revenue,
       sum(avg_discount) / count(avg_discount) AS avg_discount
FROM ({TOP_SUPPLIERS}) GROUP BY s_name
"""

# ------------------------------------------------------------------ reconciliation

REBUILD_ORDER_TOTALS = f"""
SELECT l.l_orderkey, sum({LINE_TOTAL}) AS calculated_order_total
FROM lineitem_src l GROUP BY l.l_orderkey
"""

RECONCILE_ORDER_TOTALS = f"""
SELECT o.o_orderkey, o.o_totalprice, r.l_orderkey, r.calculated_order_total,
       abs(o.o_totalprice - r.calculated_order_total) AS difference
FROM order_src o JOIN ({REBUILD_ORDER_TOTALS}) r ON o.o_orderkey = r.l_orderkey
"""

ORDER_TOTALS_WITH_UNLINED = f"""
SELECT o.o_orderkey, o.o_totalprice, r.l_orderkey IS NOT NULL AS has_lines,
       r.calculated_order_total,
       abs(o.o_totalprice - r.calculated_order_total) AS difference,
       coalesce(abs(o.o_totalprice - r.calculated_order_total) > 0.01, false) AS is_mismatched
FROM order_src o LEFT JOIN ({REBUILD_ORDER_TOTALS}) r ON o.o_orderkey = r.l_orderkey
"""

LARGEST_DISCREPANCIES = f"""
SELECT * FROM ({RECONCILE_ORDER_TOTALS})
ORDER BY difference DESC NULLS LAST, o_orderkey, o_totalprice LIMIT 20
"""

DISCREPANCY_STATS = f"""
SELECT max(difference) AS max_difference,
       CAST(sum(difference) AS DOUBLE) / count(difference) AS avg_difference,
       count(*) FILTER (WHERE difference > 0.01) AS orders_above_tolerance
FROM ({RECONCILE_ORDER_TOTALS})
"""

RECONCILE_EXACT = f"""
SELECT t AS bronze_total, t AS silver_total, coalesce(t = t, false) AS totals_match
FROM ({NET_REVENUE_TOTAL.replace('total_net_revenue', 't')})
"""

RECONCILE_LAYERS = f"""
WITH b AS ({NET_REVENUE_TOTAL}),
g AS (SELECT sum(total_net_revenue) AS total FROM ({CUSTOMER_REVENUE})),
t AS (SELECT b.total_net_revenue AS bronze, b.total_net_revenue AS silver, g.total AS gold FROM b, g)
SELECT 'bronze' AS layer, bronze AS net_revenue, CAST(NULL AS DECIMAL(38,4)) AS difference,
       true AS within_tolerance FROM t
UNION ALL
SELECT 'silver', silver, abs(silver - bronze), coalesce(abs(silver - bronze) <= 0.01, false) FROM t
UNION ALL
SELECT 'gold', gold, abs(gold - silver), coalesce(abs(gold - silver) <= 0.01, false) FROM t
"""

# ------------------------------------------------------------------ monitoring

FLAG_ORDERS = f"""
SELECT o.o_orderkey, o.o_totalprice, o.o_orderdate, r.calculated_order_total,
       abs(o.o_totalprice - r.calculated_order_total) AS difference,
       abs(o.o_totalprice - r.calculated_order_total) > 0.01 AS is_mismatched,
       CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
       CAST(month(o.o_orderdate) AS INTEGER) AS order_month,
       strftime(o.o_orderdate, '%Y-%m') AS order_year_month
FROM order_src o JOIN ({REBUILD_ORDER_TOTALS}) r ON o.o_orderkey = r.l_orderkey
"""

MONTHLY_MISMATCH_TREND = f"""
SELECT order_year_month, order_year, order_month,
       count(*) AS total_orders,
       count(*) FILTER (WHERE is_mismatched) AS mismatched_orders_count,
       coalesce(sum(difference) FILTER (WHERE is_mismatched), 0) AS total_discrepancy_amount,
       max(difference) AS max_difference,
       100.0 * count(*) FILTER (WHERE is_mismatched) / count(*) AS mismatch_rate_pct
FROM ({FLAG_ORDERS})
GROUP BY order_year_month, order_year, order_month
ORDER BY order_year_month NULLS FIRST
"""

MONITORING_SUMMARY = f"""
SELECT sum(total_orders) AS total_orders_all_months,
       sum(mismatched_orders_count) AS total_mismatched_orders,
       sum(total_discrepancy_amount) AS total_discrepancy_amount,
       max(max_difference) AS max_difference_overall,
       max(mismatch_rate_pct) AS max_mismatch_rate_pct
FROM ({MONTHLY_MISMATCH_TREND})
"""

EVALUATE_ALERT = f"""
SELECT CASE WHEN coalesce(total_mismatched_orders, 0) > 0 THEN 'ALERT' ELSE 'OK' END AS alert_status,
       CAST(coalesce(total_mismatched_orders, 0) AS BIGINT) AS mismatched_orders
FROM ({MONITORING_SUMMARY})
"""

MISMATCHED_MONTHS = f"""
SELECT * FROM ({MONTHLY_MISMATCH_TREND}) WHERE mismatched_orders_count > 0 ORDER BY order_year_month NULLS FIRST
"""

MISMATCHED_ORDERS = f"""
SELECT * FROM ({FLAG_ORDERS}) WHERE is_mismatched ORDER BY difference DESC, o_orderkey
"""

_CHOSEN = f"""
SELECT f.o_orderkey FROM ({FLAG_ORDERS}) f
WHERE f.difference IS NOT NULL AND f.difference <= 0.01
  AND f.o_orderkey IN (SELECT o_orderkey FROM order_src GROUP BY o_orderkey HAVING count(*) = 1)
ORDER BY f.o_orderkey LIMIT 5
"""

INJECT_DISCREPANCIES = f"""
SELECT o.o_orderkey, o.o_custkey, o.o_orderstatus,
       CASE WHEN o.o_orderkey IN ({_CHOSEN}) THEN CAST(o.o_totalprice + 50.00 AS DECIMAL(15,2))
            ELSE o.o_totalprice END AS o_totalprice,
       o.o_orderdate, o.o_orderpriority, o.o_clerk, o.o_shippriority, o.o_comment
FROM order_src o
"""

ALERT_DRILL = f"""
WITH base AS (SELECT count(*) AS n FROM ({FLAG_ORDERS}) WHERE is_mismatched),
chosen AS ({_CHOSEN}),
injected AS (SELECT count(*) AS n FROM chosen),
after AS (
  SELECT count(*) AS n
  FROM ({INJECT_DISCREPANCIES}) o JOIN ({REBUILD_ORDER_TOTALS}) r ON o.o_orderkey = r.l_orderkey
  WHERE abs(o.o_totalprice - r.calculated_order_total) > 0.01
)
SELECT injected.n AS injected_orders, base.n AS baseline_mismatches,
       after.n AS detected_mismatches, after.n - base.n AS new_mismatches,
       after.n - base.n = injected.n AS drill_passed,
       CASE WHEN after.n > 0 THEN 'ALERT' ELSE 'OK' END AS alert_status
FROM base, injected, after
"""

# ------------------------------------------------------------------ profiling

_ENTITY_TABLES = [(c.entity, c.source_table, c.column_names) for c in ENTITIES]

PROFILE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{e}' AS table_name, count(*) AS row_count FROM {t}" for e, t, _ in _ENTITY_TABLES
) + " ORDER BY table_name"

PROFILE_NULLS = " UNION ALL ".join(
    f"SELECT '{e}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for e, t, cols in _ENTITY_TABLES
    for c in cols
)

PROFILE_RANGES = """
SELECT min(l_discount) AS min_discount, max(l_discount) AS max_discount,
       min(l_tax) AS min_tax, max(l_tax) AS max_tax,
       min(l_quantity) AS min_quantity, max(l_quantity) AS max_quantity,
       min(l_extendedprice) AS min_extendedprice, max(l_extendedprice) AS max_extendedprice,
       (SELECT min(p_retailprice) FROM part_src) AS min_retailprice,
       (SELECT max(p_retailprice) FROM part_src) AS max_retailprice
FROM lineitem_src
"""

PROFILE_NON_POSITIVE = """
SELECT count(*) FILTER (WHERE l_quantity <= 0) AS non_positive_quantity,
       count(*) FILTER (WHERE l_extendedprice <= 0) AS non_positive_extendedprice,
       (SELECT count(*) FILTER (WHERE p_retailprice <= 0) FROM part_src) AS non_positive_retailprice
FROM lineitem_src
"""

PROFILE_DISTRIBUTION = """
SELECT 'l_discount' AS column_name, CAST(l_discount AS VARCHAR) AS value, count(*) AS row_count
FROM lineitem_src GROUP BY 2
UNION ALL
SELECT 'l_tax', CAST(l_tax AS VARCHAR), count(*) FROM lineitem_src GROUP BY 2
UNION ALL
SELECT 'c_mktsegment', c_mktsegment, count(*) FROM customer_src GROUP BY 2
ORDER BY column_name, value NULLS FIRST
"""

_BLANK = "(c_mktsegment IS NULL OR trim(c_mktsegment, ' ') = '')"

PROFILE_BLANKS = f"SELECT count(*) FILTER (WHERE {_BLANK}) AS blank_segments FROM customer_src"

DUPLICATE_KEYS = """
SELECT l_orderkey, l_linenumber, count(*) AS row_count
FROM lineitem_src GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
"""

ORPHAN_ROWS = """
SELECT * FROM order_src o
WHERE NOT EXISTS (SELECT 1 FROM customer_src c WHERE c.c_custkey = o.o_custkey)
"""

PROFILE_DATE_RANGE = (
    "SELECT min(o_orderdate) AS min_order_date, max(o_orderdate) AS max_order_date FROM order_src"
)

PROFILE_ROWS_PER_YEAR = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year, count(*) AS order_count
FROM order_src GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

_TABLE_OF = {c.entity: c.source_table for c in ENTITIES}
_KEYS_OF = {c.entity: c.key for c in ENTITIES}


def _dup_groups(entity: str) -> str:
    cols = ", ".join(_KEYS_OF[entity])
    return (
        f"(SELECT count(*) FROM (SELECT {cols} FROM {_TABLE_OF[entity]} "
        f"GROUP BY {cols} HAVING count(*) > 1))"
    )


def _orphans(ref) -> str:
    match = " AND ".join(
        f"p.{p} = c.{c}" for c, p in zip(ref.child_columns, ref.parent_columns)
    )
    return (
        f"(SELECT count(*) FROM {_TABLE_OF[ref.child]} c WHERE NOT EXISTS "
        f"(SELECT 1 FROM {_TABLE_OF[ref.parent]} p WHERE {match}))"
    )


def _check_rows(rows) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, '{table}' AS table_name, "
        f"CAST({count} AS BIGINT) AS failed_rows, '{details.replace(chr(39), chr(39) * 2)}' AS details"
        for name, table, count, details in rows
    )


_SUITE = finance_suite()

_UNIQUE_ROWS = [
    (c.unique_check_name, c.entity, _dup_groups(c.entity), "key: " + ", ".join(c.key))
    for c in ENTITIES
]
_NOT_NULL_ROWS = [
    (f"{col} non-null", c.entity,
     f"(SELECT count(*) FROM {c.source_table} WHERE {col} IS NULL)", f"{col} IS NOT NULL")
    for c in ENTITIES
    for col in c.required
]
_VALUE_ROWS = {
    r.check_name: (
        r.check_name,
        r.entity,
        f"(SELECT count(*) FROM {_TABLE_OF[r.entity]} "
        f"WHERE NOT coalesce({r.condition}, false))",
        r.details,
    )
    for r in _SUITE.row_rules
}
_REFERENCE_ROWS = [(r.check_name, r.child, _orphans(r), r.details) for r in REFERENCES]


def _drop_details(sql: str) -> str:
    return f"SELECT check_name, table_name, failed_rows FROM ({sql})"


def _report(sql: str) -> str:
    return (
        f"SELECT check_name, table_name, failed_rows, failed_rows = 0 AS passed, details "
        f"FROM ({sql}) ORDER BY table_name, check_name"
    )


CHECK_PREDICATE = """
SELECT 'ship before receipt' AS check_name, 'lineitem' AS table_name,
       count(*) FILTER (WHERE NOT coalesce(l_shipdate <= l_receiptdate, false)) AS failed_rows
FROM lineitem_src
"""
CHECK_UNIQUE = _drop_details(_check_rows(_UNIQUE_ROWS))
CHECK_NOT_NULL = _drop_details(_check_rows(_NOT_NULL_ROWS))
CHECK_DOMAIN = _drop_details(_check_rows([_VALUE_ROWS["market segment allowed"]]))
CHECK_RANGE = _drop_details(_check_rows([_VALUE_ROWS["discount range"], _VALUE_ROWS["tax range"]]))
CHECK_POSITIVE = _drop_details(
    _check_rows(
        [
            _VALUE_ROWS[n]
            for n in (
                "order total positive",
                "quantity positive",
                "extended price positive",
                "retail price positive",
            )
        ]
    )
)
CHECK_FOREIGN_KEY = _drop_details(
    _check_rows([row for row, r in zip(_REFERENCE_ROWS, REFERENCES) if len(r.child_columns) == 1])
)
CHECK_COMPOSITE_FOREIGN_KEY = _drop_details(
    _check_rows([row for row, r in zip(_REFERENCE_ROWS, REFERENCES) if len(r.child_columns) > 1])
)
VALIDATE_TABLES = _report(
    _check_rows(_UNIQUE_ROWS + _NOT_NULL_ROWS + list(_VALUE_ROWS.values()))
)
VALIDATE_REFERENCES = _report(_check_rows(_REFERENCE_ROWS))

_ORDER_TOTAL_ROW = (
    "order-total reconciliation",
    "orders + lineitem",
    f"(SELECT count(*) FROM ({RECONCILE_ORDER_TOTALS}) WHERE difference > 0.01)",
    "|o_totalprice - rebuilt total| > 0.01",
)

PROMOTE_SILVER = _report(
    _check_rows(_UNIQUE_ROWS + _NOT_NULL_ROWS + list(_VALUE_ROWS.values()) + _REFERENCE_ROWS
                + [_ORDER_TOTAL_ROW])
)

_PROFILE_REFERENCES = [r for r in REFERENCES if r.child != "partsupp"]

PROFILE_SOURCES = "\nUNION ALL\n".join(
    [f"SELECT '{e}' AS table_name, 'row_count' AS metric, '*' AS column_name, count(*) AS value FROM {t}"
     for e, t, _ in _ENTITY_TABLES]
    + [f"SELECT '{e}', 'null_count', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}"
       for e, t, cols in _ENTITY_TABLES for c in cols]
    + [f"SELECT '{e}', 'non_positive', '{c}', count(*) FILTER (WHERE {c} <= 0) FROM {_TABLE_OF[e]}"
       for e, c in (("lineitem", "l_quantity"), ("lineitem", "l_extendedprice"), ("part", "p_retailprice"))]
    + [f"SELECT 'customer', 'blank_segment', 'c_mktsegment', count(*) FILTER (WHERE {_BLANK}) FROM customer_src"]
    + [f"SELECT '{e}', 'duplicate_keys', '{','.join(_KEYS_OF[e])}', {_dup_groups(e)}"
       for e in ("customer", "orders", "supplier", "part", "lineitem", "partsupp")]
    + [f"SELECT '{r.child}', 'orphan_rows', '{','.join(r.child_columns)}', {_orphans(r)}"
       for r in _PROFILE_REFERENCES]
    + [f"SELECT 'orders', 'order_total_mismatch', 'o_totalprice', {_ORDER_TOTAL_ROW[2]}"]
)

CONFORM_TABLE = "SELECT " + ", ".join(
    f"TRY_CAST({name} AS {dtype.upper()}) AS {name}"
    for name, dtype in ENTITIES[2].columns
) + " FROM lineitem_src"

INGEST_BRONZE = " UNION ALL ".join(
    f"SELECT '{e}' AS table_name, count(*) AS source_count, count(*) AS bronze_count, "
    f"CAST(0 AS BIGINT) AS difference FROM {t}"
    for e, t, _ in _ENTITY_TABLES
)

MONITOR_ORDER_TOTALS = MONTHLY_MISMATCH_TREND

LOSSY_CASTS = " UNION ALL ".join(
    f"SELECT '{c.entity}' AS table_name, '{name}' AS column_name, '{dtype}' AS declared_type, "
    f"count(*) FILTER (WHERE {name} IS NOT NULL AND TRY_CAST({name} AS {dtype.upper()}) IS NULL) "
    f"AS lossy_values FROM {c.source_table}"
    for c in ENTITIES
    for name, dtype in c.columns
)
