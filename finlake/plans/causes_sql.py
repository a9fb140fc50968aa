"""What the queries on gaps, faulty deliveries and the income statement return, in DuckDB's SQL.

As in :mod:`finlake.plans.queries_sql`, over views named after the source
tables; rows are joined one by one, and rows are told apart by their rowid.
"""

from __future__ import annotations

from finlake.finance import ENTITIES, finance_suite
from finlake.plans.queries_sql import CUSTOMER_REVENUE, FLAG_ORDERS, LINE_TOTAL, NET

_REVENUE = f"(SELECT l_orderkey, coalesce(sum({NET}), 0) AS r FROM lineitem_src l GROUP BY l_orderkey)"

EXPLAIN_LAYER_GAP = f"""
WITH r AS {_REVENUE},
placed AS (SELECT o_custkey, r, row_number() OVER (PARTITION BY o_orderkey) AS nth FROM order_src JOIN r ON o_orderkey = l_orderkey),
known AS (SELECT r, (SELECT count(*) FROM customer_src WHERE c_custkey = o_custkey) AS customers FROM placed)
SELECT 'silver total' AS step, coalesce(sum(r), 0) AS amount FROM r
UNION ALL SELECT 'lines without an order', coalesce(-sum(r), 0) FROM r WHERE NOT EXISTS (SELECT 1 FROM order_src WHERE o_orderkey = l_orderkey)
UNION ALL SELECT 'repeated orders', coalesce(sum(r), 0) FROM placed WHERE nth > 1
UNION ALL SELECT 'orders without a customer', coalesce(-sum(r), 0) FROM known WHERE customers = 0
UNION ALL SELECT 'repeated customers', coalesce(sum(r * (customers - 1)), 0) FROM known WHERE customers > 0
UNION ALL SELECT 'gold total', coalesce(sum(total_net_revenue), 0) FROM ({CUSTOMER_REVENUE})
"""

MISMATCH_CAUSES = f"""
WITH flags AS ({FLAG_ORDERS}), once AS (SELECT DISTINCT * FROM lineitem_src)
SELECT o_orderkey, o_totalprice, calculated_order_total, difference, CASE
    WHEN EXISTS (SELECT 1 FROM flags g WHERE g.o_orderkey = f.o_orderkey AND g.difference <= 0.01) THEN 'resent order'
    WHEN abs(o_totalprice - (SELECT sum({LINE_TOTAL}) FROM once l WHERE l.l_orderkey = f.o_orderkey)) <= 0.01 THEN 'repeated lines'
    WHEN (SELECT count(*) > count(DISTINCT l_linenumber) FROM once l WHERE l.l_orderkey = f.o_orderkey) THEN 'reused line number'
    WHEN EXISTS (SELECT 1 FROM once l WHERE l.l_orderkey = f.o_orderkey
                 AND (l_extendedprice IS NULL OR l_discount IS NULL OR l_tax IS NULL)) THEN 'incomplete line'
    WHEN abs(-o_totalprice - calculated_order_total) <= 0.01 THEN 'wrong sign'
    ELSE 'unexplained' END AS cause
FROM flags f WHERE is_mismatched
"""


def _valid_rows() -> str:
    """Tables `<entity>_ok`: the rows that pass, judged after the tables they refer to."""
    suite, steps = finance_suite(), []
    for entity in ("region", "nation", "customer", "supplier", "part", "partsupp", "orders", "lineitem"):
        contract = suite.entity(entity)
        rules = [f"coalesce({r.condition}, false)" for r in [*suite.not_null_rules(), *suite.row_rules] if r.entity == entity]
        rules.append(f"count(*) OVER (PARTITION BY {', '.join(contract.key)}) = 1")
        for r in suite.references:
            if r.child == entity and r.parent != "orders":
                match = " AND ".join(f"p.{b} = s.{a}" for a, b in zip(r.child_columns, r.parent_columns, strict=True))
                rules.append(f"EXISTS (SELECT 1 FROM {r.parent}_ok p WHERE {match})")
        steps.append(f"{entity}_judged AS (SELECT *, {' AND '.join(rules)} AS ok FROM (SELECT DISTINCT * FROM {contract.source_table}) s)")
        if entity not in ("orders", "lineitem"):
            steps.append(f"{entity}_ok AS (SELECT * FROM {entity}_judged WHERE ok)")
    steps.append(f"""good AS (
        SELECT o_orderkey AS k FROM orders_judged o GROUP BY o_orderkey HAVING bool_and(ok)
          AND NOT EXISTS (SELECT 1 FROM lineitem_judged l WHERE l.l_orderkey = o.o_orderkey AND NOT ok)
          AND coalesce(abs(max(o_totalprice) - (SELECT sum({LINE_TOTAL}) FROM lineitem_judged l WHERE l.l_orderkey = o.o_orderkey)) <= 0.01, true))""")
    steps.append("orders_ok AS (SELECT * FROM orders_judged JOIN good ON k = o_orderkey)")
    steps.append("lineitem_ok AS (SELECT * FROM lineitem_judged JOIN good ON k = l_orderkey)")
    return "WITH " + ",\n".join(steps)


PROMOTE_VALID_ROWS = _valid_rows() + "\n" + " UNION ALL ".join(
    f"SELECT '{c.entity}' AS table_name, s AS source_count, p AS promoted_count, s - p AS rejected_count "
    f"FROM (SELECT (SELECT count(*) FROM {c.source_table}) AS s, (SELECT count(*) FROM {c.entity}_ok) AS p)"
    for c in ENTITIES
)

INCOME_STATEMENT = """
WITH lines AS (
    SELECT year(o_orderdate) AS year, coalesce(r_name, 'UNKNOWN') AS region, coalesce(n_name, 'UNKNOWN') AS nation,
           l_extendedprice AS gross, l_extendedprice * l_discount AS off, l_returnflag = 'R' AS returned,
           coalesce(l_quantity * ps_supplycost, 0) AS cost
    FROM lineitem_clean
    LEFT JOIN order_clean ON l_orderkey = o_orderkey
    LEFT JOIN customer_clean ON o_custkey = c_custkey
    LEFT JOIN nation_ref ON c_nationkey = n_nationkey
    LEFT JOIN region_ref ON n_regionkey = r_regionkey
    LEFT JOIN partsupp_clean ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
), levels AS (
    SELECT 'nation' AS level, * FROM lines
    UNION ALL SELECT 'region', * REPLACE (NULL AS nation) FROM lines
    UNION ALL SELECT 'year', * REPLACE (NULL AS nation, NULL AS region) FROM lines
)
SELECT level, CAST(year AS INTEGER) AS year, region, nation, sum(gross) AS gross_revenue, sum(off) AS discounts, sum(gross - off) AS net_revenue,
       coalesce(sum(gross - off) FILTER (WHERE returned), 0) AS returned_revenue, sum(cost) AS supply_cost, sum(gross - off - cost) AS gross_margin
FROM levels GROUP BY ALL
"""
