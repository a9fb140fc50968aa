"""The wholesale finance preset: eight entities, their rules and relations.

Column lists follow the source feeds; money is declared ``decimal(18,2)``
and rates ``decimal(4,2)`` in silver so that rate arithmetic stays well
inside Spark's 38-digit decimal limit.
"""

from __future__ import annotations

from decimal import Decimal

from finlake.model import EntityContract, Reference, RowRule, Suite

# Allowed customer market segments, compared exactly (case and spaces matter).
MARKET_SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")

# Inclusive bounds of line discount and tax rates.
DISCOUNT_BOUNDS = (Decimal("0.00"), Decimal("0.10"))
TAX_BOUNDS = (Decimal("0.00"), Decimal("0.08"))

# An order total may differ from its rebuilt total by at most this amount.
ORDER_TOTAL_TOLERANCE = Decimal("0.01")

MONEY = "decimal(18,2)"
RATE = "decimal(4,2)"

CUSTOMER = EntityContract(
    entity="customer",
    source_table="customer_src",
    columns=(
        ("c_custkey", "bigint"),
        ("c_name", "string"),
        ("c_address", "string"),
        ("c_nationkey", "bigint"),
        ("c_phone", "string"),
        ("c_acctbal", MONEY),
        ("c_mktsegment", "string"),
        ("c_comment", "string"),
    ),
    key=("c_custkey",),
    required=("c_custkey", "c_nationkey", "c_mktsegment"),
)

ORDERS = EntityContract(
    entity="orders",
    source_table="order_src",
    columns=(
        ("o_orderkey", "bigint"),
        ("o_custkey", "bigint"),
        ("o_orderstatus", "string"),
        ("o_totalprice", MONEY),
        ("o_orderdate", "date"),
        ("o_orderpriority", "string"),
        ("o_clerk", "string"),
        ("o_shippriority", "int"),
        ("o_comment", "string"),
    ),
    key=("o_orderkey",),
    required=("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"),
)

LINEITEM = EntityContract(
    entity="lineitem",
    source_table="lineitem_src",
    columns=(
        ("l_orderkey", "bigint"),
        ("l_partkey", "bigint"),
        ("l_suppkey", "bigint"),
        ("l_linenumber", "int"),
        ("l_quantity", MONEY),
        ("l_extendedprice", MONEY),
        ("l_discount", RATE),
        ("l_tax", RATE),
        ("l_returnflag", "string"),
        ("l_linestatus", "string"),
        ("l_shipdate", "date"),
        ("l_commitdate", "date"),
        ("l_receiptdate", "date"),
        ("l_shipinstruct", "string"),
        ("l_shipmode", "string"),
        ("l_comment", "string"),
    ),
    key=("l_orderkey", "l_linenumber"),
    required=(
        "l_orderkey",
        "l_partkey",
        "l_suppkey",
        "l_linenumber",
        "l_quantity",
        "l_extendedprice",
        "l_discount",
        "l_tax",
    ),
)

SUPPLIER = EntityContract(
    entity="supplier",
    source_table="supplier_src",
    columns=(
        ("s_suppkey", "bigint"),
        ("s_name", "string"),
        ("s_address", "string"),
        ("s_nationkey", "bigint"),
        ("s_phone", "string"),
        ("s_acctbal", MONEY),
        ("s_comment", "string"),
    ),
    key=("s_suppkey",),
    required=("s_suppkey", "s_nationkey"),
)

PART = EntityContract(
    entity="part",
    source_table="part_src",
    columns=(
        ("p_partkey", "bigint"),
        ("p_name", "string"),
        ("p_mfgr", "string"),
        ("p_brand", "string"),
        ("p_type", "string"),
        ("p_size", "int"),
        ("p_container", "string"),
        ("p_retailprice", MONEY),
        ("p_comment", "string"),
    ),
    key=("p_partkey",),
    required=("p_partkey", "p_retailprice"),
)

PARTSUPP = EntityContract(
    entity="partsupp",
    source_table="partsupp_src",
    columns=(
        ("ps_partkey", "bigint"),
        ("ps_suppkey", "bigint"),
        ("ps_availqty", "int"),
        ("ps_supplycost", MONEY),
        ("ps_comment", "string"),
    ),
    key=("ps_partkey", "ps_suppkey"),
    required=("ps_partkey", "ps_suppkey"),
)

NATION = EntityContract(
    entity="nation",
    source_table="nation_ref",
    columns=(
        ("n_nationkey", "bigint"),
        ("n_name", "string"),
        ("n_regionkey", "bigint"),
        ("n_comment", "string"),
    ),
    key=("n_nationkey",),
    required=("n_nationkey", "n_regionkey"),
)

REGION = EntityContract(
    entity="region",
    source_table="region_ref",
    columns=(
        ("r_regionkey", "bigint"),
        ("r_name", "string"),
        ("r_comment", "string"),
    ),
    key=("r_regionkey",),
    required=("r_regionkey",),
)

ENTITIES = (CUSTOMER, ORDERS, LINEITEM, SUPPLIER, PART, PARTSUPP, NATION, REGION)


def value_rules(
    market_segments=MARKET_SEGMENTS,
    discount_bounds=DISCOUNT_BOUNDS,
    tax_bounds=TAX_BOUNDS,
) -> tuple[RowRule, ...]:
    """Domain, range and positivity rules of the finance tables, as SQL conditions."""
    segments = ", ".join(f"'{s}'" for s in market_segments)
    discount = f"l_discount BETWEEN {discount_bounds[0]} AND {discount_bounds[1]}"
    tax = f"l_tax BETWEEN {tax_bounds[0]} AND {tax_bounds[1]}"
    return (
        RowRule("market segment allowed", "customer", f"c_mktsegment IN ({segments})",
                "c_mktsegment in " + ", ".join(market_segments)),
        RowRule("order total positive", "orders", "o_totalprice > 0", "o_totalprice > 0"),
        RowRule("discount range", "lineitem", discount, discount),
        RowRule("tax range", "lineitem", tax, tax),
        RowRule("quantity positive", "lineitem", "l_quantity > 0", "l_quantity > 0"),
        RowRule("extended price positive", "lineitem", "l_extendedprice > 0",
                "l_extendedprice > 0"),
        RowRule("retail price positive", "part", "p_retailprice > 0", "p_retailprice > 0"),
    )


REFERENCES = (
    Reference("orders -> customer", "orders", ("o_custkey",), "customer", ("c_custkey",)),
    Reference("lineitem -> orders", "lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
    Reference("lineitem -> part", "lineitem", ("l_partkey",), "part", ("p_partkey",)),
    Reference("lineitem -> supplier", "lineitem", ("l_suppkey",), "supplier", ("s_suppkey",)),
    Reference("customer -> nation", "customer", ("c_nationkey",), "nation", ("n_nationkey",)),
    Reference("supplier -> nation", "supplier", ("s_nationkey",), "nation", ("n_nationkey",)),
    Reference("nation -> region", "nation", ("n_regionkey",), "region", ("r_regionkey",)),
    Reference("partsupp -> part", "partsupp", ("ps_partkey",), "part", ("p_partkey",)),
    Reference("partsupp -> supplier", "partsupp", ("ps_suppkey",), "supplier", ("s_suppkey",)),
    Reference(
        "lineitem(part, supplier) -> partsupp",
        "lineitem",
        ("l_partkey", "l_suppkey"),
        "partsupp",
        ("ps_partkey", "ps_suppkey"),
    ),
)

# The reconciliation check that joins the two largest tables.
ORDER_TOTAL_CHECK = "order-total reconciliation"
ORDER_TOTAL_TABLE = "orders + lineitem"


def finance_suite(**rule_parameters) -> Suite:
    return Suite(
        entities=ENTITIES,
        row_rules=value_rules(**rule_parameters),
        references=REFERENCES,
    )


def source_tables() -> dict[str, str]:
    """Entity name -> source table name."""
    return {c.entity: c.source_table for c in ENTITIES}
