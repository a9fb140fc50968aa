"""A hand-checked micro data set of the eight tables, built in memory.

Orders 10 and 12 reconcile (10 only to within exactly one cent), order 11
has no lines, order 13 is off by two cents. Customer 3 and supplier 3 are
idle. The names and comments are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "region": "r_regionkey bigint, r_name string, r_comment string",
    "nation": "n_nationkey bigint, n_name string, n_regionkey bigint, n_comment string",
    "supplier": (
        "s_suppkey bigint, s_name string, s_address string, s_nationkey bigint, "
        "s_phone string, s_acctbal decimal(15,2), s_comment string"
    ),
    "part": (
        "p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, "
        "p_size int, p_container string, p_retailprice decimal(15,2), p_comment string"
    ),
    "partsupp": (
        "ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost decimal(15,2), "
        "ps_comment string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string, "
        "c_acctbal decimal(15,2), c_mktsegment string, c_comment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(15,2), "
        "o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, "
        "o_comment string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity decimal(15,2), l_extendedprice decimal(15,2), l_discount decimal(15,2), "
        "l_tax decimal(15,2), l_returnflag string, l_linestatus string, l_shipdate date, "
        "l_commitdate date, l_receiptdate date, l_shipinstruct string, l_shipmode string, "
        "l_comment string"
    ),
}


def _customer(key, segment):
    return (key, f"Customer {key}", "addr", 1, "phone", D("10.00"), segment, "c")


def _supplier(key):
    return (key, f"Supplier {key}", "addr", 1, "phone", D("5.00"), "s")


def _order(key, cust, date, total):
    return (key, cust, "O", D(total), date, "1-URGENT", "clerk", 0, "o")


def _line(order, number, part, supp, price, discount, tax):
    day = dt.date(1998, 2, 1)
    return (order, part, supp, number, D("1.00"), D(price), D(discount), D(tax), "N", "O",
            day, day, day, "NONE", "AIR", "l")


def rows() -> dict[str, list[tuple]]:
    return {
        "region": [(1, "Region", "r")],
        "nation": [(1, "Nation", 1, "n")],
        "supplier": [_supplier(1), _supplier(2), _supplier(3)],
        "part": [
            (p, f"Part {p}", "m", "b", "t", 1, "box", D("100.00"), "p") for p in (1, 2, 3)
        ],
        "partsupp": [(1, 1, 5, D("1.00"), "ps"), (2, 2, 5, D("1.00"), "ps"),
                     (3, 1, 5, D("1.00"), "ps"), (3, 2, 5, D("1.00"), "ps")],
        "customer": [_customer(1, "BUILDING"), _customer(2, "MACHINERY"),
                     _customer(3, "BUILDING")],
        "orders": [
            _order(10, 1, dt.date(1997, 1, 15), "117.52"),
            _order(11, 1, dt.date(1997, 2, 1), "50.00"),
            _order(12, 2, dt.date(1997, 12, 31), "1.15"),
            _order(13, 2, dt.date(1998, 1, 1), "210.02"),
        ],
        "lineitem": [
            _line(10, 1, 1, 1, "100.00", "0.10", "0.08"),
            _line(10, 2, 2, 2, "19.99", "0.05", "0.07"),
            _line(12, 1, 3, 1, "1.15", "0.00", "0.00"),
            _line(13, 1, 3, 2, "200.00", "0.00", "0.05"),
        ],
    }


def layer(spark: SparkSession, overrides: dict[str, list[tuple]] | None = None) -> dict[str, DataFrame]:
    data = rows()
    data.update(overrides or {})
    return {name: spark.createDataFrame(data[name], SCHEMAS[name]) for name in SCHEMAS}


def write_folder(spark: SparkSession, folder: str, overrides=None) -> None:
    """Writes the tables as <folder>/<source table>.parquet, like a source feed."""
    from finlake.finance import ENTITIES

    tables = layer(spark, overrides)
    for contract in ENTITIES:
        tables[contract.entity].coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{contract.source_table}.parquet"
        )
