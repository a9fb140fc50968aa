"""Where the test tables lie, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

from finlake.finance import ENTITIES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    names = [c.source_table for c in ENTITIES]
    for name in names + [n.replace("_src", "_clean") for n in names if n.endswith("_src")]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
