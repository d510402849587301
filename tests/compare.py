"""Compare a Spark result with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from retail_ledger.schemas import TABLES


SPARK_TO_DUCKDB = {
    "bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "boolean": "BOOLEAN", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "double": "DOUBLE", "array<string>": "VARCHAR[]",
}


def _connect(root: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duckdb_types(root: str, sql: str) -> list[str]:
    return [str(t) for t in _connect(root).sql(sql).types]


def spark_types(df) -> list[str]:
    return [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString().upper()) for f in df.schema.fields]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, root: str, sql: str, limit_report: int = 5) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert spark_types(df) == duckdb_types(root, sql), (spark_types(df), duckdb_types(root, sql))
    got = multiset(df.collect())
    want = multiset(expected)
    if got != want:
        extra = list((got - want).items())[:limit_report]
        missing = list((want - got).items())[:limit_report]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
