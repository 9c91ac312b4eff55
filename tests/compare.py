"""Multiset comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLE_NAMES = ["stores", "alias_info", "product_details", "stock_warehouse", "app_products", "app_variants",
               "erp_items", "item_prices", "billing_docs", "billing_lines", "bins", "picks",
               "office_docs", "variant_file", "posting_receipts", "app_inventory"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, tol_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, tol_digits)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, tol_digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, tol_digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, tol_digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def diff_rows(left: list[tuple], right: list[tuple], tol_digits: int = 6, limit: int = 5) -> list[str]:
    """Describe the differences between two multisets of rows (empty when equal)."""
    a = sorted((tuple(_norm(x, tol_digits) for x in r) for r in left), key=_key)
    b = sorted((tuple(_norm(x, tol_digits) for x in r) for r in right), key=_key)
    if a == b:
        return []
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"rows {len(a)} vs {len(b)}", f"only spark: {only_a}", f"only sql: {only_b}"]


def assert_same(df, con, sql: str, tol_digits: int = 6):
    cols, left = rows_of_spark(df)
    dcols, right = rows_of_duck(con, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    problems = diff_rows(left, right, tol_digits)
    assert not problems, "\n".join(problems)
