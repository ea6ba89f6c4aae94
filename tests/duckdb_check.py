"""Run DuckDB SQL over the source Parquet tables and compare results with Spark output."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = ["src_txn", "feed_csv_txn", "feed_excel_txn", "src_account", "src_customer",
                 "src_branch", "src_city", "src_state"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (f"spark {len(a)} rows, sql {len(b)} rows; only spark: {sorted(sa - sb, key=repr)[:limit]}; "
            f"only sql: {sorted(sb - sa, key=repr)[:limit]}")
