"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math
from collections import Counter
from decimal import Decimal

from datetime import datetime, timezone

import duckdb

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
TABLES = ["raw_kline_lines", "bronze_klines", "supplied_klines", "feed_messages", "run_requests", "fx_rates"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        delta = v - EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    """Rows of a Spark result; timestamps are read as UTC (sessions under test run in UTC)."""
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty string when equal; otherwise a short description of the difference."""
    (scols, srows), (dcols, drows) = spark_result, duck_result
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    if srows == drows:
        return ""
    only_s = list((srows - drows).items())[:limit]
    only_d = list((drows - srows).items())[:limit]
    return f"rows {sum(srows.values())} vs {sum(drows.values())}; only spark: {only_s}; only duckdb: {only_d}"
