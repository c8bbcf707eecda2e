"""Compare a Spark result with the same question answered by DuckDB over the raw tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("inventory_daily", "source_feed", "stores", "products", "suppliers", "purchase_orders", "shipments",
          "rule_results_log", "run_counts_log", "shipment_updates")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(base) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(value, int):
        return float(value)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, base: str, sql: str) -> int:
    cols, expected = duck_rows(base, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, "
                             f"{sum((got - want).values())} extra\nmissing {missing}\nextra {extra}")
    return sum(want.values())
