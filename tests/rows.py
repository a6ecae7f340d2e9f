"""Row comparison helpers: multiset equality with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "access_logs", "client_logs", "airport_lines", "survey_responses", "listings", "makerspaces", "postcodes",
    "text_lines", "number_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return ("f", str(value))
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if value is None:
        return ("0",)
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", float(f"{float(value):.9g}")) if abs(value) > 2**53 else ("i", value)
    return ("s", value)


def normalize(rows) -> list:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> list:
    return normalize(tuple(r) for r in df.collect())


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> list:
    return normalize(con.execute(sql).fetchall())


def same_multiset(a: list, b: list) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)


def diff(a: list, b: list, limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"
