"""Helpers to compare Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
from keywatch.sources.tables import TABLE_SCHEMAS, table_path


def normalize(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value.asDict(recursive=False).values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("set TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.sql(f"create view {name} as select * from read_parquet('{table_path(tables_dir, name)}')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    rows = [tuple(normalize(v) for v in row) for row in rel.fetchall()]
    con.close()
    return columns, rows


def multiset_diff(left: list[tuple], right: list[tuple]):
    a, b = Counter(left), Counter(right)
    return list((a - b).elements()), list((b - a).elements())
