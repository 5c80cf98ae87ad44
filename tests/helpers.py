"""Shared helpers for comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
from pathlib import Path

import duckdb

LIBRARY = Path(__file__).resolve().parents[1] / "claimscope"


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def duckdb_rows(store: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in ("claims", "providers", "drg_catalog"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{store}/{table}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(normalise(v) for v in r) for r in rel.fetchall()]


def duckdb_frames(frames: dict, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over pandas frames registered under their names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(normalise(v) for v in r) for r in rel.fetchall()]


def oracle(relative: str) -> str:
    return (LIBRARY / relative).read_text()
