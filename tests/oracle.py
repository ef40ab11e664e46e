"""Comparing a DataFrame with a reference query run by DuckDB on the same Parquet files."""

from __future__ import annotations

import datetime
import decimal
import importlib
import math
import pkgutil
from pathlib import Path

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v
    return v


def rows(values) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())


def sql_rows(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        return rows(con.sql(sql).fetchall())
    finally:
        con.close()


def reference_pairs():
    """(name, function, sql) for every analysis with a reference query beside it."""
    import reelframe.plans as plans

    pairs = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"reelframe.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    pairs.append((name, fn, getattr(module, attr)))
    return sorted(pairs, key=lambda p: p[0])
