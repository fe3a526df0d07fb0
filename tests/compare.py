"""Comparing a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("area_years", "countries", "panel_uploads", "score_requests")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "as_tuple"):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_match(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-7):
    """Equal as multisets after rounding floats; returns (ok, first difference)."""
    a = sorted((tuple(_norm(v, 12) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, 12) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=10 ** -digits):
                    return False, (ra, rb)
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=10 ** -digits):
                    return False, (ra, rb)
            elif x != y:
                return False, (ra, rb)
    return True, None
