"""Shared helpers: a local session, table roots, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["metric_messages", "metric_samples", "log_entries", "log_file_lines", "pods", "span_docs",
          "zipkin_batches", "line_protocol_lines", "latency_records", "metric_documents"]


def data_root(scale: str) -> str:
    """Folder of one scale's stored tables (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(digits - 1 - mag, 0) if mag < digits else 0) if abs(v) < 1e15 else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def compare(spark_df, root: str, sql: str, digits: int = 9) -> str:
    """Empty when the Spark result and the SQL result are equal as multisets."""
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} sql {cols}"
    got = normalise(spark_df.collect(), digits)
    want = normalise(expected, digits)
    if got == want:
        return ""
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}")
