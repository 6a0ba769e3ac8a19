"""Compare a query's DataFrame with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "supplylens" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = Path(path).stem
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df, tables_dir: str, sql: str) -> tuple[list, list, list[str]]:
    """Return (only in Spark, only in DuckDB, column mismatch message)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
    got = normalized([tuple(r) for r in df.collect()])
    want = normalized(expected)
    from collections import Counter
    g, w = Counter(got), Counter(want)
    return list((g - w).elements()), list((w - g).elements()), problems
