"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["report_index", "cell_numbers", "cell_texts", "field_map"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-7, abs_tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when equal within tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    problems: list[str] = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        sa, sb = {_key(r) for r in a}, {_key(r) for r in b}
        problems += [f"only left: {r}" for r in a if _key(r) not in sb][:limit]
        problems += [f"only right: {r}" for r in b if _key(r) not in sa][:limit]
        return problems
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems


def compare_with_sql(df, base_dir: str, sql: str) -> list[str]:
    """Column names and row multisets of a Spark DataFrame against a DuckDB statement."""
    cols, expected = duckdb_rows(base_dir, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: {df.columns} vs {cols}")
    got = [tuple(r) for r in df.collect()]
    return problems + diff_rows(got, expected)
