"""Compare a KPI DataFrame with reference SQL run by DuckDB over the same tables.

Used by the test-suite: every KPI that SQL can state is checked against an
independent formulation in SQL over the raw parquet tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from hearth.sources.schemas import SCHEMAS


def duckdb_frame(sql: str, root: str, tables: Iterable[str] = tuple(SCHEMAS)):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    import datetime as dt

    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (list, tuple)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, dt.datetime):
        naive = value.replace(tzinfo=None)
        if naive.time() == dt.time(0):
            return naive.date().isoformat()
        return naive.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist")):
        return tuple(_norm(v) for v in (value.tolist() if hasattr(value, "tolist") else value))
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def rows_of_pandas(pdf, columns):
    import pandas as pd

    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v))
                         else _norm(v) for v in rec))
    return out


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= tol + 1e-9 * abs(float(a))
    return a == b


def diff(spark_rows, sql_rows, tol=1e-6, limit=10):
    """Multiset difference with float tolerance; returns a list of messages."""
    def key(r):
        return tuple((v is None, str(type(v)) if not isinstance(v, (int, float)) else "n", v if v is not None else 0)
                     for v in r)

    left, right = sorted(spark_rows, key=key), sorted(sql_rows, key=key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    unmatched = list(right)
    for row in left:
        for i, cand in enumerate(unmatched):
            if len(cand) == len(row) and all(_close(a, b, tol) for a, b in zip(row, cand)):
                unmatched.pop(i)
                break
        else:
            problems.append(f"only in spark: {row}")
            if len(problems) > limit:
                break
    for cand in unmatched[:limit]:
        problems.append(f"only in sql: {cand}")
    return problems
