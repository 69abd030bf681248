"""Helpers of the table tests: compare a result with SQL, and store small tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

from eventide.sources.tables import SCHEMAS, table_path


def norm(v):
    """A comparable form of one value: floats rounded, times as UTC text, structs as sorted pairs."""
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_over(tables_dir: str):
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(df, sql: str, con) -> None:
    """The Spark result and the SQL result hold the same rows, as multisets, on the Spark columns."""
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    rel = con.sql(sql)
    missing = [c for c in cols if c not in rel.columns]
    assert not missing, f"columns {missing} not in SQL result {rel.columns}"
    want = Counter(tuple(norm(v) for v in row) for row in rel.select(*[f'"{c}"' for c in cols]).fetchall())
    extra, lost = got - want, want - got
    assert not extra and not lost, (f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}; "
                                    f"{sum(lost.values())} only in SQL, e.g. {list(lost)[:3]}")


def write_table(spark, folder: str, name: str, rows: list[tuple]) -> None:
    """Store ``rows`` as table ``name`` under ``folder`` with the library's schema for it."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
