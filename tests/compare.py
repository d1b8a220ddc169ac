"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["name_lines", "monitor_files", "monitor_lines", "monitor_feed",
          "lineitem", "part", "supplier", "nation", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join(_norm(x) for x in v)
    if v is None or v is pd.NaT:
        return "NULL"
    try:
        if pd.isna(v):
            return "NULL"
    except (TypeError, ValueError):
        pass
    if isinstance(v, (float, np.floating)):
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == int(v) and abs(v) < 2 ** 53:
            return str(int(v))
        return f"{v:.9g}"
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    return str(v)


def _split(row, float_cols: set[int]) -> tuple[tuple, tuple]:
    """Exact part of a row, and its finite double values (by column type)."""
    exact, floats = [], []
    for i, v in enumerate(row):
        finite = (i in float_cols and v is not None and not pd.isna(v)
                  and math.isfinite(float(v)))
        if finite:
            exact.append("~")
            floats.append(float(v))
        else:
            exact.append(_norm(v))
    return tuple(exact), tuple(floats)


def rows_of(df: pd.DataFrame, float_cols: set[int]) -> list[tuple]:
    return sorted(_split(row, float_cols) for row in df.itertuples(index=False, name=None))


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
                                    for x, y in zip(a, b))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    """Same multiset of rows; double columns compare with a relative tolerance of 1e-9."""
    float_cols = {i for i, f in enumerate(spark_df.schema.fields)
                  if f.dataType.typeName() in ("double", "float")}
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = rows_of(left, float_cols), rows_of(duck_df, float_cols)
    assert len(a) == len(b), (len(a), len(b))
    mismatched = [(x, y) for x, y in zip(a, b) if x[0] != y[0] or not _close(x[1], y[1])]
    assert not mismatched, mismatched[:5]
