"""Comparison of Spark results with DuckDB reference results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(folder: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for f in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if hasattr(v, "is_finite"):  # Decimal
        return str(v.normalize()) if v == v else "NaN"
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str], digits: int = 6) -> Counter:
    rel = con.sql(sql)
    picked = rel.select(*[f'"{c}"' for c in columns]) if set(columns) <= set(rel.columns) else rel
    return Counter(tuple(_norm(v, digits) for v in row) for row in picked.fetchall())


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> None:
    """Fail unless the Spark result and the DuckDB result hold the same rows (floats to ``digits`` places)."""
    got = spark_rows(df, digits)
    want = duckdb_rows(con, sql, df.columns, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"only in Spark: {extra}\nonly in reference: {missing}"
        )
