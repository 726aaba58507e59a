"""Run reference SQL in DuckDB over the same Parquet inputs and compare with Spark results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = [
    "painter_rows", "gallery_paintings", "archive_paintings", "style_origins",
    "movement_origins", "institution_origins", "arrivals", "landing_lines",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(sdf, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or sdf.columns
    return [tuple(_norm(v) for v in r) for r in sdf.select(*cols).collect()]


def assert_same(spark_df, sql: str, con, ordered: bool = False, ignore: tuple[str, ...] = ()) -> None:
    expected = con.execute(sql).df()
    cols = [c for c in spark_df.columns if c not in ignore]
    assert list(expected.columns) == list(spark_df.columns), (list(expected.columns), spark_df.columns)
    got = spark_rows(spark_df, cols)
    want = rows_of(expected, cols)
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != sql {w}"
