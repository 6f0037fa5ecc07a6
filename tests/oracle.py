"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "tickets", "flights", "customers", "employees", "locations", "discounts", "routes",
    "routes_cabin_types", "planes", "cities_states", "ticket_changes", "flight_feed", "planes_maintenances",
    "flights_employees",
]


def run_duckdb(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _canon(value.item())
    if value is pd.NaT:
        return None
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_canon(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_matches_sql(spark_df, sql: str, root: str, min_rows: int = 1) -> None:
    """Assert equal column names and equal row multisets; floats compare to 6 decimals."""
    got = spark_df.toPandas()
    want = run_duckdb(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) >= min_rows, "result is empty"
    g, w = _rows(got, list(got.columns)), _rows(want, list(got.columns))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"\nspark : {a}\nduckdb: {b}"
