"""A lazy handle on the airline tables.

``Tables(spark, root)`` reads ``<root>/<name>.parquet``; ``Tables(spark)`` without a root reads
catalog tables of the same names. Tables are opened on first use and cached on the handle, so a job
that touches four tables scans four, and Catalyst prunes their columns and pushes filters into the
Parquet scans.

Jobs are written as ``fn(t: Tables, **params)`` and decorated with :func:`airline_job`, which also
lets them be called as ``fn(spark, root, **params)``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Named airline tables of one folder or catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("catalog-backed Tables have no paths")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                self._frames[name] = self.spark.table(name)
            else:
                self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> Tables:
        """A copy of this handle where some tables are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def airline_job(fn: Callable[..., Any]) -> Callable[..., Any]:
    """Let ``fn(t: Tables, **kw)`` also be called as ``fn(spark, root, **kw)``."""

    @functools.wraps(fn)
    def wrapper(first: Any, root: str | None = None, /, **kw: Any) -> Any:
        if isinstance(first, Tables):
            if root is not None:
                raise TypeError("pass either a Tables handle or (spark, root)")
            return fn(first, **kw)
        return fn(Tables(first, root), **kw)

    return wrapper
