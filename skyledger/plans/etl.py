"""ETL loads: extract a source, apply one transform, append to a table.

An ETL run is one lazy plan executed by its write: a reader (CSV, JSON, Parquet, a catalog table or
JSON endpoints), a transform from DataFrame to DataFrame, and an append. The transforms of the
airline loads:

* :func:`clean_flights` parses ``date`` leniently and keeps flights dated 2016-2019; bad and
  missing dates drop silently;
* :func:`clean_planes` and :func:`clean_tickets` parse their dates strictly: one value that does not
  parse fails the load (Spark's ANSI mode), NULL passes;
* :func:`clean_customers` cuts first and last names to 50 characters.

A caller's own transform plugs in the same way: a DataFrame function runs through ``df.transform``;
a pandas function that treats rows independently runs per Arrow batch through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import in_years
from skyledger.schema import CUSTOMERS
from skyledger.session import work_path
from skyledger.sources.feed import parse_date
from skyledger.sources.files import append_table, read_csv, read_table
from skyledger.sources.json_api import read_json_api
from skyledger.tables import Tables, airline_job

Transform = Callable[[DataFrame], DataFrame]


def clean_flights(df: DataFrame, years: tuple[int, int] = (2016, 2019)) -> DataFrame:
    """Parse ``date`` leniently (ISO, then month/day/year) and keep flights dated in ``years``."""
    dated = df.withColumn("date", parse_date(F.col("date").cast("string")))
    return dated.where(in_years("date", *years))


def _strict_date(col: str):
    """Text to date; a value that does not parse raises (ANSI ``to_date``); NULL passes."""
    return F.to_date(F.col(col).cast("string"), "yyyy-MM-dd")


def clean_planes(df: DataFrame) -> DataFrame:
    """Parse fabrication and first-use dates strictly."""
    return df.withColumns({c: _strict_date(c) for c in ("fabrication_date", "first_use_date")})


def clean_tickets(df: DataFrame) -> DataFrame:
    """Parse purchase dates strictly."""
    return df.withColumn("purchase_date", _strict_date("purchase_date"))


def clean_customers(df: DataFrame, width: int = 50) -> DataFrame:
    """Cut first and last names to ``width`` characters (code points; trailing spaces count)."""
    return df.withColumns({c: F.substring(c, 1, width) for c in ("first_name", "last_name")})


def pandas_transform(fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str | None = None) -> Transform:
    """Wrap a pandas function that treats rows independently as a DataFrame transform run on
    every Arrow batch of every partition (``mapInPandas``). ``schema`` is the output schema; by
    default the input's."""

    def apply(df: DataFrame) -> DataFrame:
        def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in it:
                yield fn(pdf)

        return df.mapInPandas(batches, schema or df.schema)

    return apply


@dataclass
class Source:
    """Where an ETL run extracts from: ``kind`` is csv, json, parquet, table or json_api."""

    kind: str
    location: str | DataFrame
    schema: T.StructType | None = None

    def extract(self, spark: SparkSession) -> DataFrame:
        if self.kind == "csv":
            return read_csv(spark, self.location, self.schema)
        if self.kind == "json":
            reader = spark.read.schema(self.schema) if self.schema else spark.read
            return reader.json(self.location)
        if self.kind == "parquet":
            return spark.read.parquet(self.location)
        if self.kind == "table":
            return read_table(spark, self.location)
        if self.kind == "json_api":
            return read_json_api(self.location, self.schema)
        raise ValueError(f"unknown source type {self.kind!r}")


def run_etl(spark: SparkSession, source: Source, target: str, transform: Transform | None = None) -> DataFrame:
    """Extract, transform and append to the table at ``target``; returns the appended rows. Like
    any append, running it twice appends twice."""
    rows = source.extract(spark)
    if transform is not None:
        rows = rows.transform(transform)
    return append_table(rows, target)


@airline_job
def customer_name_truncate(t: Tables, target: str | None = None, width: int = 50) -> DataFrame:
    """The customer load step: names cut to ``width`` characters, appended to the customers table
    at ``target``; returns the ids and cleaned names."""
    loaded = run_etl(
        t.spark, Source("table" if t.root is None else "parquet", "customers" if t.root is None else t.path("customers")),
        target or work_path(t.spark, "customers"), lambda df: clean_customers(df, width),
    )
    return loaded.select("customer_id", "first_name", "last_name")


CUSTOMER_NAME_TRUNCATE_SQL = """
SELECT customer_id, substring(first_name, 1, 50) AS first_name, substring(last_name, 1, 50) AS last_name
FROM customers
"""


def load_customer_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load customer CSV files, whose quoted addresses may run over several lines, with names cut to 50
    characters; returns the rows appended to the customers table at ``target``."""
    return run_etl(spark, Source("csv", path, CUSTOMERS), target, clean_customers)


def tidy_customer_names(pdf: pd.DataFrame) -> pd.DataFrame:
    """A pandas cleaning step for customer loads: trailing spaces removed and names typed in all
    upper or all lower case put in title case; names in mixed case are kept as typed."""
    out = pdf.copy()
    for col in ("first_name", "last_name"):
        names = out[col].astype("string").str.rstrip()
        flat = names.str.isupper() | names.str.islower()
        out[col] = names.where(~flat.fillna(False), names.str.title()).astype(object)
        out[col] = out[col].where(out[col].notna(), None)
    return out


@airline_job
def custom_transform_step(
    t: Tables, transform: Transform | None = None, target: str | None = None
) -> DataFrame:
    """An ETL load of the customers table with a caller-supplied transform between extract and
    append; by default the pandas name-tidying step, run per Arrow batch."""
    step = transform or pandas_transform(tidy_customer_names)
    source = Source("table", "customers") if t.root is None else Source("parquet", t.path("customers"))
    return run_etl(t.spark, source, target or work_path(t.spark, "customers_tidy"), step)


def _table_source(t: Tables, name: str) -> Source:
    return Source("table", name) if t.root is None else Source("parquet", t.path(name))


@airline_job
def load_flights(t: Tables, target: str | None = None) -> DataFrame:
    """The flights load: lenient date parse, flights dated 2016-2019 appended to ``target``."""
    return run_etl(t.spark, _table_source(t, "flights"), target or work_path(t.spark, "flights_etl"), clean_flights)


@airline_job
def load_planes(t: Tables, target: str | None = None) -> DataFrame:
    """The planes load: strict date parse (one bad date fails the load), appended to ``target``."""
    return run_etl(t.spark, _table_source(t, "planes"), target or work_path(t.spark, "planes_etl"), clean_planes)


@airline_job
def load_tickets(t: Tables, target: str | None = None) -> DataFrame:
    """The tickets load: strict purchase-date parse, appended to ``target``."""
    return run_etl(t.spark, _table_source(t, "tickets"), target or work_path(t.spark, "tickets_etl"), clean_tickets)


LOAD_FLIGHTS_SQL = """
SELECT * FROM flights WHERE date >= DATE '2016-01-01' AND date < DATE '2020-01-01'
"""
LOAD_PLANES_SQL = "SELECT * FROM planes"
LOAD_TICKETS_SQL = "SELECT * FROM tickets"


def _ship_by_value() -> None:
    """Functions of this module run on executors; pickle them by value so executors need not have
    the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
