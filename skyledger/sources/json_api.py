"""JSON endpoints as a table source.

A table of URLs is fetched on the executors: each task fetches its share of URLs (``mapInPandas``),
so the driver never holds a body. Bodies are parsed by Spark's JSON reader functions in the JVM, in
either of the two shapes endpoints return:

* records: ``[{"col": v, ...}, ...]``;
* column arrays: ``{"col": [v, ...], ...}``, zipped back into rows.

``fetch`` maps a URL to the body bytes; the default uses ``urllib`` (http, https and file URLs).
Endpoints are read once, without paging or authentication.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Fetch = Callable[[str], bytes]


def urllib_fetch(url: str, timeout: float = 60.0) -> bytes:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read()


def fetch_bodies(urls: DataFrame, fetch: Fetch | None = None, url_col: str = "url") -> DataFrame:
    """(url, body) for every URL, fetched by the executors."""
    get = fetch or urllib_fetch

    def fetch_batch(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            bodies = [get(u).decode("utf-8") for u in pdf[url_col]]
            yield pd.DataFrame({"url": pdf[url_col].astype(str), "body": bodies})

    return urls.select(F.col(url_col)).mapInPandas(fetch_batch, "url string, body string")


def parse_bodies(bodies: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of JSON bodies in records or column-array shape, typed by ``schema``. A body that is cut off
    or otherwise broken fails the job instead of losing its rows."""
    strict = {"mode": "FAILFAST"}
    as_records = F.from_json("body", T.ArrayType(schema), strict)
    columns = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in schema.fields])
    as_columns = F.from_json("body", columns, strict)
    zipped = F.arrays_zip(*[as_columns[f.name].alias(f.name) for f in schema.fields])
    is_records = F.ltrim("body").startswith("[")
    rows = bodies.select(F.when(is_records, as_records).otherwise(zipped.cast(T.ArrayType(schema))).alias("_rows"))
    return rows.select(F.inline("_rows")).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_json_api(urls: DataFrame, schema: T.StructType, fetch: Fetch | None = None, url_col: str = "url") -> DataFrame:
    """A typed table from the JSON bodies of ``urls``."""
    return parse_bodies(fetch_bodies(urls, fetch, url_col), schema)


def _ship_by_value() -> None:
    """Functions of this module run on executors; pickle them by value so executors need not have
    the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
