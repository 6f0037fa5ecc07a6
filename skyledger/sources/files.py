"""File and catalog sources and sinks.

* :func:`read_csv` reads CSV files with a header and applies a schema **by column name**. Spark's
  CSV reader applies one column order to all files, so records are matched to the header of their own
  file here; columns the schema does not name are dropped, and declared columns
  missing from a file are NULL.
* :func:`read_table` reads a catalog table, a Parquet folder or a JDBC table.
* :func:`append_table` appends by column name, creating the table when it does not exist.
* :func:`recreate_table` replaces a table with rows cast to a declared schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.session import work_path
from skyledger.sources.csv_records import read_records


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_values: tuple[str, ...] = ("",),
    date_formats: tuple[str, ...] = ("yyyy-MM-dd",),
) -> DataFrame:
    """CSV files with a header line; with ``schema``, columns are matched by each file's own header and cast
    (dates in the first matching format of ``date_formats``; values that do not convert become
    NULL, texts stay as they are). Quoted fields may hold line breaks. Without a schema, types are inferred."""
    if schema is None:
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        return reader.option("inferSchema", True).csv(path)
    fields = read_records(spark, path, schema.names)
    out = []
    for field in schema.fields:
        text = F.when(~F.col(f"`{field.name}`").isin(*null_values), F.col(f"`{field.name}`"))
        if isinstance(field.dataType, T.DateType):
            value = F.coalesce(*[F.try_to_date(F.trim(text), fmt) for fmt in date_formats])
        else:
            value = text.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return fields.select(*out)


def read_table(spark: SparkSession, name: str, url: str | None = None, properties: dict | None = None,
               partition_column: str | None = None, bounds: tuple[int, int] | None = None,
               partitions: int = 64) -> DataFrame:
    """A whole table: from the catalog, a Parquet path (``name`` containing a slash), or a JDBC
    ``url``. JDBC reads split on ``partition_column`` over ``bounds`` so executors read in
    parallel instead of one connection pulling the table."""
    if url is not None:
        if partition_column and bounds:
            return spark.read.jdbc(url, name, column=partition_column, lowerBound=bounds[0],
                                   upperBound=bounds[1], numPartitions=partitions, properties=properties or {})
        return spark.read.jdbc(url, name, properties=properties or {})
    if "/" in name:
        return spark.read.parquet(name)
    return spark.table(name)


def append_table(rows: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append ``rows`` to the table ``target`` and return the appended rows as written.

    ``target`` is a Parquet folder (a name with a slash) or a catalog table, created when missing.
    An existing table keeps its columns and their types: columns are matched by name, those that
    ``rows`` lack become NULL, and others are left out. The rows are written once to the work folder
    first, so what is returned is what was appended, whatever lands in the table meanwhile."""
    spark = rows.sparkSession
    in_folder = "/" in target
    try:
        there = (spark.read.parquet(target) if in_folder else spark.table(target)).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        there = None
    if there is not None:
        rows = rows.select(*[
            (F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in there
        ])
    staging = work_path(spark, "append")
    rows.write.parquet(staging)
    written = spark.read.schema(rows.schema).parquet(staging)
    if in_folder or there is None:
        writer = written.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target) if in_folder else writer.saveAsTable(target)
    else:
        written.write.insertInto(target)
    return written


def recreate_table(spark: SparkSession, target: str, schema: T.StructType, rows: DataFrame | None = None) -> DataFrame:
    """Replace the table at ``target`` with ``rows`` cast to ``schema`` (an empty table when no
    rows are given)."""
    if rows is None:
        typed = spark.createDataFrame([], schema)
    else:
        typed = rows.select(*[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])
    typed.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
