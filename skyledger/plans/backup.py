"""Backups of tables as INSERT-statement dump files, and their restore.

A dump file may mix tables. Each statement names its table and columns and is followed by a line ``GO``, at
which the files are cut for parallel reading, so texts may hold line breaks. The restore parses all statements
once, routes them by the table they name, and creates each table with its declared column types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import to_text
from skyledger.schema import AIRLINE_SCHEMAS, FLIGHTS_EMPLOYEES, PLANES_MAINTENANCES
from skyledger.session import work_path
from skyledger.sources.feed import parse_statements
from skyledger.tables import Tables, airline_job

#: What ends a statement in a dump file.
END = "\nGO\n"

#: Dump files are packed, and a packed file is read by one task: it holds this many statements at most.
FILE_STATEMENTS = 200_000

#: The stored tables of the airline; its feeds are sources, not tables to restore.
BACKUP_SCHEMAS = {n: s for n, s in AIRLINE_SCHEMAS.items() if n not in ("ticket_changes", "flight_feed")} | {
    "flights_employees": FLIGHTS_EMPLOYEES, "planes_maintenances": PLANES_MAINTENANCES,
}


def _literal(field: T.StructField) -> Column:
    """A value as it stands in a statement: NULL, a plain number, N'text' or CAST(N'date' AS Date)."""
    value = to_text(f"`{field.name}`", field.dataType)
    if isinstance(field.dataType, T.StringType):
        value = F.concat(F.lit("N'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(field.dataType, T.DateType):
        value = F.concat(F.lit("CAST(N'"), value, F.lit("' AS Date)"))
    return F.coalesce(value, F.lit("NULL"))


def insert_statements(rows: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """One INSERT statement per row, in the column ``value``."""
    names = ", ".join(f"[{n}]" for n in schema.names)
    values = F.concat_ws(", ", *[_literal(f) for f in schema.fields])
    return rows.select(F.concat(F.lit(f"INSERT [dbo].[{table}] ({names}) VALUES ("), values, F.lit(")")).alias("value"))


def write_dump(tables: dict[str, DataFrame], schemas: dict[str, T.StructType], path: str) -> None:
    """Write all rows of ``tables`` as gzip-packed dump files to the new folder ``path``. A text with a line ``GO`` of its
    own would be cut there, as in the database's own tools, and fails the job instead."""
    statements = reduce(DataFrame.unionByName, [insert_statements(rows, name, schemas[name]) for name, rows in tables.items()])
    cut = F.raise_error(F.lit("a text holds a line GO, which ends a statement"))
    whole = statements.select(F.when(F.contains("value", F.lit(END)), cut).otherwise(F.col("value")).alias("value"))
    whole.write.option("lineSep", END).option("maxRecordsPerFile", FILE_STATEMENTS).text(path, compression="gzip")


def restore_dump(spark: SparkSession, path: str, schemas: dict[str, T.StructType], folder: str) -> dict[str, DataFrame]:
    """Create every table of ``schemas`` in the new folder ``folder``, typed, from the dump files at ``path``. A
    table that is there already is left as it is and fails the job. Statements of other tables are skipped; a value that does not fit its column fails the job."""
    parsed = parse_statements(spark.read.option("lineSep", END).text(path), "value")
    work = work_path(spark, "dump_statements")
    # Not in a folder per table, for which each task would sort its statements: mostly a file has few tables anyway,
    # and readers pass over the blocks of others.
    parsed.where(F.col("table_name").isin(*schemas)).write.parquet(work, compression="zstd")
    rows = spark.read.schema(parsed.schema).parquet(work)
    restored = {}
    for name, schema in schemas.items():
        target = f"{folder.rstrip('/')}/{name}"
        values = [F.col("values")[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
        rows.where(F.col("table_name") == name).select(*values).write.parquet(target)
        restored[name] = spark.read.schema(schema).parquet(target)
    return restored


def column_profile(rows: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """One row per column: its type, the table's rows, its non-null and distinct values, and a checksum: the sum
    of its numbers, of its dates' days since 1970-01-01, or of its texts' characters."""
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{f.name}`").cast("string").alias("text")) for i, f in enumerate(schema.fields)])
    # Equal values meet first, so that no task holds all distinct values of a column, and are measured once.
    values = rows.select(F.inline(cells)).groupBy("i", "text").agg(F.count("*").alias("n"))

    def of_type(kind: type[T.DataType]) -> Column:
        return F.col("i").isin([i for i, f in enumerate(schema.fields) if isinstance(f.dataType, kind)])

    measure = (
        F.when(of_type(T.StringType), F.char_length("text").cast("decimal(38,2)"))
        .when(of_type(T.DateType), F.unix_date(F.to_date("text")).cast("decimal(38,2)")).otherwise(F.col("text").cast("decimal(38,2)"))
    )
    profile = values.groupBy("i").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("text").alias("distinct_values"), F.sum(measure * F.col("n")).cast("decimal(38,2)").alias("checksum"),
    )
    columns = F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in schema.fields])
    return profile.withColumn("c", columns[F.col("i")]).select(
        F.lit(table).alias("table_name"), F.col("c.name").alias("column_name"), F.col("c.type").alias("column_type"),
        "rows", "filled", "distinct_values", "checksum",
    )


@airline_job
def database_dump_restore(t: Tables, dump: str | None = None, folder: str | None = None) -> DataFrame:
    """Back up all airline tables as dump files at ``dump``, restore them from these files alone to ``folder``,
    and return a profile of every restored column, to compare with the tables in use."""
    path = dump or work_path(t.spark, "dump")
    write_dump({name: t.table(name) for name in BACKUP_SCHEMAS}, BACKUP_SCHEMAS, path)
    restored = restore_dump(t.spark, path, BACKUP_SCHEMAS, folder or work_path(t.spark, "restored"))
    return reduce(DataFrame.unionByName, [column_profile(rows, name, BACKUP_SCHEMAS[name]) for name, rows in restored.items()])


def _profile_sql(table: str, field: T.StructField) -> str:
    kind = field.dataType.simpleString()
    measure = {"string": f'length("{field.name}")', "date": f"date_diff('day', DATE '1970-01-01', \"{field.name}\")"}.get(kind, f'"{field.name}"')
    return (
        f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{kind}' AS column_type, count(*) AS rows, count(\"{field.name}\") AS filled, "
        f'count(DISTINCT "{field.name}") AS distinct_values, CAST(sum({measure}) AS DECIMAL(38,2)) AS checksum FROM {table}'
    )


DATABASE_DUMP_RESTORE_SQL = "\nUNION ALL\n".join(_profile_sql(name, field) for name, schema in BACKUP_SCHEMAS.items() for field in schema.fields)
