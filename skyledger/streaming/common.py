"""Shared pieces of the Structured Streaming jobs.

* :func:`stream_table` reads an airline table as a file stream with its declared schema.
* :class:`BatchLog` is the exactly-once pattern for ``foreachBatch`` sinks: every micro-batch writes
  its output and its small state under ``batch_id=<id>`` with dynamic partition overwrite. Spark
  re-runs an uncommitted batch with the same id and the same input after a failure or restart, so a
  rerun replaces that batch's partition instead of adding to it, and state is read from the batches
  before the current one.
* :func:`run_available` drains everything available now (``trigger(availableNow=True)``) and stops.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over ``<root>/<name>.parquet``: a folder of Parquet files, or a single
    file (read through its folder with a file-name filter)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over every Parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class BatchLog:
    """A Parquet table written one micro-batch at a time, partitioned by ``batch_id`` and, above it, by the
    column ``by`` if one is named. :meth:`parts` reads some values of that column and opens no other folder."""

    def __init__(self, path: str, by: str | None = None):
        self.path = path.rstrip("/")
        self.by = by

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*([self.by] if self.by else []), "batch_id")
            .parquet(self.path)
        )

    def parts(self, spark: SparkSession, values: list, schema: T.StructType) -> DataFrame:
        """The rows of all batches whose ``by`` column has one of ``values``, which were written before."""
        folders = [f"{self.path}/{self.by}={value}" for value in values]
        return spark.read.schema(schema).option("basePath", self.path).parquet(*folders)

    def exists(self, spark: SparkSession) -> bool:
        return _is_dir(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All batches; None when nothing was written yet."""
        if not self.exists(spark):
            return None
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            # Only empty batches were written so far: the folder holds no data file.
            return None
