"""Several tables that change together.

A release folder holds written tables and numbered releases. A release is one small file that names the
folder of each table, so all tables pass to their new state at the moment when that file appears::

    release = Release(spark, folder)
    customers = release.write("customers", new_customers)
    tickets = release.write("tickets", new_tickets)
    release.publish([Guard("owner_exists", "A ticket's customer is missing", lost(tickets, customers))])

The guards see what was written, so a source that changes meanwhile cannot slip past them. A job that dies, or
whose guards find a violation, leaves the release before it as it was. Of two jobs that start from the same
release, the second to publish fails, since it has not seen the first one's rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors.exceptions.base import PySparkException
from pyspark.sql import DataFrame, SparkSession
from py4j.protocol import Py4JJavaError

from skyledger.operators.changes import ChangeRejected, Guard, first_violation


class ReleaseConflict(Exception):
    """Another job has published since this release was begun; nothing was published."""


class Release:
    """The next release of the tables in ``folder``; tables that it does not write stay as they are."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path("").getFileSystem(self._conf)
        self.number = self._latest()
        self.tables: dict[str, str] = {}
        if self.number:
            text = spark.read.text(self._pointer(self.number), wholetext=True).first()[0]
            self.tables = json.loads(text)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def _pointer(self, number: int) -> str:
        return f"{self.folder}/releases/{number:012d}.json"

    def _latest(self) -> int:
        """The number of the last release; 0 before the first."""
        releases = self._path("releases")
        if not self._files.exists(releases):
            return 0
        names = [status.getPath().getName() for status in self._files.listStatus(releases)]
        return max((int(name[:12]) for name in names if name[:12].isdigit() and name.endswith(".json")), default=0)

    def read(self, table: str) -> DataFrame | None:
        """A table as written for this release, else as released last; None if there is none."""
        return self.spark.read.parquet(f"{self.folder}/{self.tables[table]}") if table in self.tables else None

    def write(self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a table's new state to a folder of its own and return what was written."""
        place = f"tables/{table}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.folder}/{place}")
        self.tables[table] = place
        return self.read(table)

    def publish(self, guards: Sequence[Guard] = ()) -> int:
        """Publish all written tables at once and return the release's number. Raises ``ChangeRejected`` with
        the message of the first guard that finds a violation, and ``ReleaseConflict`` if another job was faster."""
        failed = first_violation(guards)
        if failed is not None:
            raise ChangeRejected(failed.message, failed.rule)
        draft = self._path(f"drafts/{uuid.uuid4().hex}.json")
        out = self._files.create(draft)
        out.write(json.dumps(self.tables, sort_keys=True).encode())
        out.close()
        self._files.mkdirs(self._path("releases"))
        # Without the option to overwrite, a rename fails where a file is there already.
        options = self._jvm.org.apache.hadoop.fs.Options
        no_options = self.spark.sparkContext._gateway.new_array(options.Rename, 0)
        target = self._jvm.org.apache.hadoop.fs.Path(self._pointer(self.number + 1))
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._files.getUri(), self._conf)
        try:
            context.rename(draft, target, no_options)
        except (Py4JJavaError, PySparkException) as error:
            if self._latest() > self.number:
                raise ReleaseConflict(f"release {self.number + 1} of {self.folder} was published by another job") from error
            raise
        self.number += 1
        return self.number
