"""SparkSession settings and the shared work folder.

Every job in the package is a lazy DataFrame plan; the settings here decide how Spark executes
those plans. They follow one rule: let Catalyst and adaptive query execution (AQE) choose the
physical strategy, and give them the facts they need.

* AQE is on, so shuffle partitions are coalesced to the real data size at run time, skewed join
  partitions are split (customer 1, a corporate account, holds about a tenth of all tickets), and
  sort-merge joins whose built side turns out small become broadcast joins.
* Broadcasts are size-checked by Spark itself (``autoBroadcastJoinThreshold``); nothing in the
  package forces a broadcast of a table whose size grows with the data.
* Session time zone is UTC; the airline timestamps carry no zone.

Work files (checkpoints, written tables of jobs that must persist an intermediate result) go to the
folder named by ``spark.checkpoint.dir``, which on a cluster is shared storage. The package reads that
setting. Only a local-mode session (one machine, where a local folder is shared by every task) without
the setting gets a fresh temporary folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings applied to sessions built by :func:`build_session`.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "skyledger",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the package's execution settings.

    ``shuffle_partitions`` should be sized to the data: about total shuffle bytes / 128 MB on a
    cluster (AQE coalesces downwards from it), about the core count for small local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (see the module notes)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="skyledger-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist intermediate tables need a "
            "folder on storage that every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared work folder, for one job's written tables."""
    return f"{checkpoint_root(spark)}/skyledger/{name}-{uuid.uuid4().hex[:12]}"
