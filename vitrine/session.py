"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "vitrine", **conf) -> SparkSession:
    """A session with the settings the catalogue jobs rely on.

    UTC session time, adaptive execution (partition coalescing, skew-join
    splitting; small shuffles are not merged below 256 KB, since a parse
    stage spends far more CPU per byte than a scan and needs the tasks),
    runtime bloom filters in front of large joins, dynamic partition overwrite
    for run-scoped rewrites and the RocksDB state store for unbounded streaming state. ``conf`` adds or overrides settings.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_shared(master: str, folder: str) -> None:
    """Raise where executors on other machines would each write to their own ``folder``."""
    one_machine = master == "local" or master.startswith("local[")
    if not one_machine and (folder.startswith("file:") or "://" not in folder):
        raise ValueError(f"{folder} is local to each machine: set spark.checkpoint.dir to a folder that all executors share")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Where it is
    unset (a static setting, so it cannot be set on a running session), a
    folder under the SQL warehouse is registered as the context's checkpoint
    folder, so later ``checkpoint()`` calls land there too. On a cluster that
    folder must not be a local one, which each executor would have for itself.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    require_shared(sc.master, warehouse)
    sc.setCheckpointDir(f"{warehouse}/_vitrine_work")
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never used folder below :func:`work_dir` for one job run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
