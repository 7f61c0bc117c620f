"""Spark session settings and the shared working folder.

All times in the shop's data are UTC, money is exact decimal and ANSI mode
makes a bad cast fail instead of silently becoming NULL.  Jobs that need to
write intermediate tables (stream sinks, history versions, published layers)
put them under the folder that the cluster names in ``spark.checkpoint.dir``;
that folder is shared by all executors, unlike a machine-local temp folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet INT96 timestamps cannot be used for row-group filtering.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state (seen message ids, per-order rows) on local disk rather than in executor memory;
    # a restarted query keeps the provider recorded in its checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shopflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_writes(spark: SparkSession) -> None:
    """Write Parquet timestamps as microseconds, which row-group filters can use (INT96 cannot)."""
    if spark.conf.get("spark.sql.parquet.outputTimestampType", "INT96") == "INT96":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: writing to a local temp folder would
    lose data as soon as an executor is replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint root."""
    prepare_writes(spark)
    return f"{checkpoint_root(spark)}/shopflow/{job}-{uuid.uuid4().hex[:12]}"
