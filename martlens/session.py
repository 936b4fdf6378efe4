"""Spark session settings and shared-folder helpers.

The reports are plain DataFrame plans; these settings only size the shuffle and
let adaptive execution re-plan joins and skewed partitions at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the reports are designed for. Adaptive execution coalesces small
# shuffle partitions, switches a join to broadcast when the measured side is
# small, and splits skewed join partitions (one wholesale customer can hold a
# large share of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (running groups, the keys behind exact distinct counts)
    # grows with the data; RocksDB keeps it on executor disk instead of the JVM
    # heap and checkpoints only the changes of each batch to the shared folder.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "martlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint directory).
    Raises if the session names none: on a cluster a machine-local folder would
    not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of `job`."""
    return f"{shared_dir(spark)}/martlens/{job}/{uuid.uuid4().hex}"
