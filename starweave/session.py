"""Session helpers: a tuned SparkSession and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "starweave",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    AQE re-plans joins and coalesces small shuffles at runtime, skew-join splitting handles the
    hot keys of visit data (walk-in patients, busy clinics), the session time zone is UTC,
    because every time in the extracts is a UTC wall-clock time, and streaming state lives in
    RocksDB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # streaming state (current visits, patients, open clinic days) grows with the data:
        # keep it in RocksDB on local disk, checkpointed to the shared folder, not on the heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Dates and months are taken in UTC, so the session time zone must be UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without one gets a
    fresh folder of its own; on a cluster an unset folder is an error, because a machine-local
    folder is not visible to the other executors and would not survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="starweave-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job's written tables."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "starweave", *parts, uuid.uuid4().hex])


def written(table: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """The table, written as Parquet and read again: later reads take only the columns they use.

    It goes to a new folder under the shared checkpoint root, or replaces what is in ``folder``.
    """
    target = folder or work_folder(table.sparkSession, name)
    table.write.mode("overwrite").parquet(target)
    return table.sparkSession.read.schema(table.schema).parquet(target)
