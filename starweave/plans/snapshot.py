"""Build shared intermediate tables once per input snapshot and reuse them within a session.

The current-visit table and the star are inputs to dozens of reports. Rebuilding them for each
report repeats the same shuffles, so the first report of a session writes them to the shared
checkpoint folder (reliable storage, so a lost executor does not lose them) and later reports of
the same session over the same input read them back. The key includes the input file's path,
size and modification time and the application id, so changed input or a new application never
sees a stale table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_CACHE: dict[tuple, Any] = {}


def input_signature(spark: SparkSession, path: str) -> tuple:
    """(path, total size, latest modification time) of a file or folder, via the Hadoop FS API."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return (str(fs.makeQualified(p).toString()), summary.getLength(), summary.getFileCount(),
            status.getModificationTime())


def reuse(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], Any]) -> Any:
    """``build()`` once per (application, name, input snapshot); later calls return the same value.

    ``build`` must return something that is already materialized (written or checkpointed DataFrames).
    Setting ``spark.starweave.reuseSnapshots`` to ``false`` builds anew on every call."""
    if spark.conf.get("spark.starweave.reuseSnapshots", "true").lower() == "false":
        return build()
    key = (spark.sparkContext.applicationId, name, *[input_signature(spark, p) for p in inputs])
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def remember(spark: SparkSession, name: str, inputs: list[str], value: Any) -> None:
    """Let later ``reuse`` calls over the same input snapshot return ``value``, which was just built."""
    _CACHE[(spark.sparkContext.applicationId, name, *[input_signature(spark, p) for p in inputs])] = value


def forget() -> None:
    """Drop every reused table reference (the checkpoint files stay with the application)."""
    _CACHE.clear()
