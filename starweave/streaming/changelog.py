"""Exactly-once change logs for streaming jobs.

A streaming query writes each micro-batch's output rows to ``<log>/batch_id=<n>/`` with overwrite,
so a micro-batch that is replayed after a failure replaces its own output instead of adding to it.
Structured Streaming's checkpoint records which batches committed, so a restart resumes at the
first uncommitted batch. The current table is the newest row per key across the log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.dedup import first_row_per_key


def batch_writer(log: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch (optionally transformed) to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{log.rstrip('/')}/batch_id={batch_id}")
    return write


def read_log(spark: SparkSession, log: str, schema: str | None = None) -> DataFrame:
    """All rows of a change log with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch_id bigint")
    return reader.parquet(log)


def latest_rows(log_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest logged row per key (greatest batch_id); the output drops ``batch_id``."""
    cols = [c for c in log_rows.columns if c != "batch_id"]
    picked = first_row_per_key(log_rows, keys, order_by=["batch_id"], descending=["batch_id"])
    return picked.select(*cols)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
