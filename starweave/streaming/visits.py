"""Streaming upkeep of per-key tables: current visits and patient activity status.

Current visits are merged batch by batch into a stored table. Patient status is a Structured Streaming aggregation: the
state store holds the latest visit time of each patient, and each batch writes only the patients it changed to an
exactly-once change log (``changelog``), whose newest row per key is the current table. Restarts
resume from the query's checkpoint, so no row is lost or applied twice, and
the result does not depend on how the arrivals were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.parse import read_timestamp
from starweave.operators.status import DEFAULT_CUTOFF, with_status
from starweave.plans.visit_model import current_visits, stored_visits
from starweave.streaming.changelog import batch_writer, latest_rows, read_log


def start_visit_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into the stored current-visit table in the folder ``table``.

    A batch rewrites only the parts of the table that hold its visits. A batch that is replayed changes nothing, as
    a stored visit is replaced only by a later arrival."""
    def merge(batch: DataFrame, _: int) -> None:
        stored_visits(batch.sparkSession, table).merge(batch, current_visits)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_visit_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored current-visit table in a folder."""
    return stored_visits(spark, table).read()


def latest_time_updates(stream: DataFrame) -> DataFrame:
    """Per patient_id (NULL as one key), the greatest readable visit time seen so far."""
    timed = stream.select("patient_id", read_timestamp("visit_datetime").alias("visit_date"))
    return timed.groupBy("patient_id").agg(F.max("visit_date").alias("last_visit"))


def start_patient_status(stream: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each patient's latest visit time up to date; changed patients go to ``log``."""
    writer = (latest_time_updates(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(batch_writer(log)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def patient_status_table(spark: SparkSession, log: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Current ``(patient_id, last_visit, patient_status)`` from the change log.

    A late row with an older time never lowers ``last_visit`` (the state keeps the maximum), so a
    status only moves from Inactive to Active as visits arrive.
    """
    latest = latest_rows(read_log(spark, log), ["patient_id"])
    return with_status(latest.select("patient_id", "last_visit"), "last_visit", cutoff)
