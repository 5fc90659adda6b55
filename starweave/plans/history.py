"""Attribute history of patients: every version of a patient's attributes and when it was current.

DimPatient keeps one survivor per patient; a patient who moved or changed phone loses the older
values. This job keeps them as a type-2 history: arrivals of a patient are ordered by arrival time
(ties by the attribute tuple), consecutive arrivals with equal attributes form one version, and a
version is current from its first arrival until the next version's first arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.sequence import sequence_within
from starweave.plans.visit_model import PATIENT_ATTRIBUTES, load_extract
from starweave.sources.extract import ARRIVAL_COLUMN


def attribute_history(df: DataFrame, key: str, attributes: list[str], arrival: str) -> DataFrame:
    """``key, version, *attributes, valid_from, valid_to, is_current`` for every non-NULL key.

    Exact repeats collapse first. Sequencing runs per (key, day), so a key holding a large share of
    the rows (a placeholder patient) is spread over many tasks.
    """
    v = F.array(*[F.col(a) for a in attributes])
    rows = df.where(F.col(key).isNotNull()).select(key, v.alias("_v"), F.col(arrival).alias("_at")).distinct()
    seq = sequence_within(rows, key, "_at", ["_v"], value="_v")
    starts = seq.where(F.col("_prev_value").isNull() | ~F.col("_v").eqNullSafe(F.col("_prev_value"))) \
                .select(key, "_v", "_at")
    versions = sequence_within(starts, key, "_at", ["_v"])
    return versions.select(key, F.col("_seq").alias("version"),
                           *[F.col("_v")[i].alias(a) for i, a in enumerate(attributes)],
                           F.col("_at").alias("valid_from"), F.col("_next_time").alias("valid_to"),
                           F.col("_next_time").isNull().alias("is_current"))


def patient_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each patient's eleven attributes, with the arrival times it was current."""
    return attribute_history(load_extract(spark, root), "patient_id", list(PATIENT_ATTRIBUTES), ARRIVAL_COLUMN)
