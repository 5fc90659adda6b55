"""Activity status from the latest event time of an entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CUTOFF = "2021-12-31 00:00:00"


def cutoff_instant(cutoff: str) -> Column:
    """A UTC instant from ``yyyy-MM-dd[ HH:mm:ss]`` text; a date alone means midnight at its start."""
    text = cutoff.strip().replace("T", " ")
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def latest_time(df: DataFrame, key: str, time: str, name: str = "last_visit") -> DataFrame:
    """The greatest non-NULL ``time`` per ``key`` (NULL when none); a NULL key is one group.

    The max runs map-side first, so a key holding a large share of the rows is not a hot spot.
    """
    return df.groupBy(key).agg(F.max(time).alias(name))


def with_status(latest: DataFrame, time: str = "last_visit", cutoff: str = DEFAULT_CUTOFF,
                name: str = "patient_status", labels: tuple[str, str] = ("Inactive", "Active")) -> DataFrame:
    """``labels[0]`` when ``time`` is at or before ``cutoff``, else ``labels[1]`` (also for NULL)."""
    inactive, active = labels
    return latest.withColumn(name, F.when(F.col(time) <= cutoff_instant(cutoff), F.lit(inactive))
                             .otherwise(F.lit(active)))


def activity_status(df: DataFrame, key: str, time: str, cutoff: str = DEFAULT_CUTOFF,
                    last_name: str = "last_visit", status_name: str = "patient_status",
                    labels: tuple[str, str] = ("Inactive", "Active")) -> DataFrame:
    """``(key, last_name, status_name)``: latest time per key and the status it implies."""
    return with_status(latest_time(df, key, time, last_name), last_name, cutoff, status_name, labels)
