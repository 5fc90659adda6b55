"""Replay a table as arrivals in a landing folder that a file stream can consume.

Production streams read the landing folder the sending systems write to. To run the same
streaming jobs over a table that is already complete (a backfill, or a test), rows are cut into
slices by arrival time. Every slice is selected and written where its rows are read: no rows are moved between tasks,
and a slice has as many files as the input has splits, so no task's work grows with the table. Slice bounds are
approximate quantiles of the arrival time; only ``batches - 1`` numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_slices(df: DataFrame, arrival: str, batches: int = 4) -> list[DataFrame]:
    """``df`` cut into ``batches`` slices by ``arrival``, the earliest first."""
    micros = F.unix_micros(F.col(arrival).cast("timestamp")).cast("double")
    probs = [i / batches for i in range(1, batches)]
    bounds = df.select(micros.alias("_m")).approxQuantile("_m", probs, 0.001) if probs else []
    index = F.lit(0)
    for b in bounds:
        index = index + F.when(micros > F.lit(b), 1).otherwise(0)
    return [df.where(index == i) for i in range(batches)]


def stage_arrivals(df: DataFrame, arrival: str, folder: str, batches: int = 4) -> list[str]:
    """Write ``df`` into ``folder/slice=<i>/`` as ``batches`` Parquet slices in ``arrival`` order.

    Returns the slice folders in arrival order. Their files get increasing modification times, because a file stream
    picks files in that order.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    written, stamp = [], None
    for i, rows in enumerate(arrival_slices(df, arrival, batches)):
        target = f"{folder.rstrip('/')}/slice={i:05d}"
        rows.write.mode("overwrite").parquet(target)
        path = jvm.org.apache.hadoop.fs.Path(target)
        fs = path.getFileSystem(conf)
        stamp = stamp or int(fs.getFileStatus(path).getModificationTime())
        for st in fs.listStatus(path):
            fs.setTimes(st.getPath(), stamp + 1000 * (i + 1), -1)
        written.append(target)
    return written
