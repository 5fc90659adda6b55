"""Previous event in order within an entity, without one task per entity.

A window partitioned by the entity alone puts all rows of a hot entity (the walk-in patient holds
about a tenth of all visits) into one task. Here the window is partitioned by (entity, day): the
previous event inside the day comes from ``lag``; for the first event of a day, it is the last
event of the entity's latest earlier day, found on a per-(entity, day) table that holds one row per
active day (built with a map-side-combined aggregate) and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, entity: str, time: str, tie: str,
                      prev_time: str = "previous_time") -> DataFrame:
    """Add ``prev_time``: the ``time`` of the row just before each row of the same ``entity``.

    Rows are ordered by ``time`` then ``tie`` (ascending); ``time``, ``tie`` and ``entity`` must be
    non-NULL and (entity, tie) unique. The first row of an entity gets NULL.
    """
    day = F.to_date(F.col(time))
    rows = df.withColumn("_day", day)
    in_day = Window.partitionBy(entity, "_day").orderBy(F.col(time), F.col(tie))
    rows = rows.withColumn("_prev_in_day", F.lag(time).over(in_day))
    day_last = rows.groupBy(entity, "_day").agg(F.max(F.col(time)).alias("_day_last"))
    by_day = Window.partitionBy(entity).orderBy("_day")
    day_prev = day_last.select(entity, "_day", F.lag("_day_last").over(by_day).alias("_prev_day_last"))
    out = rows.join(day_prev, [entity, "_day"], "left")
    return out.withColumn(prev_time, F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))) \
              .drop("_day", "_prev_in_day", "_prev_day_last")


def sequence_within(df: DataFrame, entity: str, time: str, ties: list[str], value: str | None = None) -> DataFrame:
    """Position rows of each entity in (time, *ties) order without one task per entity.

    Adds ``_seq`` (1-based position within the entity), ``_next_time`` (time of the next row, NULL
    for the last) and, when ``value`` names a non-NULL column, ``_prev_value`` (its value on the
    previous row, NULL for the first). Windows run per (entity, day); a per-(entity, day) table,
    built by a map-side-combined aggregate and holding one row per active day, supplies each day's
    offset, the last value of the previous day and the first time of the next day.
    """
    order = [F.col(time), *[F.col(t) for t in ties]]
    rows = df.withColumn("_day", F.to_date(F.col(time)))
    in_day = Window.partitionBy(entity, "_day").orderBy(*order)
    rows = rows.withColumn("_pos", F.row_number().over(in_day)) \
               .withColumn("_next_in_day", F.lead(time).over(in_day))
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(time).alias("_first")]
    if value:
        rows = rows.withColumn("_prev_in_day", F.lag(value).over(in_day))
        aggs.append(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    days = rows.groupBy(entity, "_day").agg(*aggs)
    by_day = Window.partitionBy(entity).orderBy("_day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    cols = [entity, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
            F.lead("_first").over(by_day).alias("_next_day_first")]
    if value:
        cols.append(F.lag("_last").over(by_day).alias("_prev_day_last"))
    out = rows.join(days.select(*cols), [entity, "_day"], "left")
    out = out.withColumn("_seq", F.col("_offset") + F.col("_pos")) \
             .withColumn("_next_time", F.coalesce("_next_in_day", "_next_day_first"))
    drop = ["_day", "_pos", "_next_in_day", "_offset", "_next_day_first"]
    if value:
        out = out.withColumn("_prev_value", F.when(F.col("_pos") == 1, F.col("_prev_day_last"))
                             .otherwise(F.col("_prev_in_day")))
        drop += ["_prev_in_day", "_prev_day_last"]
    return out.drop(*drop)
