"""Top-k with ties kept: ``rank = 1 + number of rows with a larger value``, keep ``rank <= k``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose ``value`` ranks within the top ``k`` over the whole table, ties kept.

    No global sort and no single-task window over the table: a histogram of the distinct values is
    aggregated, its ``k`` largest values are taken with a bounded top-k, ranked on at most ``k``
    rows, and joined back by broadcast (its size is at most ``k`` rows).
    """
    if k < 1:
        return df.withColumn(rank_name, F.lit(None).cast("int")).limit(0)
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    top = hist.orderBy(F.col(value).desc()).limit(k)
    before = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top.select(value, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(rank_name))
    ranked = ranked.where(F.col(rank_name) <= k)
    return df.join(F.broadcast(ranked), value, "inner")


def top_k_per_group(df: DataFrame, groups: Sequence[str], value: str, k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Per group, rows whose ``value`` ranks within the top ``k``, ties kept.

    Meant for aggregated input (one row per group and item), where a group holds one row per
    distinct item, so the per-group window stays small whatever the size of the raw data.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    return df.withColumn(rank_name, F.rank().over(w).cast("int")).where(F.col(rank_name) <= k)
