"""Cutting byte spans out of text with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_spans(data: Column, spans: Column) -> Column:
    """The bytes of ``data`` outside ``spans``, which are sorted, disjoint structs of start and stop."""
    begin = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("bytes"))
    return F.aggregate(
        spans, begin,
        lambda done, s: F.struct(s["stop"].alias("at"), F.concat(
            done["bytes"], F.substring(data, done["at"] + 1, s["start"] - done["at"])).alias("bytes")),
        lambda done: F.concat(done["bytes"], F.substring(data, done["at"] + 1, F.octet_length(data))))
