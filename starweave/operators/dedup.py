"""Deterministic deduplication: keep one whole source row per key.

Grouping keeps a NULL key as one group, so a NULL id survives as one row unless the caller drops
it first. The survivor is the first row under an explicit total order, so results do not depend
on input order, partitioning or which executor ran first, and values are never mixed from two rows.

Plan: ``row_number() over (partition by key order by ...) = 1``. Spark plans this with a partial
group limit before the shuffle, so every map task ships at most one row per key: a hot key (one
patient holding a tenth of the rows) sends one row per map task, not all its rows. Streams cannot
use window functions; there the same choice is a ``min(struct(...))`` aggregate, whose state keeps
one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.session import written

# Bits that tell which keys repeat; at most 64 of them make a row of the table that every task gets.
REPEAT_BITS = 2 ** 25


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None,
                      descending: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``keys`` tuple: the first whole row in ``order_by`` order.

    ``order_by`` defaults to the non-key columns in table order. Each is ascending with NULLs last,
    or descending (NULLs still last) when named in ``descending``. The output has the input's
    columns in the input's order.
    """
    keys = list(keys)
    order_by = list(order_by) if order_by is not None else [c for c in df.columns if c not in keys]
    if df.isStreaming:
        return _first_row_by_aggregate(df, keys, order_by, descending)
    order = [F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_last() for c in order_by]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def _first_row_by_aggregate(df: DataFrame, keys: list[str], order_by: list[str],
                            descending: Sequence[str]) -> DataFrame:
    """The same survivor as ``first_row_per_key`` as one ``min(struct)`` aggregate per key.

    Each ordered column contributes (is NULL, value) so NULLs sort last; a descending column must
    be numeric or a timestamp (it is negated, timestamps as microseconds)."""
    types = dict(df.dtypes)
    fields, source_of = [], {}
    for i, name in enumerate(order_by):
        c = F.col(name)
        fields.append(c.isNull().alias(f"_n{i}"))
        if name in descending:
            fields.append((-F.unix_micros(c) if types[name] == "timestamp" else -c).alias(f"_o{i}"))
        else:
            fields.append(c.alias(f"_o{i}"))
            source_of[name] = f"_o{i}"
    for name in df.columns:
        if name not in keys and name not in source_of:
            fields.append(F.col(name).alias(f"_v_{name}"))
            source_of[name] = f"_v_{name}"
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row")[source_of[c]].alias(c) for c in df.columns])


def lone_and_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that are alone with their ``key``, and all others with some lone rows among them.

    Where few keys repeat, only the second part has to move between tasks when one row per key is kept. Every task gets
    one bit for each hash value of a repeated key, in a table of bounded size. A lone row whose key shares such a bit goes to
    the second part, so the more keys repeat, the more rows move."""
    value = F.xxhash64(key)
    place = F.pmod(value, F.lit(REPEAT_BITS))
    word, bit = F.floor(place / 64).cast("bigint"), F.pmod(place, F.lit(64)).cast("int")
    repeated = df.select(value.alias("value"), word.alias("_word"), bit.alias("bit")).groupBy("value", "_word", "bit").count().where("count > 1")
    marks = repeated.groupBy("_word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("_bits"))
    marks = F.broadcast(written(marks, "repeated-keys"))
    marked = df.withColumn("_word", word).join(marks, "_word", "left")
    repeats = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return marked.where(~repeats).select(*df.columns), marked.where(repeats).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], arrival: str,
                   tie_break: Sequence[str]) -> DataFrame:
    """One row per key: the row with the latest ``arrival`` time.

    Rows sharing the latest arrival are ordered by ``tie_break`` (ascending, NULLs last), so exact
    copies collapse and the result does not depend on how rows were split into deliveries.
    """
    return first_row_per_key(df, keys, order_by=[arrival, *tie_break], descending=[arrival])
