"""Fact tables: one row per grain, business keys swapped for surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many members are broadcast to the fact's tasks; larger ones are joined by
# a shuffle. The count is exact (it comes from numbering the dimension), so the bound is proven.
BROADCAST_MEMBERS = 2_000_000


@dataclass(frozen=True)
class Lookup:
    """Swap ``business_key`` columns for ``id_name`` from a numbered dimension ``table``."""

    table: DataFrame
    business_key: tuple[str, ...]
    id_name: str
    members: int


def lookup_ids(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join each dimension on its business key and add its id (NULL when unmatched).

    Lookups are many-to-one, so the grain is kept. A key with a NULL part never matches.
    """
    out = rows
    for lk in lookups:
        dim = lk.table.select(lk.id_name, *lk.business_key)
        if lk.members <= BROADCAST_MEMBERS:
            dim = F.broadcast(dim)
        out = out.join(dim, list(lk.business_key), "left")
    return out


def frequent_ids(rows: DataFrame, keys: Sequence[str], share: float = 0.01) -> dict[str, list]:
    """Per column, the values on more than this ``share`` of the rows (at most ``1 / share``, and some rarer ones)."""
    found = rows.freqItems(list(keys), share).first()
    return {k: sorted(v for v in found[f"{k}_freqItems"] or () if v is not None) for k in keys}


def join_spread(rows: DataFrame, members: DataFrame, key: str, member_key: str, spread_by: str, frequent: Sequence,
                slots: int = 64) -> DataFrame:
    """Left-join ``members`` where ``key`` equals ``member_key``, with rows of any one id in many tasks.

    All rows of an id meet in one task of a plain join, and so do those without an id. Here the latter and those of
    ``frequent`` ids are dealt over ``slots`` by the column ``spread_by``; the frequent members are repeated in each slot."""
    often = F.col(key).isNull() | F.col(key).isin(list(frequent))
    rows = rows.withColumn("_slot", F.when(often, F.pmod(F.xxhash64(spread_by), F.lit(slots)).cast("int")).otherwise(0))
    everywhere = F.when(F.col(member_key).isin(list(frequent)), F.sequence(F.lit(0), F.lit(slots - 1))).otherwise(F.array(F.lit(0)))
    members = members.withColumn("_member_slot", F.explode(everywhere))
    return rows.join(members, (F.col(key) == F.col(member_key)) & (F.col("_slot") == F.col("_member_slot")), "left").drop("_slot", "_member_slot")


def resolve(fact: DataFrame, table: DataFrame, id_name: str, attributes: Sequence[str],
            members: int | None = None) -> DataFrame:
    """Left-join a dimension on its surrogate id and add its attributes (NULL when unmatched)."""
    dim = table.select(id_name, *attributes)
    if members is not None and members <= BROADCAST_MEMBERS:
        dim = F.broadcast(dim)
    return fact.join(dim, id_name, "left")
