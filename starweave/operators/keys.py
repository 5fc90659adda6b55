"""Dense surrogate keys: number distinct members 1..N in a total order, at any scale.

A global ``row_number()`` moves the whole dimension into one task. Instead the members are
range-partitioned on the order columns and sorted within each partition, then written to the
shared checkpoint folder (which fixes the sampled range bounds, so every later read sees the same
partitions). One small job counts the rows of each partition; a member's key is the number of rows
in earlier partitions plus its position in its own partition. Only one count per partition reaches
the driver, so the driver's work grows with the partition count, never with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import checkpoint_root

# Members per range partition the numbering aims for.
MEMBERS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class Numbered:
    """A numbered member table, its exact member count and the count per group (if grouped)."""

    table: DataFrame
    members: int
    group_members: dict = field(default_factory=dict)


def _partitions_for(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_key(members: DataFrame, order_by: Sequence[str], id_name: str,
              partitions: int | None = None, group: str | None = None) -> Numbered:
    """Number the distinct rows of ``members`` 1..N in ascending ``order_by`` order (NULLs last).

    Ties among equal ``order_by`` values are broken by the remaining columns, so the order is total
    and the result is the same at any partition count and input order. With ``group`` (a non-NULL
    text column) numbering restarts at 1 for each group value, so several dimensions can be
    numbered in one pass. The key is the first output column.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    order_by = list(order_by)
    columns = list(members.columns)
    lead = [group] if group else []
    rest = [c for c in columns if c not in order_by and c not in lead]
    total_order = [F.col(c).asc_nulls_last() for c in lead + order_by + rest]
    ranged = (members.distinct()
              .repartitionByRange(_partitions_for(members, partitions), *total_order)
              .sortWithinPartitions(*total_order)
              .checkpoint(eager=True))
    pid = F.spark_partition_id()
    tag = F.col(group) if group else F.lit("")
    counts = ranged.groupBy(pid.alias("p"), tag.alias("g")).count().collect()
    if not counts:
        empty = ranged.select(F.lit(None).cast("bigint").alias(id_name), *columns)
        return Numbered(empty, 0, {})
    # base[(p, g)] = rows of group g in partitions before p, minus rows of smaller groups in p
    # (which precede g's block inside p): id = base + position in partition + 1.
    by_partition, totals = {}, {}
    for r in counts:
        by_partition.setdefault(r["p"], []).append((r["g"], r["count"]))
    base = {}
    for p in sorted(by_partition):
        before_in_p = 0
        for g, n in sorted(by_partition[p]):
            base[f"{p}|{g}"] = totals.get(g, 0) - before_in_p
            totals[g] = totals.get(g, 0) + n
            before_in_p += n
    entries = []
    for k, v in base.items():
        entries += [F.lit(k), F.lit(v).cast("bigint")]
    lookup = F.element_at(F.create_map(*entries), F.concat(pid.cast("string"), F.lit("|"), tag))
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    numbered = ranged.select((lookup + position + 1).alias(id_name), *columns)
    return Numbered(numbered, sum(totals.values()), totals if group else {})


def extend_keys(existing: DataFrame, candidates: DataFrame, key_columns: Sequence[str], id_name: str,
                partitions: int | None = None) -> Numbered:
    """Keep the ids of ``existing`` members and number new members after the greatest one.

    ``candidates`` holds business keys; those not yet in ``existing`` are numbered in ascending
    key order starting at max(existing id) + 1. Existing ids never change.
    """
    key_columns = list(key_columns)
    new = candidates.select(*key_columns).distinct().join(existing.select(*key_columns), key_columns,
                                                           "left_anti")
    start = existing.agg(F.max(id_name)).collect()[0][0] or 0
    numbered = dense_key(new, key_columns, id_name, partitions)
    extended = numbered.table.select((F.col(id_name) + F.lit(start)).alias(id_name), *key_columns)
    existing_count = existing.count()
    return Numbered(existing.select(id_name, *key_columns).unionByName(extended),
                    existing_count + numbered.members)
