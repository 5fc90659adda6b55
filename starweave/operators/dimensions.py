"""Dimensions: on an existing natural key, or on a generated surrogate key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.rows import all_present
from starweave.operators.dedup import first_row_per_key, lone_and_repeated
from starweave.operators.keys import Numbered, dense_key


def natural_dimension(df: DataFrame, key: str, attributes: Sequence[str],
                      drop_null_key: bool = False, arrival: str | None = None, few_repeats: bool = False) -> DataFrame:
    """One row per distinct ``key`` with its attributes taken together from one source row.

    The survivor is the latest-arrived row when an ``arrival`` time column is given, then the first
    in attribute order (ascending, NULLs last), so values are never mixed across rows and the result
    is the same on every run. A NULL key forms one row unless ``drop_null_key``. With ``few_repeats`` most keys are taken to
    have one row, and such rows stay where they are; the result is the same.
    """
    attributes = list(attributes)
    rows = df.select(key, *attributes, *([arrival] if arrival else []))
    if drop_null_key:
        rows = rows.where(F.col(key).isNotNull())
    if few_repeats:
        lone, repeated = lone_and_repeated(rows, key)
        return lone.select(key, *attributes).unionByName(natural_dimension(repeated, key, attributes, arrival=arrival))
    if not arrival:
        return first_row_per_key(rows, [key])
    picked = first_row_per_key(rows, [key], order_by=[arrival, *attributes], descending=[arrival])
    return picked.select(key, *attributes)


def surrogate_dimension(df: DataFrame, business_key: Sequence[str], id_name: str,
                        order_by: Sequence[str] | None = None, partitions: int | None = None) -> Numbered:
    """Number each distinct business key with no NULL part 1..N.

    Keys follow ascending ``order_by`` (then the remaining key columns), compared as text by code
    point. A key with a NULL part gets no member. The id is the first column.
    """
    business_key = list(business_key)
    members = df.select(*business_key).where(all_present(business_key))
    return dense_key(members, list(order_by or business_key), id_name, partitions)
