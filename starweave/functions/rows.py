"""Row-level comparison and ordering expressions.

Spark has three NULL rules that meet in normalization: grouping treats NULLs as equal, joins never
match them and ``!=`` returns NULL. These helpers make the rule each check needs explicit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs_both_present(left: Column, right: Column) -> Column:
    """True when both values are non-NULL and unequal (the plain ``!=`` rule, NULL read as false)."""
    return F.coalesce(left != right, F.lit(False))


def differs_null_safe(left: Column, right: Column) -> Column:
    """True when the values differ, NULL being equal only to NULL."""
    return ~left.eqNullSafe(right)


def any_of(conditions: Sequence[Column]) -> Column:
    """OR over a list of boolean columns; false for an empty list."""
    out = F.lit(False)
    for cond in conditions:
        out = out | cond
    return out


def digest(values: Column) -> Column:
    """32 bytes that stand for an array of text: equal for equal arrays only, NULL and empty text being different."""
    return F.unhex(F.sha2(F.to_json(values), 256))


def all_present(columns: Sequence[str]) -> Column:
    """True when every named column is non-NULL."""
    out = F.lit(True)
    for c in columns:
        out = out & F.col(c).isNotNull()
    return out


def fold_text(c: Column) -> Column:
    """Lower case, outer white space removed and inner runs of white space made one space."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(c), r"\s+", " ")), r"^ | $", "")
