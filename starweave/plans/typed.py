"""The current visits as a typed warehouse table, with unreadable values set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.parse import read_date, read_money, read_number, read_timestamp, read_whole_number
from starweave.functions.sql_text import (CURRENT_VISITS_SQL, date_sql, money_sql, number_sql, timestamp_sql,
                                          whole_number_sql)
from starweave.plans.visit_model import current_visits_for
from starweave.session import written
from starweave.sources.extract import EXTRACT_WITH_ARRIVAL


def _read_finite(text):
    number = read_number(text)
    return F.when(F.abs(number) < float("inf"), number)


#: Readers of the columns that are not text, in table order.
READERS = {
    "visit_datetime": read_timestamp, "patient_date_of_birth": read_date, "billing_total_charge": read_money,
    "billing_amount_paid": read_money, "billing_date": read_date, "prescription_duration_days": read_whole_number,
    "lab_result_value": _read_finite, "lab_result_date": read_timestamp,
}


@dataclass(frozen=True)
class TypedVisits:
    """The typed table, and the values that could not be read: ``visit_id``, ``column`` and the original ``text``."""

    visits: DataFrame
    rejected: DataFrame


def load_typed(visits: DataFrame, folder: str | None = None) -> TypedVisits:
    """Write ``visits`` with real types below ``folder`` (``typed`` and ``rejected``), by default in new folders.

    A value that cannot be read, or is too large for its type, is NULL in the typed table; its column is
    named in ``rejected_columns``. The visits are read once: rejected values travel in the typed table, from which the side
    table is taken.
    """
    def rejected(name: str):
        text = F.col(name)
        return F.when((F.trim(text) != "") & READERS[name](name).isNull(), F.struct(F.lit(name).alias("column"), text.alias("text")))

    columns = [READERS[c](c).alias(c) if c in READERS else F.col(c) for c in visits.columns]
    bad = F.array_compact(F.array(*[rejected(c) for c in READERS])).alias("rejected_values")
    typed = written(visits.select(*columns, bad), "typed-visits", folder and f"{folder}/typed")
    side = typed.where(F.size("rejected_values") > 0).select("visit_id", F.explode("rejected_values").alias("r")).select("visit_id", "r.*")
    names = F.transform("rejected_values", lambda r: r["column"]).alias("rejected_columns")
    return TypedVisits(typed.select(*visits.columns, names), written(side, "rejected-values", folder and f"{folder}/rejected"))


def load_typed_visits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the current visits as a typed table and a side table of rejected values; returns the typed table."""
    return load_typed(current_visits_for(spark, root), out).visits


def _typed_sql() -> str:
    readers = {"visit_datetime": timestamp_sql, "patient_date_of_birth": date_sql, "billing_total_charge": money_sql,
               "billing_amount_paid": money_sql, "billing_date": date_sql, "prescription_duration_days": whole_number_sql,
               "lab_result_value": number_sql, "lab_result_date": timestamp_sql}
    columns = [f"{readers[c](c)} AS {c}" if c in readers else c for c in EXTRACT_WITH_ARRIVAL]
    bad = [f"CASE WHEN trim({c}, ' ') <> '' AND {read(c)} IS NULL THEN '{c}' END" for c, read in readers.items()]
    return f"SELECT {', '.join(columns)}, list_filter([{', '.join(bad)}], lambda x: x IS NOT NULL) AS rejected_columns FROM ({CURRENT_VISITS_SQL})"


# The current visits with typed columns and the names of the columns that could not be read.
LOAD_TYPED_VISITS_SQL = _typed_sql()
