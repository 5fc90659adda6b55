"""Publication as whole runs, the runs' reports, and typed visits. All extract rows are made up."""

import csv

import pytest
from conftest import extract_rows
from pyspark.sql import functions as F
from starweave.plans.typed import load_typed


def tables(spark, run):
    """Two tables of one run; every value names it."""
    return {"A": spark.range(50).select(F.lit(run).alias("run")), "B": spark.range(3).select(F.lit(run).alias("run"))}


ROWS = [
    {"visit_id": "1", "patient_id": "p", "patient_address_line1": "one\nstreet\r\nline", "clinic_name": 'say "c, d"', "room_number": "7"},
    {"visit_id": "2", "patient_id": "q", "patient_address_line1": "back\\slash\\", "clinic_name": "c", "room_number": " 7"},
    {"visit_id": "2", "patient_id": "q", "clinic_name": "other", "room_number": "8"},
]


def test_typed_visits_set_unreadable_values_aside(spark, tmp_path):
    rows = [{"visit_id": "a", "visit_datetime": "2023-01-02 03:04:05.678901", "billing_total_charge": " 12.5 ", "prescription_duration_days": "19.0",
             "lab_result_value": "1e3", "patient_date_of_birth": "2020-02-30", "billing_date": "  "},
            {"visit_id": "b", "visit_datetime": "TBD", "billing_total_charge": "9" * 30, "prescription_duration_days": "19.5", "lab_result_value": "1e999"}]
    out = load_typed(extract_rows(spark, rows), str(tmp_path))
    a, b = out.visits.orderBy("visit_id").collect()
    assert (str(a.visit_datetime), float(a.billing_total_charge), a.prescription_duration_days, a.lab_result_value) == ("2023-01-02 03:04:05.678901", 12.5, 19, 1000.0)
    assert a.rejected_columns == ["patient_date_of_birth"]
    assert b.rejected_columns == ["visit_datetime", "billing_total_charge", "prescription_duration_days", "lab_result_value"]
    side = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert side == {("a", "patient_date_of_birth", "2020-02-30"), ("b", "visit_datetime", "TBD"), ("b", "billing_total_charge", "9" * 30),
                    ("b", "prescription_duration_days", "19.5"), ("b", "lab_result_value", "1e999")}
