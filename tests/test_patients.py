"""Pseudonyms and episodes. The oracle tests compare whole results. All rows are made up."""

import datetime as dt
import hashlib
import hmac

import oracle
import pytest
from conftest import extract_rows

from starweave.plans.patients import DEIDENTIFIED_VALUES_SQL, care_episodes, concurrent_prescriptions, deidentify_visits, visit_cube


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_visits_keep_patients_apart_and_linked(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    shared = deidentify_visits(spark, root, "made-up secret")
    got, want = oracle.compare(shared.drop("patient_key"), DEIDENTIFIED_VALUES_SQL, root)
    assert got == want
    ids = [r[0] for r in oracle.duck(root).execute("SELECT DISTINCT patient_id FROM visit_extract WHERE visit_id IS NOT NULL").fetchall()]
    keys = {r.patient_key for r in shared.select("patient_key").distinct().collect()}
    assert keys <= {i and hmac.new(b"made-up secret", i.encode(), hashlib.sha256).hexdigest() for i in ids}
    other = {r.patient_key for r in deidentify_visits(spark, root).select("patient_key").distinct().collect()}
    assert len(other) == len(keys) and not (other & keys) - {None}
    with pytest.raises(ValueError, match="secret"):
        deidentify_visits(spark, root, "")


def test_drugs_taken_on_the_same_days(spark, tmp_path):
    taken = [("a", "2023-12-20", "10"), ("a", "2023-12-25", "10"), ("a", "2023-12-24", "2"), ("b", "2024-01-03", "400.0"), ("c", "2024-01-04", "1"),
             ("c", "2023-12-19", "1"), ("d", "2023-12-20", "0"), ("d", "2023-12-20", "1.5"), ("e", "2400-01-01", "9" * 18)]
    extract_rows(spark, [{"visit_id": str(i), "patient_id": "p", "prescription_id": str(i), "prescription_drug_name": drug, "visit_datetime": day,
                          "prescription_duration_days": days} for i, (drug, day, days) in enumerate(taken)]).write.parquet(f"{tmp_path}/visit_extract.parquet")
    assert {tuple(r) for r in concurrent_prescriptions(spark, str(tmp_path)).collect()} == {("a", "b", 1, 1), ("b", "c", 1, 1)}


def test_episodes_end_after_the_gap(spark, tmp_path):
    times = ["2023-01-01 10:00:00", "2023-01-01 23:00:00", "2023-01-03 23:00:00", "2023-01-05 23:00:01", "2023-01-05 23:00:01"]
    extract_rows(spark, [{"visit_id": str(i), "patient_id": "p", "primary_diagnosis_code": "D", "visit_datetime": t, "billing_total_charge": "1.10"}
                         for i, t in enumerate(times)]).write.parquet(f"{tmp_path}/visit_extract.parquet")
    found = care_episodes(spark, str(tmp_path), dt.timedelta(days=2)).orderBy("started").collect()
    assert [(str(r.started), str(r.ended), r.visits, str(r.billed), str(r.paid)) for r in found] == [
        (times[0], times[2], 3, "3.30", "0.00"), (times[3], times[4], 2, "2.20", "0.00")]
    with pytest.raises(ValueError, match="day"):
        care_episodes(spark, str(tmp_path), dt.timedelta(hours=1))


def test_cube_repeats_rows_within_their_task(spark, tmp_path):
    """Subtotals by patient are made where the patient's rows are; only finished subtotals move. One made-up visit."""
    extract_rows(spark, [{"visit_id": "v", "patient_id": "p"}]).write.parquet(f"{tmp_path}/visit_extract.parquet")
    plan = visit_cube(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 3 and not any("grouped_by" in m and "patient_id" in m for m in moves)
