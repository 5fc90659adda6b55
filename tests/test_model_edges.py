"""Edge cases of the visit model on small made-up extracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import extract_rows
from starweave.plans.visit_model import VISIT_MODEL, build_visit_star, current_visits, patient_activity

# All rows below are invented for the tests.
PROVIDER = {"doctor_name": "Lee", "doctor_title": "MD", "doctor_department": "Cardiology"}
ROOM = {"clinic_name": "North", "room_number": "100"}
DIAG = {"primary_diagnosis_code": "D1", "primary_diagnosis_desc": "Flu", "treatment_code": "T1", "treatment_desc": "Rest"}


def visit(vid, **kw):
    row = {"visit_id": vid, "patient_id": "P1", "visit_datetime": "2023-05-01 10:00:00", **PROVIDER, **ROOM, **DIAG}
    row.update(kw)
    return row


def counts(star):
    return {name: star[name].count() for name in VISIT_MODEL.table_names}


def test_status_cutoff_is_midnight_and_null_times_are_active(spark):
    df = extract_rows(spark, [
        visit("v1", patient_id="A", visit_datetime="2021-12-31 00:00:00"),
        visit("v2", patient_id="B", visit_datetime="2021-12-31 00:00:00.000001"),
        visit("v3", patient_id="C", visit_datetime="nope"),
        visit("v4", patient_id="C", visit_datetime=None),
        visit("v5", patient_id=None, visit_datetime="2020-01-01"),
    ])
    got = {r.patient_id: r.patient_status for r in patient_activity(df).collect()}
    assert got == {"A": "Inactive", "B": "Active", "C": "Active", None: "Inactive"}
    dim = {r.patient_id: r.patient_status for r in build_visit_star(df)["DimPatient"].collect()}
    assert dim[None] is None and dim["A"] == "Inactive"


def test_null_ids_collapse_or_drop_per_table(spark):
    df = extract_rows(spark, [visit(None, patient_id=None), visit(None, patient_id=None, prescription_id=None)])
    c = counts(build_visit_star(df))
    assert c["DimPatient"] == 1 and c["DimInsurance"] == 1 and c["DimBilling"] == 1 and c["FactVisit"] == 1
    assert c["DimPrescription"] == 0 and c["DimLabOrder"] == 0


def test_incomplete_key_has_no_member_and_visit_is_kept(spark):
    df = extract_rows(spark, [visit("v1", doctor_title=None), visit("v2", doctor_name="lee"), visit("v3")])
    star = build_visit_star(df)
    assert star["DimProvider"].count() == 2
    fact = {r.visit_id: r.provider_id for r in star["FactVisit"].collect()}
    assert fact["v1"] is None and fact["v2"] is not None and fact["v2"] != fact["v3"]


def test_secondary_only_code_stays_in_its_own_dimension(spark):
    df = extract_rows(spark, [visit("v1", secondary_diagnosis_code="D9", secondary_diagnosis_desc="Rare")])
    star = build_visit_star(df)
    assert [r.primary_diagnosis_code for r in star["DimPrimaryDiagnosis"].collect()] == ["D1"]
    assert [r.secondary_diagnosis_code for r in star["DimSecondaryDiagnosis"].collect()] == ["D9"]


def test_unreadable_time_gives_null_visit_date(spark):
    df = extract_rows(spark, [visit("v1", visit_datetime="nope")])
    assert build_visit_star(df)["FactVisit"].first().visit_date is None


def test_ids_do_not_depend_on_partitioning_or_order(spark, sf001):
    from starweave.plans.visit_model import load_extract
    ex = load_extract(spark, sf001)
    a = build_visit_star(ex, partitions=1)
    b = build_visit_star(ex.orderBy(F.rand(7)).repartition(13), partitions=13)
    for name in ("DimProvider", "DimLocation", "DimPrimaryDiagnosis", "DimSecondaryDiagnosis", "DimTreatment", "FactVisit"):
        assert sorted(map(tuple, a[name].collect()), key=repr) == sorted(map(tuple, b[name].collect()), key=repr), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keys_are_dense_and_fact_ids_exist(spark, data_dir, folder):
    from starweave.plans.visit_model import GENERATED, load_extract
    star = build_visit_star(load_extract(spark, f"{data_dir}/{folder}"))
    fact = star["FactVisit"]
    for table, d in GENERATED.items():
        ids = sorted(r[0] for r in star[table].select(d.id_name).collect())
        assert ids == list(range(1, len(ids) + 1)), table
        joined = fact.where(F.col(d.id_name).isNotNull()).join(star[table], d.id_name, "left_anti")
        assert joined.count() == 0, table


def test_reconstruct_flat_rebuilds_clean_rows(spark):
    from starweave.plans.visits import reconstruct_from_star
    from starweave.sources.extract import EXTRACT_COLUMNS
    full = {c: f"{c[:3]}-x" for c in EXTRACT_COLUMNS}
    rows = [dict(full, visit_id="v1", patient_id="P1", insurance_id="I1", billing_id="B1", prescription_id="R1",
                 lab_order_id="L1", visit_datetime="2023-05-01 10:00:00"),
            dict(full, visit_id="v2", patient_id="P2", insurance_id="I2", billing_id="B2", prescription_id="R2",
                 lab_order_id="L2", visit_datetime="2023-05-02 11:00:00", clinic_name="South")]
    df = extract_rows(spark, rows)
    flat = reconstruct_from_star(build_visit_star(df))
    cols = [c for c in flat.columns if c != "visit_date"]
    got = sorted(tuple(r) for r in flat.select(*cols).collect())
    want = sorted(tuple(r[c] for c in cols) for r in rows)
    assert got == want
    assert [r.visit_date for r in flat.orderBy("visit_id").collect()] == [dt.datetime(2023, 5, 1, 10), dt.datetime(2023, 5, 2, 11)]
    lost = reconstruct_from_star(build_visit_star(extract_rows(spark, [dict(rows[0], room_number=None)]))).first()
    assert lost.clinic_name is None and lost.room_number is None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_department_status_counts_every_visit_once(spark, data_dir, folder):
    from starweave.plans.visits import visits_by_department_status
    from starweave.plans.visit_model import load_extract
    root = f"{data_dir}/{folder}"
    total = sum(r.visits for r in visits_by_department_status(spark, root).collect())
    assert total == load_extract(spark, root).where(F.col("visit_id").isNotNull()).select("visit_id").distinct().count()
