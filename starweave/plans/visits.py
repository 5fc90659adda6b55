"""Jobs that build the visit model's tables from a data folder holding ``visit_extract``.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the Parquet tables, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.status import DEFAULT_CUTOFF
from starweave.plans.visit_model import (build_generated_table, build_natural_table,
                                         current_visits, current_visits_for, load_extract,
                                         patient_activity, visit_star_for)
from starweave.functions.rows import all_present
from starweave.functions.sql_text import CURRENT_VISITS_SQL, PATIENT_STATUS_SQL, timestamp_sql
from starweave.sources.extract import PROVIDER_KEY


def visit_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Merge all deliveries into one current row per visit (latest arrival wins)."""
    return current_visits_for(spark, root)


def patient_status(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each patient's latest readable visit time and Active/Inactive status."""
    return patient_activity(load_extract(spark, root), cutoff)


def dim_patient(spark: SparkSession, root: str) -> DataFrame:
    """DimPatient: one row per patient id with its attributes and activity status."""
    return build_natural_table(load_extract(spark, root), "DimPatient")


def dim_insurance(spark: SparkSession, root: str) -> DataFrame:
    """DimInsurance: one row per policy id with its patient and policy attributes."""
    return build_natural_table(load_extract(spark, root), "DimInsurance")


def dim_billing(spark: SparkSession, root: str) -> DataFrame:
    """DimBilling: one row per bill id with its policy, amounts, date and status."""
    return build_natural_table(load_extract(spark, root), "DimBilling")


def dim_prescription(spark: SparkSession, root: str) -> DataFrame:
    """DimPrescription: one row per non-NULL prescription id."""
    return build_natural_table(load_extract(spark, root), "DimPrescription")


def dim_lab_order(spark: SparkSession, root: str) -> DataFrame:
    """DimLabOrder: one row per non-NULL lab order id."""
    return build_natural_table(load_extract(spark, root), "DimLabOrder")


def dim_provider(spark: SparkSession, root: str) -> DataFrame:
    """DimProvider: complete (name, title, department) triples numbered by title, department."""
    return build_generated_table(load_extract(spark, root), "DimProvider").table


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """DimLocation: complete (clinic, room) pairs numbered in clinic, room order."""
    return build_generated_table(load_extract(spark, root), "DimLocation").table


def dim_primary_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """DimPrimaryDiagnosis: complete (code, description) pairs of the primary diagnosis."""
    return build_generated_table(load_extract(spark, root), "DimPrimaryDiagnosis").table


def dim_secondary_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """DimSecondaryDiagnosis: complete pairs of the secondary diagnosis, in its own id space."""
    return build_generated_table(load_extract(spark, root), "DimSecondaryDiagnosis").table


def dim_treatment(spark: SparkSession, root: str) -> DataFrame:
    """DimTreatment: complete (code, description) pairs of the treatment."""
    return build_generated_table(load_extract(spark, root), "DimTreatment").table


def fact_visit(spark: SparkSession, root: str) -> DataFrame:
    """FactVisit: one row per visit id with five surrogate and five natural ids."""
    return visit_star_for(spark, root)["FactVisit"]


def department_status_counts(visits: DataFrame, status: DataFrame) -> DataFrame:
    """Visits per (doctor_department, patient_status), NULL forming its own group.

    A visit has a department only when its provider triple is complete. Visits are first counted
    per (patient_id, department), so the walk-in patient is one small group before the join with
    the per-patient status; the join then sees at most one row per patient and department.
    """
    dept = F.when(all_present(PROVIDER_KEY), F.col("doctor_department"))
    per_patient = visits.groupBy("patient_id", dept.alias("doctor_department")).agg(
        F.count(F.lit(1)).alias("visits"))
    joined = per_patient.join(status.select("patient_id", "patient_status"), "patient_id", "left")
    return joined.groupBy("doctor_department", "patient_status").agg(
        F.sum("visits").cast("bigint").alias("visits"))


def visits_by_department_status(spark: SparkSession, root: str) -> DataFrame:
    """Current visits per doctor department and patient activity status."""
    extract = load_extract(spark, root)
    return department_status_counts(current_visits_for(spark, root, ["patient_id", *PROVIDER_KEY]), patient_activity(extract))


# --- DuckDB statements of the results ---------------------------------------------------------------

def _natural_sql(key: str, attributes, drop_null: bool = False) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in attributes)
    where = f"WHERE {key} IS NOT NULL" if drop_null else ""
    return (f"SELECT {key}, {', '.join(attributes)} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY ingested_at DESC, {order}) AS _rn FROM visit_extract {where}) WHERE _rn = 1")


def _generated_sql(id_name: str, key, order) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in key)
    return (f"SELECT row_number() OVER (ORDER BY {', '.join(order)}) AS {id_name}, {', '.join(key)} "
            f"FROM (SELECT DISTINCT {', '.join(key)} FROM visit_extract WHERE {complete})")


def _model_sql():
    from starweave.plans.visit_model import GENERATED, NATURAL
    nat = {t: _natural_sql(d.key, d.attributes, d.drop_null_key) for t, d in NATURAL.items()}
    gen = {t: _generated_sql(d.id_name, d.business_key,
                             list(d.order_by or ()) + [c for c in d.business_key if c not in (d.order_by or ())])
           for t, d in GENERATED.items()}
    return nat, gen


_NAT, _GEN = _model_sql()

VISIT_CURRENT_STATE_SQL = CURRENT_VISITS_SQL
DIM_PATIENT_SQL = f"""
WITH p AS ({_NAT['DimPatient'].replace(', patient_status', '')}), s AS ({PATIENT_STATUS_SQL})
SELECT p.*, s.patient_status FROM p LEFT JOIN s ON p.patient_id = s.patient_id
"""
DIM_INSURANCE_SQL = _NAT["DimInsurance"]
DIM_BILLING_SQL = _NAT["DimBilling"]
DIM_PRESCRIPTION_SQL = _NAT["DimPrescription"]
DIM_LAB_ORDER_SQL = _NAT["DimLabOrder"]
DIM_PROVIDER_SQL = _GEN["DimProvider"]
DIM_LOCATION_SQL = _GEN["DimLocation"]
DIM_PRIMARY_DIAGNOSIS_SQL = _GEN["DimPrimaryDiagnosis"]
DIM_SECONDARY_DIAGNOSIS_SQL = _GEN["DimSecondaryDiagnosis"]
DIM_TREATMENT_SQL = _GEN["DimTreatment"]


def _fact_sql() -> str:
    from starweave.plans.audits import _fact_row_sql
    return f"""
WITH f AS ({_fact_row_sql()}),
loc AS ({_GEN['DimLocation']}), prov AS ({_GEN['DimProvider']}), pd AS ({_GEN['DimPrimaryDiagnosis']}),
sd AS ({_GEN['DimSecondaryDiagnosis']}), tr AS ({_GEN['DimTreatment']})
SELECT f.visit_id, f.patient_id, f.insurance_id, f.billing_id, loc.location_id, prov.provider_id,
       pd.primary_diagnosis_id, sd.secondary_diagnosis_id, tr.treatment_id, f.prescription_id, f.lab_order_id,
       {timestamp_sql('f.visit_datetime')} AS visit_date, f.visit_type
FROM f
LEFT JOIN loc ON f.clinic_name = loc.clinic_name AND f.room_number = loc.room_number
LEFT JOIN prov ON f.doctor_name = prov.doctor_name AND f.doctor_title = prov.doctor_title
             AND f.doctor_department = prov.doctor_department
LEFT JOIN pd ON f.primary_diagnosis_code = pd.primary_diagnosis_code AND f.primary_diagnosis_desc = pd.primary_diagnosis_desc
LEFT JOIN sd ON f.secondary_diagnosis_code = sd.secondary_diagnosis_code
            AND f.secondary_diagnosis_desc = sd.secondary_diagnosis_desc
LEFT JOIN tr ON f.treatment_code = tr.treatment_code AND f.treatment_desc = tr.treatment_desc
"""


FACT_VISIT_SQL = _fact_sql()

VISITS_BY_DEPARTMENT_STATUS_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}), s AS ({PATIENT_STATUS_SQL})
SELECT CASE WHEN doctor_name IS NOT NULL AND doctor_title IS NOT NULL AND doctor_department IS NOT NULL
            THEN doctor_department END AS doctor_department, s.patient_status, count(*) AS visits
FROM cur LEFT JOIN s ON cur.patient_id = s.patient_id GROUP BY ALL
"""


def department_status_from_star(star) -> DataFrame:
    """Visits per (doctor_department, patient_status) through the normalized tables: the fact's
    provider_id reaches the department and its patient_id reaches the patient's status. Both
    dimensions are joined by key; visits are first counted per (provider_id, patient_id)."""
    fact = star["FactVisit"]
    per_key = fact.groupBy("provider_id", "patient_id").agg(F.count(F.lit(1)).alias("visits"))
    provider = star["DimProvider"].select("provider_id", "doctor_department")
    if star.members.get("DimProvider", 0) <= 2_000_000:
        provider = F.broadcast(provider)
    patient = star["DimPatient"].select("patient_id", "patient_status")
    joined = per_key.join(provider, "provider_id", "left").join(patient, "patient_id", "left")
    return joined.groupBy("doctor_department", "patient_status").agg(F.sum("visits").cast("bigint").alias("visits"))


def reconstruct_from_star(star) -> DataFrame:
    """One flat row per fact row: every attribute taken from the dimension member the fact row
    reaches (natural-key dimensions through their ids, generated ones through surrogate ids); a
    missing member gives NULLs. Generated dimensions are broadcast (their sizes are known);
    natural-key dimensions grow with the data and are joined by key, with frequent and missing ids spread over tasks. The
    dimensions with few members or short rows come first, so that rows stay short while they move."""
    from starweave.operators.facts import BROADCAST_MEMBERS, frequent_ids, join_spread
    from starweave.plans.visit_model import GENERATED, NATURAL
    fact = star["FactVisit"]
    out, frequent = fact, frequent_ids(fact, [d.key for d in NATURAL.values()])
    for table, d in reversed(NATURAL.items()):
        dim = star[table].select(F.col(d.key).alias(f"_m_{d.key}"),
                                 *[F.col(a).alias(f"{table}.{a}") for a in d.attributes])
        out = join_spread(out, dim, d.key, f"_m_{d.key}", "visit_id", frequent[d.key])
    for table, d in GENERATED.items():
        dim = star[table].select(F.col(d.id_name).alias(f"_g_{d.id_name}"),
                                 *[F.col(c).alias(f"{table}.{c}") for c in d.business_key])
        if star.members.get(table, BROADCAST_MEMBERS + 1) <= BROADCAST_MEMBERS:
            dim = F.broadcast(dim)
        out = out.join(dim, out[d.id_name] == dim[f"_g_{d.id_name}"], "left")

    def attr(table: str, column: str):
        return F.col(f"`{table}.{column}`").alias(column)

    cols = [F.col("visit_id"), F.col("visit_type"), F.col("_m_patient_id").alias("patient_id"),
            *[attr("DimPatient", a) for a in NATURAL["DimPatient"].attributes if a != "patient_status"],
            F.col("_m_insurance_id").alias("insurance_id"),
            *[attr("DimInsurance", a) for a in NATURAL["DimInsurance"].attributes if a != "patient_id"],
            F.col("_m_billing_id").alias("billing_id"),
            *[attr("DimBilling", a) for a in NATURAL["DimBilling"].attributes if a != "insurance_id"],
            *[attr("DimProvider", c) for c in ("doctor_name", "doctor_title", "doctor_department")],
            *[attr("DimLocation", c) for c in ("clinic_name", "room_number")],
            *[attr("DimPrimaryDiagnosis", c) for c in GENERATED["DimPrimaryDiagnosis"].business_key],
            *[attr("DimSecondaryDiagnosis", c) for c in GENERATED["DimSecondaryDiagnosis"].business_key],
            *[attr("DimTreatment", c) for c in GENERATED["DimTreatment"].business_key],
            F.col("_m_prescription_id").alias("prescription_id"),
            *[attr("DimPrescription", a) for a in NATURAL["DimPrescription"].attributes],
            F.col("_m_lab_order_id").alias("lab_order_id"),
            *[attr("DimLabOrder", a) for a in NATURAL["DimLabOrder"].attributes],
            F.col("visit_date")]
    return out.select(*cols)


def reconstruct_flat(spark: SparkSession, root: str) -> DataFrame:
    """Join the fact back to all ten dimensions of one build to rebuild the flat visit rows."""
    from starweave.plans.visit_model import visit_star_for
    return reconstruct_from_star(visit_star_for(spark, root))


def _reconstruct_sql() -> str:
    from starweave.plans.visit_model import PATIENT_ATTRIBUTES
    nat = {k: v.replace(", patient_status", "") if k == "DimPatient" else v for k, v in _NAT.items()}
    p = ", ".join(f"p.{a}" for a in PATIENT_ATTRIBUTES)
    return f"""
WITH f AS ({FACT_VISIT_SQL}),
p AS ({nat['DimPatient']}), i AS ({nat['DimInsurance']}), b AS ({nat['DimBilling']}),
rx AS ({nat['DimPrescription']}), lab AS ({nat['DimLabOrder']}),
loc AS ({_GEN['DimLocation']}), prov AS ({_GEN['DimProvider']}), pd AS ({_GEN['DimPrimaryDiagnosis']}),
sd AS ({_GEN['DimSecondaryDiagnosis']}), tr AS ({_GEN['DimTreatment']})
SELECT f.visit_id, f.visit_type, p.patient_id, {p},
       i.insurance_id, i.insurance_payer_name, i.insurance_policy_number, i.insurance_group_number, i.insurance_plan_type,
       b.billing_id, b.billing_total_charge, b.billing_amount_paid, b.billing_date, b.billing_payment_status,
       prov.doctor_name, prov.doctor_title, prov.doctor_department, loc.clinic_name, loc.room_number,
       pd.primary_diagnosis_code, pd.primary_diagnosis_desc, sd.secondary_diagnosis_code, sd.secondary_diagnosis_desc,
       tr.treatment_code, tr.treatment_desc,
       rx.prescription_id, rx.prescription_drug_name, rx.prescription_dosage, rx.prescription_frequency,
       rx.prescription_duration_days,
       lab.lab_order_id, lab.lab_test_code, lab.lab_name, lab.lab_result_value, lab.lab_result_units, lab.lab_result_date,
       f.visit_date
FROM f LEFT JOIN p ON f.patient_id = p.patient_id LEFT JOIN i ON f.insurance_id = i.insurance_id
LEFT JOIN b ON f.billing_id = b.billing_id LEFT JOIN rx ON f.prescription_id = rx.prescription_id
LEFT JOIN lab ON f.lab_order_id = lab.lab_order_id LEFT JOIN loc ON f.location_id = loc.location_id
LEFT JOIN prov ON f.provider_id = prov.provider_id LEFT JOIN pd ON f.primary_diagnosis_id = pd.primary_diagnosis_id
LEFT JOIN sd ON f.secondary_diagnosis_id = sd.secondary_diagnosis_id LEFT JOIN tr ON f.treatment_id = tr.treatment_id
"""


RECONSTRUCT_FLAT_SQL = _reconstruct_sql()
