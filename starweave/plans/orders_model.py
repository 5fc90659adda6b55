"""A second model over the shared orders, customers and nations: nothing depends on visits.

Each order joined to its customer and nation is one flat row. The model has a customer dimension
keyed by c_custkey with an activity status from the latest order date, an order-profile dimension
numbering (o_orderstatus, o_orderpriority) pairs, and an order fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.plans.spec import (EventTime, GeneratedDimension, NaturalDimension, Star, StarModel,
                                  Status, model_from_dict, model_to_dict, normalize, row_counts)
from starweave.plans.visit_model import VISIT_MODEL, load_extract
from starweave.session import use_utc, work_folder
from starweave.sources.extract import read_table

ORDERS_MODEL = StarModel(
    fact_table="FactOrder",
    grain="o_orderkey",
    natural=(NaturalDimension("DimCustomer", "c_custkey", ("c_name", "c_nationkey", "n_name", "c_mktsegment"),
                              drop_null_key=True,
                              status=Status("customer_status", "last_order", "1996-12-31 00:00:00")),),
    generated=(GeneratedDimension("DimOrderProfile", "order_profile_id", ("o_orderstatus", "o_orderpriority")),),
    fact_columns=("o_orderkey", "o_custkey", "order_profile_id", "o_orderdate", "o_totalprice"),
    event_time=EventTime("order_time", "o_orderdate", parse=False),
)


def flat_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its customer and that customer's nation; orders without a customer kept."""
    use_utc(spark)
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice",
                                                      "o_orderdate", "o_orderpriority")
    customer = read_table(spark, root, "customer").select("c_custkey", "c_name", "c_nationkey", "c_mktsegment")
    nation = read_table(spark, root, "nation").select("n_nationkey", "n_name")
    flat = orders.join(customer, orders.o_custkey == customer.c_custkey, "left")
    return flat.join(nation, flat.c_nationkey == nation.n_nationkey, "left").drop("n_nationkey")


def resolved_orders(star: Star) -> DataFrame:
    """The order fact with customer status and nation name resolved (NULL when missing)."""
    customer = star["DimCustomer"].select(F.col("c_custkey").alias("o_custkey"), "customer_status", "n_name")
    fact = star["FactOrder"].join(customer, "o_custkey", "left")
    return fact.select("o_orderkey", "o_custkey", "order_profile_id", "customer_status", "n_name",
                       "o_orderdate", "o_totalprice")


def normalize_orders_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalize the orders model, write its three tables as Parquet and return the resolved fact."""
    star = normalize(flat_orders(spark, root), ORDERS_MODEL)
    target = out or work_folder(spark, "orders_model")
    for name in ORDERS_MODEL.table_names:
        star[name].write.mode("overwrite").parquet(f"{target}/{name}")
    return resolved_orders(star)


NORMALIZE_ORDERS_MODEL_SQL = """
WITH flat AS (SELECT o.*, c.c_custkey, n.n_name FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
              LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey),
st AS (SELECT c_custkey, CASE WHEN max(o_orderdate) <= TIMESTAMP '1996-12-31 00:00:00' THEN 'Inactive' ELSE 'Active' END
              AS customer_status FROM flat WHERE c_custkey IS NOT NULL GROUP BY c_custkey),
prof AS (SELECT row_number() OVER (ORDER BY o_orderstatus, o_orderpriority) AS order_profile_id, o_orderstatus, o_orderpriority
         FROM (SELECT DISTINCT o_orderstatus, o_orderpriority FROM orders
               WHERE o_orderstatus IS NOT NULL AND o_orderpriority IS NOT NULL))
SELECT f.o_orderkey, f.o_custkey, prof.order_profile_id, st.customer_status,
       CASE WHEN f.c_custkey IS NOT NULL THEN f.n_name END AS n_name, f.o_orderdate, f.o_totalprice
FROM flat f LEFT JOIN prof ON f.o_orderstatus = prof.o_orderstatus AND f.o_orderpriority = prof.o_orderpriority
LEFT JOIN st ON f.o_custkey = st.c_custkey
"""


def normalize_by_spec(spark: SparkSession, root: str, spec: dict | None = None) -> DataFrame:
    """Normalize the visit extract by a model given as plain data; returns each table's row count.

    By default the spec is the visit model's own plain-data form, so the result equals the row
    counts of the whole run.
    """
    model = model_from_dict(spec or model_to_dict(VISIT_MODEL))
    return row_counts(normalize(load_extract(spark, root), model))


NORMALIZE_BY_SPEC_SQL = """
SELECT 'DimPatient' AS table_name, count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS row_count FROM visit_extract
UNION ALL SELECT 'DimInsurance', count(DISTINCT insurance_id) + max(CASE WHEN insurance_id IS NULL THEN 1 ELSE 0 END) FROM visit_extract
UNION ALL SELECT 'DimBilling', count(DISTINCT billing_id) + max(CASE WHEN billing_id IS NULL THEN 1 ELSE 0 END) FROM visit_extract
UNION ALL SELECT 'DimPrescription', count(DISTINCT prescription_id) FROM visit_extract
UNION ALL SELECT 'DimLabOrder', count(DISTINCT lab_order_id) FROM visit_extract
UNION ALL SELECT 'DimProvider', count(*) FROM (SELECT DISTINCT doctor_name, doctor_title, doctor_department FROM visit_extract
  WHERE doctor_name IS NOT NULL AND doctor_title IS NOT NULL AND doctor_department IS NOT NULL)
UNION ALL SELECT 'DimLocation', count(*) FROM (SELECT DISTINCT clinic_name, room_number FROM visit_extract
  WHERE clinic_name IS NOT NULL AND room_number IS NOT NULL)
UNION ALL SELECT 'DimPrimaryDiagnosis', count(*) FROM (SELECT DISTINCT primary_diagnosis_code, primary_diagnosis_desc
  FROM visit_extract WHERE primary_diagnosis_code IS NOT NULL AND primary_diagnosis_desc IS NOT NULL)
UNION ALL SELECT 'DimSecondaryDiagnosis', count(*) FROM (SELECT DISTINCT secondary_diagnosis_code, secondary_diagnosis_desc
  FROM visit_extract WHERE secondary_diagnosis_code IS NOT NULL AND secondary_diagnosis_desc IS NOT NULL)
UNION ALL SELECT 'DimTreatment', count(*) FROM (SELECT DISTINCT treatment_code, treatment_desc FROM visit_extract
  WHERE treatment_code IS NOT NULL AND treatment_desc IS NOT NULL)
UNION ALL SELECT 'FactVisit', count(DISTINCT visit_id) + max(CASE WHEN visit_id IS NULL THEN 1 ELSE 0 END) FROM visit_extract
"""
