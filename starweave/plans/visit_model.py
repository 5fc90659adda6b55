"""The outpatient visit model: ten dimensions and one visit fact over the flat visit extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from starweave.functions.parse import read_timestamp
from starweave.operators.dedup import latest_per_key, lone_and_repeated
from starweave.operators.status import DEFAULT_CUTOFF, activity_status
from starweave.plans.spec import (EventTime, GeneratedDimension, NaturalDimension, Star, StarModel,
                                  Status, normalize)
from starweave.session import use_utc, written
from starweave.sources.extract import (ARRIVAL_COLUMN, EXTRACT_COLUMNS, LOCATION_KEY,
                                       PRIMARY_DIAGNOSIS_KEY, PROVIDER_KEY, SECONDARY_DIAGNOSIS_KEY,
                                       TREATMENT_KEY, read_visit_extract)
from starweave.sources.stored_table import KeyedTable

PATIENT_ATTRIBUTES = ("patient_first_name", "patient_last_name", "patient_date_of_birth",
                      "patient_gender", "patient_address_line1", "patient_address_line2",
                      "patient_city", "patient_state", "patient_zip", "patient_phone", "patient_email")

VISIT_MODEL = StarModel(
    fact_table="FactVisit",
    grain="visit_id",
    natural=(
        NaturalDimension("DimPatient", "patient_id", PATIENT_ATTRIBUTES,
                         status=Status("patient_status")),
        NaturalDimension("DimInsurance", "insurance_id",
                         ("patient_id", "insurance_payer_name", "insurance_policy_number",
                          "insurance_group_number", "insurance_plan_type")),
        NaturalDimension("DimBilling", "billing_id",
                         ("insurance_id", "billing_total_charge", "billing_amount_paid",
                          "billing_date", "billing_payment_status")),
        NaturalDimension("DimPrescription", "prescription_id",
                         ("prescription_drug_name", "prescription_dosage", "prescription_frequency",
                          "prescription_duration_days"), drop_null_key=True),
        NaturalDimension("DimLabOrder", "lab_order_id",
                         ("lab_test_code", "lab_name", "lab_result_value", "lab_result_units",
                          "lab_result_date"), drop_null_key=True),
    ),
    generated=(
        GeneratedDimension("DimProvider", "provider_id", PROVIDER_KEY,
                           order_by=("doctor_title", "doctor_department", "doctor_name")),
        GeneratedDimension("DimLocation", "location_id", LOCATION_KEY),
        GeneratedDimension("DimPrimaryDiagnosis", "primary_diagnosis_id", PRIMARY_DIAGNOSIS_KEY),
        GeneratedDimension("DimSecondaryDiagnosis", "secondary_diagnosis_id", SECONDARY_DIAGNOSIS_KEY),
        GeneratedDimension("DimTreatment", "treatment_id", TREATMENT_KEY),
    ),
    fact_columns=("visit_id", "patient_id", "insurance_id", "billing_id", "location_id", "provider_id",
                  "primary_diagnosis_id", "secondary_diagnosis_id", "treatment_id", "prescription_id",
                  "lab_order_id", "visit_date", "visit_type"),
    event_time=EventTime("visit_date", "visit_datetime"),
    arrival=ARRIVAL_COLUMN,
)

# Published table name -> the dimension's surrogate id column and business key.
GENERATED = {d.table: d for d in VISIT_MODEL.generated}
NATURAL = {d.table: d for d in VISIT_MODEL.natural}


def load_extract(spark: SparkSession, root: str) -> DataFrame:
    """The flat visit extract of a data folder, in a UTC session."""
    use_utc(spark)
    return read_visit_extract(spark, root)


def current_visits(extract: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One current row per non-NULL visit_id: the latest arrival wins, exact copies collapse.

    Ties on the latest arrival go to the smallest row by the 47 text columns (NULLs last). Where rows are already brought
    together by columns that follow from visit_id, name those in ``within``: the rows then stay where they are.
    """
    rows = extract.where(F.col("visit_id").isNotNull())
    return latest_per_key(rows, [*within, "visit_id"], ARRIVAL_COLUMN, EXTRACT_COLUMNS[1:])


def current_values(extract: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``visit_id`` and these columns of ``current_visits(extract)``, without moving the other columns between tasks.

    The others only matter where a visit's latest rows arrived together and differ in these columns. Such visits are
    rare; they are picked from their whole rows. The result is written to the shared folder."""
    columns = [c for c in columns if c != "visit_id"]
    order = Window.partitionBy("visit_id").orderBy(F.col(ARRIVAL_COLUMN).desc_nulls_last())
    rows = extract.where(F.col("visit_id").isNotNull()).select("visit_id", *columns, ARRIVAL_COLUMN)
    latest = rows.withColumn("_rank", F.rank().over(order)).where("_rank = 1").select("visit_id", *columns).distinct()
    latest = written(latest.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("visit_id"))), "current-values")
    settled, open_ids = latest.where("_versions = 1").drop("_versions"), latest.where("_versions > 1").select("visit_id").distinct()
    if open_ids.isEmpty():
        return settled
    whole = current_visits(extract.join(written(open_ids, "open-visits"), "visit_id", "left_semi"))
    return settled.unionByName(written(whole.select("visit_id", *columns), "current-values"))


def visit_time(column: str = "visit_datetime", strict: bool = False):
    """The visit time text read as a UTC timestamp (NULL when unreadable, unless strict)."""
    return read_timestamp(column, strict=strict)


def patient_activity(extract: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """``(patient_id, last_visit, patient_status)`` over all rows; NULL ids form one row."""
    timed = extract.select("patient_id", visit_time().alias("visit_date"))
    return activity_status(timed, "patient_id", "visit_date", cutoff)


def build_visit_star(extract: DataFrame, partitions: int | None = None) -> Star:
    """All eleven tables of the visit model from one input."""
    return normalize(extract, VISIT_MODEL, partitions)


def build_natural_table(extract: DataFrame, table: str) -> DataFrame:
    """One natural-key dimension of the visit model, built on its own."""
    from starweave.plans.spec import build_natural
    return build_natural(extract, VISIT_MODEL, NATURAL[table])


def build_generated_table(extract: DataFrame, table: str, partitions: int | None = None):
    """One generated-key dimension of the visit model, built on its own (table and count)."""
    from starweave.plans.spec import build_generated
    return build_generated(extract, GENERATED[table], partitions)


def extract_path(root: str) -> str:
    return f"{root.rstrip('/')}/visit_extract.parquet"


def stored_visits(spark: SparkSession, folder: str, buckets: int | None = None) -> KeyedTable:
    """The stored table of current visits in ``folder``. Merge new arrivals with ``merge(rows, current_visits)``:
    a stored visit is replaced only by a later arrival."""
    schema = StructType([StructField(c, StringType()) for c in EXTRACT_COLUMNS] + [StructField(ARRIVAL_COLUMN, TimestampType())])
    return KeyedTable(spark, folder, schema, "visit_id", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))


def current_visits_for(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current-visit table of a data folder, made once per session and input snapshot.

    Reports name the ``columns`` they use: a table of few columns takes a small part of the shuffle of the whole one."""
    def build() -> DataFrame:
        if columns is not None:
            return current_values(load_extract(spark, root), sorted(set(columns)))
        lone, repeated = lone_and_repeated(load_extract(spark, root).where("visit_id IS NOT NULL"), "visit_id")
        return written(lone.unionByName(current_visits(repeated)), "current-visits")
    from starweave.plans.snapshot import reuse
    use_utc(spark)
    name = "current_visits" if columns is None else f"current_visits({','.join(sorted(set(columns)))})"
    return reuse(spark, name, [extract_path(root)], build)


def visit_star_for(spark: SparkSession, root: str) -> Star:
    """The visit star of a data folder, built once per session and input snapshot.

    Generated dimensions are numbered (and checkpointed) once; the fact is written as Parquet, as
    publication, audits and reports all read it. Natural-key dimensions stay lazy."""
    def build() -> Star:
        star = build_visit_star(load_extract(spark, root))
        star.tables["FactVisit"] = written(star.tables["FactVisit"], "fact-visit")
        return star
    from starweave.plans.snapshot import reuse
    use_utc(spark)
    return reuse(spark, "visit_star", [extract_path(root)], build)
