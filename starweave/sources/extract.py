"""The flat visit extract: its 47 text columns and how to read the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 47 text columns of the flat visit extract, in table order.
EXTRACT_COLUMNS = (
    "visit_id", "visit_datetime", "visit_type",
    "patient_id", "patient_first_name", "patient_last_name", "patient_date_of_birth",
    "patient_gender", "patient_address_line1", "patient_address_line2", "patient_city",
    "patient_state", "patient_zip", "patient_phone", "patient_email",
    "insurance_id", "insurance_payer_name", "insurance_policy_number", "insurance_group_number",
    "insurance_plan_type",
    "billing_id", "billing_total_charge", "billing_amount_paid", "billing_date",
    "billing_payment_status",
    "doctor_name", "doctor_title", "doctor_department",
    "clinic_name", "room_number",
    "primary_diagnosis_code", "primary_diagnosis_desc",
    "secondary_diagnosis_code", "secondary_diagnosis_desc",
    "treatment_code", "treatment_desc",
    "prescription_id", "prescription_drug_name", "prescription_dosage", "prescription_frequency",
    "prescription_duration_days",
    "lab_order_id", "lab_test_code", "lab_name", "lab_result_value", "lab_result_units",
    "lab_result_date",
)

ARRIVAL_COLUMN = "ingested_at"
EXTRACT_WITH_ARRIVAL = EXTRACT_COLUMNS + (ARRIVAL_COLUMN,)

PROVIDER_KEY = ("doctor_name", "doctor_title", "doctor_department")
LOCATION_KEY = ("clinic_name", "room_number")
PRIMARY_DIAGNOSIS_KEY = ("primary_diagnosis_code", "primary_diagnosis_desc")
SECONDARY_DIAGNOSIS_KEY = ("secondary_diagnosis_code", "secondary_diagnosis_desc")
TREATMENT_KEY = ("treatment_code", "treatment_desc")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def require_columns(present: list[str], source: str) -> None:
    """Fail when an extract lacks one of its 47 columns, naming it."""
    missing = [c for c in EXTRACT_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"{source} lacks the columns: {', '.join(missing)}")


def read_visit_extract(spark: SparkSession, root: str) -> DataFrame:
    """The flat extract as delivered: 47 text columns plus ``ingested_at``, bound by name."""
    df = read_table(spark, root, "visit_extract")
    require_columns(df.columns, f"visit_extract in {root}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in EXTRACT_COLUMNS],
                     F.col(ARRIVAL_COLUMN).cast("timestamp").alias(ARRIVAL_COLUMN))


def _line_breaks(spark: SparkSession, path: str) -> tuple[bool, bool]:
    """Whether some record spans lines, and whether lines end with a carriage return.

    Where a record spans lines, some line has an odd number of quotes or a carriage return inside."""
    lines = spark.read.text(path, lineSep="\n")
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    spans = (quotes % 2 != 0) | F.rtrim(line, F.lit("\r")).contains("\r")
    first = lines.first()
    return bool(lines.where(spans).limit(1).count()), first is not None and first["value"].endswith("\r")


def read_extract_file(spark: SparkSession, path: str) -> DataFrame:
    """A flat extract from a CSV file with a header (or a folder of files with the same header).

    The 47 columns are bound by header name, whatever their order; other columns are ignored and a missing one
    fails by name. Fields come back exactly as text: quotes, commas, line breaks and outer spaces are kept, ``007``
    stays ``007``, and empty text is NULL. A file is split between tasks unless quoted fields span lines; each
    such file is read by one task, as only its start tells which line breaks end a record. If its lines end with CR LF,
    a carriage return at the very end of a record's last field is lost.
    """
    spanning, returns = _line_breaks(spark, path)
    # A given line end keeps the reader from changing line breaks inside fields.
    how = {"multiLine": True, "lineSep": "\n"} if spanning else {}
    df = spark.read.csv(path, header=True, escape='"', enforceSchema=False, **how)
    names = [c.removeprefix("\ufeff").removesuffix("\r") for c in df.columns]
    require_columns(names, path)
    by_place = df.toDF(*[f"c{i}" for i in range(len(names))])
    if spanning and returns:
        last = f"c{len(names) - 1}"
        by_place = by_place.withColumn(last, F.regexp_replace(last, r"\r\z", ""))
    return by_place.select(*[F.nullif(F.col(f"c{names.index(c)}"), F.lit("")).alias(c) for c in EXTRACT_COLUMNS])
