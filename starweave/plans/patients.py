"""Jobs that follow patients and their bills over time, and prepare visits for sharing and dashboards.

A walk-in placeholder holds about a tenth of all visits. So rows are first reduced to what a job needs of them (a
patient's months, codes or days), and only then brought together by patient.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.parse import micros_between, month_start, read_date, read_money, read_timestamp, read_whole_number
from starweave.functions.rows import all_present, differs_null_safe
from starweave.functions.sql_text import CURRENT_VISITS_SQL, date_sql, money_sql, timestamp_sql, whole_number_sql
from starweave.plans.visit_model import current_visits_for, load_extract
from starweave.sources.extract import PROVIDER_KEY

DAY = 86_400_000_000
_VT, _BILLED, _PAID = timestamp_sql("visit_datetime"), money_sql("billing_total_charge"), money_sql("billing_amount_paid")


def _total(amount: str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(18,2)")


# --- bills -------------------------------------------------------------------------------------------

def payment_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """How often re-sent bills changed from one payment status to another, and the mean days from the start of the one to the other."""
    status, sent = "billing_payment_status", "ingested_at"
    rows = load_extract(spark, root).where(F.col("billing_id").isNotNull()).select("billing_id", sent, status).distinct()
    order = Window.partitionBy("billing_id").orderBy(sent, F.col(status).asc_nulls_last())
    row = F.row_number().over(order)
    stays = rows.withColumn("begins", (row == 1) | differs_null_safe(F.col(status), F.lag(status).over(order))).where("begins")
    changes = stays.select("billing_id", F.lag(status).over(order).alias("from_status"), F.col(status).alias("to_status"),
                           micros_between(F.lag(sent).over(order), sent).alias("micros"), row.alias("stay")).where("stay > 1")
    return changes.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("billing_id").alias("bills"), (F.avg("micros") / DAY).alias("mean_days"))


PAYMENT_STATUS_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT billing_id, ingested_at AS t, billing_payment_status AS s FROM visit_extract WHERE billing_id IS NOT NULL),
m AS (SELECT *, row_number() OVER w AS n, lag(s) OVER w AS p FROM r WINDOW w AS (PARTITION BY billing_id ORDER BY t, s NULLS LAST)),
c AS (SELECT billing_id, s AS to_status, lag(s) OVER w AS from_status, epoch_us(t) - lag(epoch_us(t)) OVER w AS us
      FROM m WHERE n = 1 OR s IS DISTINCT FROM p WINDOW w AS (PARTITION BY billing_id ORDER BY t, s NULLS LAST))
SELECT from_status, to_status, count(*) AS changes, count(DISTINCT billing_id) AS bills, avg(us) / 86400000000 AS mean_days
FROM c WHERE us IS NOT NULL GROUP BY ALL
"""


# --- patients over months and diagnoses --------------------------------------------------------------

def patient_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Patients by the month of their first visit, and how many of them visit again each month after it."""
    visits = current_visits_for(spark, root, ["patient_id", "visit_datetime"]).select("patient_id", month_start(read_timestamp("visit_datetime")).alias("month"))
    months = visits.dropna().distinct().withColumn("cohort", F.min("month").over(Window.partitionBy("patient_id")))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = months.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("patients"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("patients"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("patients") / F.col("cohort_size"))


PATIENT_RETENTION_COHORTS_SQL = f"""
WITH v AS (SELECT DISTINCT patient_id, CAST(date_trunc('month', {_VT}) AS DATE) AS m FROM ({CURRENT_VISITS_SQL})
           WHERE patient_id IS NOT NULL AND {_VT} IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY patient_id) AS cohort FROM v),
s AS (SELECT cohort, count(DISTINCT patient_id) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, m) AS INT) AS months_since, count(*) AS patients, cohort_size, count(*) / cohort_size AS share
FROM c JOIN s USING (cohort) GROUP BY cohort, m, cohort_size
"""


def comorbidity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis codes that the same patients have, and how much more often than by chance.

    Each patient and code is one row before pairs are formed, so a patient gives at most the pairs of the code list."""
    visits = current_visits_for(spark, root, ["patient_id", "primary_diagnosis_code", "secondary_diagnosis_code"]).where(F.col("patient_id").isNotNull())
    has = visits.select("patient_id", F.explode(F.array("primary_diagnosis_code", "secondary_diagnosis_code")).alias("code")).dropna().distinct()
    patients = has.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    pairs = (has.withColumnRenamed("code", "code_a").join(has.withColumnRenamed("code", "code_b"), "patient_id").where("code_a < code_b")
             .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("patients_both")))
    everyone = has.agg(F.count_distinct("patient_id").alias("all_patients"))
    counted = (pairs.join(patients.toDF("code_a", "patients_a"), "code_a").join(patients.toDF("code_b", "patients_b"), "code_b")
               .join(F.broadcast(everyone)))
    lift = F.col("patients_both") * F.col("all_patients") / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return counted.select("code_a", "code_b", "patients_a", "patients_b", "patients_both", lift.alias("lift"))


COMORBIDITY_PAIRS_SQL = f"""
WITH v AS ({CURRENT_VISITS_SQL}),
h AS (SELECT patient_id, primary_diagnosis_code AS code FROM v UNION SELECT patient_id, secondary_diagnosis_code FROM v),
k AS (SELECT * FROM h WHERE patient_id IS NOT NULL AND code IS NOT NULL), n AS (SELECT code, count(*) AS n FROM k GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, any_value(na.n) AS patients_a, any_value(nb.n) AS patients_b, count(*) AS patients_both,
       count(*) * (SELECT count(DISTINCT patient_id) FROM k) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM k a JOIN k b ON a.patient_id = b.patient_id AND a.code < b.code JOIN n na ON na.code = a.code JOIN n nb ON nb.code = b.code
GROUP BY a.code, b.code
"""


def care_episodes(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """Each patient's visits for the same diagnosis as episodes; a visit more than ``gap`` after the last one begins a new one.

    Visits of one day always belong together, as a gap is a day at least. So they are summed first, and the longest history to
    put in order is one row a day."""
    if gap < dt.timedelta(days=1):
        raise ValueError("the gap between episodes must be a day at least")
    who = ["patient_id", "primary_diagnosis_code"]
    visits = current_visits_for(spark, root, [*who, "visit_datetime", "billing_total_charge", "billing_amount_paid"]).select(
        *who, read_timestamp("visit_datetime").alias("t"), read_money("billing_total_charge").alias("billed"), read_money("billing_amount_paid").alias("paid"))
    days = visits.where(all_present([*who, "t"])).groupBy(*who, F.to_date("t").alias("day")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("visits"), F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
    order = Window.partitionBy(*who).orderBy("day")
    begins = F.coalesce(micros_between(F.lag("last").over(order), "first") > int(gap / dt.timedelta(microseconds=1)), F.lit(True))
    episodes = days.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(order))
    return episodes.groupBy(*who, "episode").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("visits").alias("visits"),
        _total("billed").alias("billed"), _total("paid").alias("paid")).drop("episode")


CARE_EPISODES_SQL = f"""
WITH v AS (SELECT patient_id, primary_diagnosis_code, visit_id, {_VT} AS t, {_BILLED} AS b, {_PAID} AS p FROM ({CURRENT_VISITS_SQL})
           WHERE patient_id IS NOT NULL AND primary_diagnosis_code IS NOT NULL AND {_VT} IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 90 DAY THEN 0 ELSE 1 END AS n FROM v
      WINDOW w AS (PARTITION BY patient_id, primary_diagnosis_code ORDER BY t, visit_id)),
e AS (SELECT *, sum(n) OVER (PARTITION BY patient_id, primary_diagnosis_code ORDER BY t, visit_id) AS episode FROM g)
SELECT patient_id, primary_diagnosis_code, min(t) AS started, max(t) AS ended, count(*) AS visits,
       coalesce(sum(b), 0) AS billed, coalesce(sum(p), 0) AS paid FROM e GROUP BY patient_id, primary_diagnosis_code, episode
"""


#: Days after which any period ends, from about the year 0 to the year 9999.
LONGEST_PERIOD = 3_652_059
#: Days of the stretches in which periods of a patient are compared.
STRETCH_DAYS = 366


def concurrent_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    """Drugs that the same patients take on the same days: how many patients, and on how many days in all.

    A patient's periods of one drug are merged first, so each day counts once and no period is unrolled into days. Then
    periods meet within one patient and stretch of time only."""
    day, days = F.unix_date(F.to_date(read_timestamp("visit_datetime"))), read_whole_number("prescription_duration_days")
    ids = ["patient_id", "prescription_drug_name"]
    visits = current_visits_for(spark, root, [*ids, "prescription_id", "visit_datetime", "prescription_duration_days"]).where(all_present([*ids, "prescription_id"])).select(*ids, day.alias("first"), days.alias("days"))
    taken = visits.where("first IS NOT NULL AND days >= 1").groupBy(*ids, "first").agg(
        (F.col("first") + F.least(F.max("days"), F.lit(LONGEST_PERIOD)) - 1).alias("last"))
    order = Window.partitionBy(*ids).orderBy("first")
    begins = F.coalesce(F.col("first") > F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    periods = (taken.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(order))
               .groupBy(*ids, "period").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    stretch = F.explode(F.sequence(F.floor(F.col("first") / STRETCH_DAYS), F.floor(F.col("last") / STRETCH_DAYS)))
    parts = periods.select(*ids, "first", "last", stretch.alias("stretch")).select(
        "patient_id", "stretch", F.col("prescription_drug_name").alias("drug"), F.greatest("first", F.col("stretch") * STRETCH_DAYS).alias("first"),
        F.least("last", (F.col("stretch") + 1) * STRETCH_DAYS - 1).alias("last"))
    a, b = (parts.toDF("patient_id", "stretch", f"drug_{x}", f"first_{x}", f"last_{x}") for x in "ab")
    both = a.join(b, ["patient_id", "stretch"]).where("drug_a < drug_b AND first_a <= last_b AND first_b <= last_a")
    shared = F.least("last_a", "last_b") - F.greatest("first_a", "first_b") + 1
    return (both.groupBy("drug_a", "drug_b", "patient_id").agg(F.sum(shared).alias("days"))
            .groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("patients"), F.sum("days").alias("patient_days")))


CONCURRENT_PRESCRIPTIONS_SQL = f"""
WITH v AS (SELECT patient_id, prescription_drug_name AS drug, CAST({_VT} AS DATE) AS d, {whole_number_sql('prescription_duration_days')} AS n
           FROM ({CURRENT_VISITS_SQL}) WHERE patient_id IS NOT NULL AND prescription_id IS NOT NULL AND prescription_drug_name IS NOT NULL),
t AS (SELECT DISTINCT patient_id, drug, d + CAST(unnest(range(n)) AS INT) AS d FROM v WHERE d IS NOT NULL AND n >= 1)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(DISTINCT a.patient_id) AS patients, count(*) AS patient_days
FROM t a JOIN t b ON a.patient_id = b.patient_id AND a.d = b.d AND a.drug < b.drug GROUP BY a.drug, b.drug
"""


# --- sharing and dashboards --------------------------------------------------------------------------

def pseudonym(id: str, secret: str) -> Column:
    """A key for an id that only the holder of ``secret`` can work out (HMAC-SHA256); NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(id).cast("binary")), 256))), 256)


SHARED_COLUMNS = ("patient_gender", "patient_state", "insurance_plan_type", "visit_type", "doctor_department", "primary_diagnosis_code",
                  "secondary_diagnosis_code", "treatment_code", "prescription_drug_name", "prescription_dosage", "lab_test_code",
                  "lab_result_value", "lab_result_units")


def deidentify_visits(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The current visits without direct identifiers: patients under pseudonyms, dates reduced to years.

    Keep the ``secret`` to get the same pseudonyms again. Without one, a new secret is drawn and forgotten."""
    if secret == "":
        raise ValueError("an empty secret protects nothing")
    first, rest = SHARED_COLUMNS[:3], SHARED_COLUMNS[3:]
    return current_visits_for(spark, root, ["patient_id", "patient_date_of_birth", "visit_datetime", *SHARED_COLUMNS]).select(
        pseudonym("patient_id", secret or secrets.token_hex(32)).alias("patient_key"), F.year(read_date("patient_date_of_birth")).alias("birth_year"),
        *first, F.year(read_timestamp("visit_datetime")).alias("visit_year"), *rest)


# All columns but the pseudonym.
DEIDENTIFIED_VALUES_SQL = f"""
SELECT CAST(year({date_sql('patient_date_of_birth')}) AS INT) AS birth_year, {', '.join(SHARED_COLUMNS[:3])},
       CAST(year({_VT}) AS INT) AS visit_year, {', '.join(SHARED_COLUMNS[3:])} FROM ({CURRENT_VISITS_SQL})
"""

CUBE = ("clinic_name", "doctor_department", "insurance_payer_name", "month")


def visit_cube(spark: SparkSession, root: str) -> DataFrame:
    """Visits, patients and money for every combination of clinic, department, payer and month, with all subtotals.

    Visits are summed by all four and the patient first; subtotals are made from those sums, with a patient counted once each.
    The sums are dealt by patient before they are repeated for the 16 kinds of subtotals, so the repeated rows stay in their
    task. As they take 16 times the room there, more and smaller tasks than usual hold them."""
    visits = current_visits_for(spark, root, ["clinic_name", "room_number", *PROVIDER_KEY, "insurance_payer_name", "visit_datetime", "patient_id", "billing_total_charge", "billing_amount_paid"]).select(
        F.when(F.col("room_number").isNotNull(), F.col("clinic_name")).alias("clinic_name"),
        F.when(all_present(["doctor_name", "doctor_title"]), F.col("doctor_department")).alias("doctor_department"), "insurance_payer_name",
        month_start(read_timestamp("visit_datetime")).alias("month"), "patient_id",
        read_money("billing_total_charge").alias("billed"), read_money("billing_amount_paid").alias("paid"))
    sums = [F.sum(c).alias(c) for c in ("visits", "billed", "paid")]
    finest = visits.withColumn("visits", F.lit(1)).groupBy(*CUBE, "patient_id").agg(*sums)
    finest = finest.repartition(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), "patient_id")
    subsets = [s for n in range(len(CUBE) + 1) for s in itertools.combinations(CUBE, n)]
    groups = F.array(*[F.struct(F.lit(",".join(s)).alias("grouped_by"), *[
        F.when(F.lit(c in s), F.col(c)).alias(c) for c in CUBE]) for s in subsets])
    rows = finest.select(F.explode(groups).alias("g"), "patient_id", "visits", "billed", "paid").select("g.*", "patient_id", "visits", "billed", "paid")
    by_patient = rows.groupBy("grouped_by", *CUBE, "patient_id").agg(*sums)
    return by_patient.groupBy("grouped_by", *CUBE).agg(
        F.sum("visits").alias("visits"), F.count("patient_id").alias("patients"), _total("billed").alias("billed"), _total("paid").alias("paid"))


VISIT_CUBE_SQL = f"""
WITH v AS (SELECT CASE WHEN room_number IS NOT NULL THEN clinic_name END AS clinic_name,
                  CASE WHEN doctor_name IS NOT NULL AND doctor_title IS NOT NULL THEN doctor_department END AS doctor_department,
                  insurance_payer_name, CAST(date_trunc('month', {_VT}) AS DATE) AS month, patient_id, {_BILLED} AS b, {_PAID} AS p
           FROM ({CURRENT_VISITS_SQL}))
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE)}) AS grouped_by, {', '.join(CUBE)},
       count(*) AS visits, count(DISTINCT patient_id) AS patients, coalesce(sum(b), 0) AS billed, coalesce(sum(p), 0) AS paid
FROM v GROUP BY CUBE ({', '.join(CUBE)})
"""
