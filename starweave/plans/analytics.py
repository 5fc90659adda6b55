"""Analytics over current visits: one row per visit after merging all deliveries.

Every job reads the extract, keeps the current row of each visit (latest arrival wins) and
aggregates it. Aggregations run map-side first, so skewed groups (one large clinic, the walk-in
patient) are combined before the shuffle. Each job has a DuckDB statement of its result beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.parse import (micros_between, month_start, read_date, read_money,
                                       read_number, read_timestamp, whole_days_between)
from starweave.functions.rows import all_present
from starweave.functions.sql_text import (CURRENT_VISITS_SQL, date_sql, money_sql, number_sql,
                                          timestamp_sql)
from starweave.operators.ranking import top_k_per_group, top_k_with_ties
from starweave.operators.sequence import previous_in_order
from starweave.plans.visit_model import current_visits_for, load_extract
from starweave.session import use_utc
from starweave.sources.extract import PROVIDER_KEY

VT = timestamp_sql("visit_datetime")
BILLED = ("billing_total_charge", "billing_amount_paid")


def _current(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return current_visits_for(spark, root, columns)


def _sum_money(col: str) -> F.Column:
    return F.coalesce(F.sum(read_money(col)), F.lit(0)).cast("decimal(18,2)")


# --- visits and patients per clinic and month ---------------------------------------------------

def visits_by_clinic_month(spark: SparkSession, root: str) -> DataFrame:
    """Current visits and distinct patients per clinic and calendar month of the visit time."""
    v = _current(spark, root, "clinic_name", "patient_id", "visit_datetime").select("clinic_name", "patient_id", read_timestamp("visit_datetime").alias("t"))
    return (v.where(F.col("t").isNotNull())
            .groupBy("clinic_name", month_start("t").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("patients")))


VISITS_BY_CLINIC_MONTH_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}), v AS (SELECT clinic_name, patient_id, {VT} AS t FROM cur)
SELECT clinic_name, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS visits,
       count(DISTINCT patient_id) AS patients
FROM v WHERE t IS NOT NULL GROUP BY ALL
"""


def visits_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Current visits per clinic by weekday (1 is Monday) and hour of the visit time, for staffing."""
    v = _current(spark, root, "clinic_name", "visit_datetime").select("clinic_name", read_timestamp("visit_datetime").alias("t"))
    return (v.where(F.col("t").isNotNull())
            .groupBy("clinic_name", (F.weekday("t") + 1).alias("weekday"), F.hour("t").alias("hour"))
            .agg(F.count(F.lit(1)).alias("visits")))


VISITS_BY_WEEKDAY_HOUR_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}), v AS (SELECT clinic_name, {VT} AS t FROM cur)
SELECT clinic_name, isodow(t) AS weekday, hour(t) AS hour, count(*) AS visits
FROM v WHERE t IS NOT NULL GROUP BY ALL
"""


# --- calendar -------------------------------------------------------------------------------------

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension: every day from the earliest to the latest visit, lab or billing date.

    Weeks are ISO 8601 weeks with the year they belong to; weekday 1 is Monday. Without any readable
    date there are no rows.
    """
    use_utc(spark)
    days = [F.to_date(read_timestamp("visit_datetime")), F.to_date(read_timestamp("lab_result_date")),
            read_date("billing_date")]
    span = load_extract(spark, root).agg(F.min(F.least(*days)).alias("first"), F.max(F.greatest(*days)).alias("last"))
    day = F.col("calendar_date")
    return span.select(F.explode(F.sequence("first", "last")).alias("calendar_date")).select(
        day, F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.extract(F.lit("YEAROFWEEK"), day).alias("week_year"), F.weekofyear(day).alias("week"),
        (F.weekday(day) + 1).alias("weekday"))


DIM_DATE_SQL = f"""
WITH d AS (SELECT unnest([CAST({VT} AS DATE), CAST({timestamp_sql('lab_result_date')} AS DATE),
                          {date_sql('billing_date')}]) AS d FROM visit_extract),
     c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM d)
SELECT d, year(d), quarter(d), month(d), isoyear(d), week(d), isodow(d) FROM c
"""


# --- money ----------------------------------------------------------------------------------------

def billing_by_payer(spark: SparkSession, root: str) -> DataFrame:
    """Billed and paid sums per insurance payer; NULL payer is the self-pay group."""
    v = _current(spark, root, "insurance_payer_name", *BILLED)
    return v.groupBy("insurance_payer_name").agg(
        F.count(F.lit(1)).alias("visits"),
        _sum_money("billing_total_charge").alias("billed"),
        _sum_money("billing_amount_paid").alias("paid"),
        F.count_if(read_money("billing_total_charge").isNull()).alias("unreadable"))


BILLING_BY_PAYER_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL})
SELECT insurance_payer_name, count(*) AS visits,
       CAST(coalesce(sum({money_sql('billing_total_charge')}), 0) AS DECIMAL(18,2)) AS billed,
       CAST(coalesce(sum({money_sql('billing_amount_paid')}), 0) AS DECIMAL(18,2)) AS paid,
       count(*) FILTER (WHERE {money_sql('billing_total_charge')} IS NULL) AS unreadable
FROM cur GROUP BY insurance_payer_name
"""


def outstanding_balances(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose total charges exceed their total payments over current visits."""
    v = _current(spark, root, "patient_id", *BILLED).where(F.col("patient_id").isNotNull())
    agg = v.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"),
        _sum_money("billing_total_charge").alias("billed"),
        _sum_money("billing_amount_paid").alias("paid"))
    return (agg.withColumn("balance", (F.col("billed") - F.col("paid")).cast("decimal(18,2)"))
            .where(F.col("balance") > 0))


OUTSTANDING_BALANCES_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}),
a AS (SELECT patient_id, count(*) AS visits,
             CAST(coalesce(sum({money_sql('billing_total_charge')}), 0) AS DECIMAL(18,2)) AS billed,
             CAST(coalesce(sum({money_sql('billing_amount_paid')}), 0) AS DECIMAL(18,2)) AS paid
      FROM cur WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT *, CAST(billed - paid AS DECIMAL(18,2)) AS balance FROM a WHERE billed - paid > 0
"""


def payment_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Bills, billed and paid sums per billing month and payment status."""
    v = _current(spark, root, "billing_date", "billing_payment_status", *BILLED).withColumn("_d", read_date("billing_date")).where(F.col("_d").isNotNull())
    return v.groupBy(month_start("_d").alias("month"), "billing_payment_status").agg(
        F.count(F.lit(1)).alias("bills"),
        _sum_money("billing_total_charge").alias("billed"),
        _sum_money("billing_amount_paid").alias("paid"))


PAYMENT_STATUS_BY_MONTH_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}), v AS (SELECT *, {date_sql('billing_date')} AS d FROM cur)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, billing_payment_status, count(*) AS bills,
       CAST(coalesce(sum({money_sql('billing_total_charge')}), 0) AS DECIMAL(18,2)) AS billed,
       CAST(coalesce(sum({money_sql('billing_amount_paid')}), 0) AS DECIMAL(18,2)) AS paid
FROM v WHERE d IS NOT NULL GROUP BY ALL
"""


# --- prescriptions, labs, diagnoses -----------------------------------------------------------------

def top_prescribed_drugs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Drugs ranked by distinct prescriptions; the top ``k`` with ties kept."""
    v = _current(spark, root, "prescription_id", "prescription_drug_name").where(all_present(["prescription_id", "prescription_drug_name"]))
    counts = v.groupBy("prescription_drug_name").agg(F.count_distinct("prescription_id").alias("prescriptions"))
    return top_k_with_ties(counts, "prescriptions", k).select("prescription_drug_name", "prescriptions", "rank")


TOP_PRESCRIBED_DRUGS_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}),
c AS (SELECT prescription_drug_name, count(DISTINCT prescription_id) AS prescriptions FROM cur
      WHERE prescription_id IS NOT NULL AND prescription_drug_name IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY prescriptions DESC) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def lab_results_by_test(spark: SparkSession, root: str) -> DataFrame:
    """Orders, readable results and min/max/mean value per lab test and unit."""
    v = (_current(spark, root, "lab_order_id", "lab_test_code", "lab_result_units", "lab_result_value").where(F.col("lab_order_id").isNotNull())
         .withColumn("_x", read_number("lab_result_value")))
    return v.groupBy("lab_test_code", "lab_result_units").agg(
        F.count(F.lit(1)).alias("orders"), F.count("_x").alias("results"),
        F.min("_x").alias("min_value"), F.max("_x").alias("max_value"), F.avg("_x").alias("mean_value"))


LAB_RESULTS_BY_TEST_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}), v AS (SELECT *, {number_sql('lab_result_value')} AS x FROM cur
  WHERE lab_order_id IS NOT NULL)
SELECT lab_test_code, lab_result_units, count(*) AS orders, count(x) AS results, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value FROM v GROUP BY ALL
"""


def lab_turnaround_by_test(spark: SparkSession, root: str) -> DataFrame:
    """Hours from visit to lab result per test: mean, maximum and results dated before the visit."""
    v = (_current(spark, root, "lab_order_id", "lab_test_code", "lab_result_date", "visit_datetime").where(F.col("lab_order_id").isNotNull())
         .select("lab_test_code", read_timestamp("visit_datetime").alias("_v"),
                 read_timestamp("lab_result_date").alias("_r"))
         .where(F.col("_v").isNotNull() & F.col("_r").isNotNull())
         .withColumn("_h", micros_between("_v", "_r") / F.lit(3_600_000_000.0)))
    return v.groupBy("lab_test_code").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("_h").alias("mean_hours"), F.max("_h").alias("max_hours"),
        F.count_if(F.col("_h") < 0).alias("early_results"))


LAB_TURNAROUND_BY_TEST_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}),
v AS (SELECT lab_test_code, {VT} AS tv, {timestamp_sql('lab_result_date')} AS tr FROM cur
      WHERE lab_order_id IS NOT NULL),
h AS (SELECT lab_test_code, (epoch_us(tr) - epoch_us(tv)) / 3600000000.0 AS hrs FROM v
      WHERE tv IS NOT NULL AND tr IS NOT NULL)
SELECT lab_test_code, count(*) AS orders, avg(hrs) AS mean_hours, max(hrs) AS max_hours,
       count(*) FILTER (WHERE hrs < 0) AS early_results FROM h GROUP BY ALL
"""


def diagnosis_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per diagnosis code: visits with it as primary, as secondary, and as both."""
    v = _current(spark, root, "primary_diagnosis_code", "secondary_diagnosis_code").select("primary_diagnosis_code", "secondary_diagnosis_code")
    p, s = F.col("primary_diagnosis_code"), F.col("secondary_diagnosis_code")
    codes = F.array_distinct(F.filter(F.array(p, s), lambda x: x.isNotNull()))
    e = v.select(p.alias("p"), s.alias("s"), F.explode(codes).alias("code"))
    is_p, is_s = F.col("code") == F.col("p"), F.coalesce(F.col("code") == F.col("s"), F.lit(False))
    is_p = F.coalesce(is_p, F.lit(False))
    return e.groupBy("code").agg(
        F.count_if(is_p).alias("primary_visits"), F.count_if(is_s).alias("secondary_visits"),
        F.count_if(is_p & is_s).alias("both_visits"))


DIAGNOSIS_FREQUENCY_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}),
c AS (SELECT primary_diagnosis_code AS code FROM cur WHERE primary_diagnosis_code IS NOT NULL
      UNION SELECT secondary_diagnosis_code FROM cur WHERE secondary_diagnosis_code IS NOT NULL)
SELECT c.code,
  (SELECT count(*) FROM cur WHERE primary_diagnosis_code = c.code) AS primary_visits,
  (SELECT count(*) FROM cur WHERE secondary_diagnosis_code = c.code) AS secondary_visits,
  (SELECT count(*) FROM cur WHERE primary_diagnosis_code = c.code AND secondary_diagnosis_code = c.code) AS both_visits
FROM c
"""


def top_diagnoses_per_department(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per doctor department, the ``k`` most frequent primary diagnosis codes, ties kept."""
    v = _current(spark, root, *PROVIDER_KEY, "primary_diagnosis_code").where(all_present([*PROVIDER_KEY, "primary_diagnosis_code"]))
    counts = v.groupBy("doctor_department", "primary_diagnosis_code").agg(F.count(F.lit(1)).alias("visits"))
    return top_k_per_group(counts, ["doctor_department"], "visits", k)


TOP_DIAGNOSES_PER_DEPARTMENT_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}),
c AS (SELECT doctor_department, primary_diagnosis_code, count(*) AS visits FROM cur
      WHERE doctor_name IS NOT NULL AND doctor_title IS NOT NULL AND doctor_department IS NOT NULL
        AND primary_diagnosis_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY doctor_department ORDER BY visits DESC) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""


# --- providers and rooms -----------------------------------------------------------------------------

def provider_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    """Visits, distinct patients and distinct clinics per provider triple and month."""
    v = (_current(spark, root, *PROVIDER_KEY, "patient_id", "clinic_name", "visit_datetime").withColumn("_t", read_timestamp("visit_datetime"))
         .where(F.col("_t").isNotNull() & all_present(PROVIDER_KEY)))
    return v.groupBy(*PROVIDER_KEY, month_start("_t").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("clinic_name").alias("clinics"))


PROVIDER_MONTHLY_WORKLOAD_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}), v AS (SELECT *, {VT} AS t FROM cur)
SELECT doctor_name, doctor_title, doctor_department, CAST(date_trunc('month', t) AS DATE) AS month,
       count(*) AS visits, count(DISTINCT patient_id) AS patients, count(DISTINCT clinic_name) AS clinics
FROM v WHERE t IS NOT NULL AND doctor_name IS NOT NULL AND doctor_title IS NOT NULL
  AND doctor_department IS NOT NULL GROUP BY ALL
"""


def room_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per clinic room: visits, days used, first and last visit, busiest day and its visits.

    Two map-side-combined aggregations: per (room, day) and then per room; the busiest day is the
    smallest (-visits, day) pair, so ties go to the earliest date.
    """
    v = (_current(spark, root, "clinic_name", "room_number", "visit_datetime").select("clinic_name", "room_number", read_timestamp("visit_datetime").alias("t"))
         .where(F.col("t").isNotNull() & all_present(["clinic_name", "room_number"])))
    per_day = v.groupBy("clinic_name", "room_number", F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last"))
    per_room = per_day.groupBy("clinic_name", "room_number").agg(
        F.sum("n").cast("bigint").alias("visits"), F.count(F.lit(1)).alias("days_used"),
        F.min("first").alias("first_visit"), F.max("last").alias("last_visit"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("day").alias("day"))).alias("_b"))
    return per_room.select("clinic_name", "room_number", "visits", "days_used", "first_visit", "last_visit",
                           F.col("_b.day").alias("busiest_day"), (-F.col("_b.neg")).alias("busiest_day_visits"))


ROOM_UTILIZATION_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}),
v AS (SELECT clinic_name, room_number, {VT} AS t FROM cur),
d AS (SELECT clinic_name, room_number, CAST(t AS DATE) AS day, count(*) AS n FROM v
      WHERE t IS NOT NULL AND clinic_name IS NOT NULL AND room_number IS NOT NULL GROUP BY ALL),
b AS (SELECT clinic_name, room_number, day AS busiest_day, n AS busiest_day_visits,
             row_number() OVER (PARTITION BY clinic_name, room_number ORDER BY n DESC, day) AS rn FROM d)
SELECT clinic_name, room_number, count(*) AS visits, count(DISTINCT CAST(t AS DATE)) AS days_used,
       min(t) AS first_visit, max(t) AS last_visit, any_value(b.busiest_day) AS busiest_day,
       any_value(b.busiest_day_visits) AS busiest_day_visits
FROM v JOIN b USING (clinic_name, room_number)
WHERE t IS NOT NULL AND b.rn = 1 GROUP BY clinic_name, room_number
"""


def patient_visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each visit's previous visit of the same patient and the whole days since it."""
    v = (_current(spark, root, "patient_id", "visit_datetime").select("patient_id", "visit_id", read_timestamp("visit_datetime").alias("visit_date"))
         .where(F.col("visit_date").isNotNull() & F.col("patient_id").isNotNull()))
    out = previous_in_order(v, "patient_id", "visit_date", "visit_id", "previous_visit_date")
    return out.select("patient_id", "visit_id", "visit_date", "previous_visit_date",
                      whole_days_between("previous_visit_date", "visit_date").alias("gap_days"))


PATIENT_VISIT_GAPS_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}),
v AS (SELECT patient_id, visit_id, {VT} AS visit_date FROM cur),
w AS (SELECT *, lag(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date, visit_id) AS previous_visit_date
      FROM v WHERE visit_date IS NOT NULL AND patient_id IS NOT NULL)
SELECT *, CAST(floor((epoch_us(visit_date) - epoch_us(previous_visit_date)) / 86400000000) AS BIGINT) AS gap_days FROM w
"""
