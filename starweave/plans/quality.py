"""Data-quality reports on the flat extract: what normalization will keep, merge or lose.

Every report is a grouped aggregation over the whole extract; wide reports unpivot first, so one
shuffle serves all columns and map-side combining absorbs repeated values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.parse import read_timestamp, whole_days_between
from starweave.functions.rows import all_present, digest, fold_text
from starweave.functions.sql_text import timestamp_sql
from starweave.plans.visit_model import GENERATED, NATURAL, load_extract, visit_star_for
from starweave.session import written
from starweave.sources.extract import (ARRIVAL_COLUMN, EXTRACT_COLUMNS, PRIMARY_DIAGNOSIS_KEY,
                                       PROVIDER_KEY, SECONDARY_DIAGNOSIS_KEY, TREATMENT_KEY)

VT = timestamp_sql("visit_datetime")


# --- visit time text ---------------------------------------------------------------------------------

def parse_visit_datetime(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Each distinct visit time text (NULL as one), its reading and its row count.

    With ``strict`` the job fails on the first non-NULL text that cannot be read.
    """
    counts = load_extract(spark, root).groupBy("visit_datetime").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("visit_datetime", read_timestamp("visit_datetime", strict=strict).alias("visit_date"),
                         "rows")


PARSE_VISIT_DATETIME_SQL = f"""
SELECT visit_datetime, {VT} AS visit_date, count(*) AS rows FROM visit_extract GROUP BY visit_datetime
"""


def unparseable_visit_times(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Source rows whose visit time text is present but unreadable (repeats kept).

    They are written to a quarantine table in the folder ``out``, by default a new one, and read from there."""
    unreadable = F.col("visit_datetime").isNotNull() & read_timestamp("visit_datetime").isNull()
    rows = load_extract(spark, root).where(unreadable).select("visit_id", "visit_datetime", ARRIVAL_COLUMN)
    return written(rows, "unreadable-visit-times", out)


UNPARSEABLE_VISIT_TIMES_SQL = f"""
SELECT visit_id, visit_datetime, timezone('UTC', ingested_at) AS ingested_at FROM visit_extract
WHERE visit_datetime IS NOT NULL AND {VT} IS NULL
"""


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct visits and greatest lag per band of arrival lag after the visit time."""
    ex = load_extract(spark, root).select("visit_id", ARRIVAL_COLUMN, read_timestamp("visit_datetime").alias("t"))
    lag_us = F.unix_micros(ARRIVAL_COLUMN) - F.unix_micros("t")
    day = 86_400_000_000
    band = (F.when(lag_us < 0, "before_visit").when(lag_us <= day, "within_1_day")
            .when(lag_us <= 7 * day, "within_7_days").when(lag_us <= 30 * day, "within_30_days")
            .when(lag_us <= 365 * day, "within_365_days").otherwise("later"))
    rows = ex.where(F.col("t").isNotNull()).select("visit_id", band.alias("band"),
                                                   whole_days_between("t", ARRIVAL_COLUMN).alias("lag_days"))
    return rows.groupBy("band").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("visit_id").alias("visits"),
                                    F.max("lag_days").alias("max_lag_days"))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH v AS (SELECT visit_id, epoch_us(ingested_at) - epoch_us({VT}) AS lag FROM visit_extract WHERE {VT} IS NOT NULL),
b AS (SELECT visit_id, lag, CASE WHEN lag < 0 THEN 'before_visit' WHEN lag <= 86400000000 THEN 'within_1_day'
   WHEN lag <= 7 * 86400000000 THEN 'within_7_days' WHEN lag <= 30 * 86400000000 THEN 'within_30_days'
   WHEN lag <= 365 * 86400000000 THEN 'within_365_days' ELSE 'later' END AS band FROM v)
SELECT band, count(*) AS rows, count(DISTINCT visit_id) AS visits,
       CAST(floor(max(lag) / 86400000000) AS BIGINT) AS max_lag_days FROM b GROUP BY band
"""


# --- columns and repeats ---------------------------------------------------------------------------

def extract_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per extract column: rows, NULLs, empty texts, distinct values (NULL counted), longest value.

    The 47 columns are unpivoted to (column, value) and counted per distinct value first, so the
    second aggregation works on distinct values only.
    """
    ex = load_extract(spark, root)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in EXTRACT_COLUMNS]))
    per_value = ex.select(cells.alias("x")).groupBy("x.column_name", "x.value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empty_values"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"))


EXTRACT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {c} = '') AS empty_values, "
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values, "
    f"CAST(max(length({c})) AS INT) AS max_length FROM visit_extract" for c in EXTRACT_COLUMNS)


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, exact repeats, visits re-sent with changes and unchanged re-sends."""
    ex = load_extract(spark, root)
    distinct_rows = ex.groupBy(*ex.columns).agg(F.count(F.lit(1)).alias("n"))
    version = F.array(*[F.col(c) for c in EXTRACT_COLUMNS[1:]])
    per_visit = distinct_rows.groupBy("visit_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(version).alias("versions"), F.count_distinct(ARRIVAL_COLUMN).alias("arrivals"))
    has_id = F.col("visit_id").isNotNull()
    t = per_visit.agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.count_if(has_id & (F.col("versions") > 1)).alias("changed_visits"),
        F.count_if(has_id & (F.col("versions") == 1) & (F.col("arrivals") > 1)).alias("unchanged_resends"))
    return t.select(F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
                    (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).alias("exact_repeats"),
                    "changed_visits", "unchanged_resends")


_TEXT = ", ".join(EXTRACT_COLUMNS[1:])
REPEATED_ROWS_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM visit_extract),
v AS (SELECT visit_id, count(DISTINCT ({_TEXT})) AS versions, count(DISTINCT ingested_at) AS arrivals
      FROM (SELECT DISTINCT * FROM visit_extract) WHERE visit_id IS NOT NULL GROUP BY visit_id)
SELECT (SELECT count(*) FROM visit_extract) AS rows, (SELECT count(*) FROM d) AS distinct_rows,
       (SELECT count(*) FROM visit_extract) - (SELECT count(*) FROM d) AS exact_repeats,
       (SELECT count(*) FROM v WHERE versions > 1) AS changed_visits,
       (SELECT count(*) FROM v WHERE versions = 1 AND arrivals > 1) AS unchanged_resends
"""


# --- keys that normalization merges or loses --------------------------------------------------------

FACT_KEPT = ("visit_datetime", "visit_type", "patient_id", "insurance_id", "billing_id", "prescription_id",
             "lab_order_id", *PROVIDER_KEY, "clinic_name", "room_number", *PRIMARY_DIAGNOSIS_KEY,
             *SECONDARY_DIAGNOSIS_KEY, *TREATMENT_KEY)


def _kept_columns() -> list[tuple[str, str, tuple[str, ...], bool]]:
    tables = [(t, d.key, tuple(d.attributes), d.drop_null_key) for t, d in NATURAL.items()]
    tables.append(("FactVisit", "visit_id", FACT_KEPT, False))
    return tables


def conflicting_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose source rows carry more than one version of the columns their table keeps.

    Versions are told apart by a digest, so that tasks need not hold every table's columns of every row."""
    ex = load_extract(spark, root)
    entries = []
    for table, key, kept, drop_null in _kept_columns():
        entry = F.struct(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                         digest(F.array(*[F.col(c) for c in kept])).alias("version"))
        entries.append(F.when(F.col(key).isNotNull(), entry) if drop_null else entry)
    # one scan: every row yields one tagged version per table
    union = ex.select(F.explode(F.array(*entries)).alias("x")).where(F.col("x").isNotNull()).select("x.*")
    versions = union.groupBy("table_name", "key_value", "version").agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("table_name", "key_value").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows"))
    return per_key.where(F.col("versions") > 1)


CONFLICTING_KEY_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {key} AS key_value, count(DISTINCT ({', '.join(kept)})) AS versions, "
    f"count(*) AS rows FROM visit_extract {'WHERE ' + key + ' IS NOT NULL' if drop else ''} GROUP BY {key} "
    f"HAVING count(DISTINCT ({', '.join(kept)})) > 1"
    for table, key, kept, drop in _kept_columns())


def incomplete_business_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per generated-key dimension: rows whose key is partly NULL, wholly NULL, and their visits."""
    ex = load_extract(spark, root)
    entries = []
    for table, d in GENERATED.items():
        nulls = [F.col(c).isNull() for c in d.business_key]
        any_null, all_null = nulls[0], nulls[0]
        for n in nulls[1:]:
            any_null, all_null = any_null | n, all_null & n
        entries.append(F.struct(F.lit(table).alias("table_name"), F.col("visit_id").alias("visit_id"),
                                (any_null & ~all_null).alias("partial"), all_null.alias("empty")))
    # one scan: every row yields one flag set per dimension
    union = ex.select(F.explode(F.array(*entries)).alias("x")).select("x.*")
    return union.groupBy("table_name").agg(
        F.count_if("partial").alias("partial_rows"), F.count_if("empty").alias("empty_rows"),
        F.count_distinct(F.when(F.col("partial"), F.col("visit_id"))).alias("partial_visits"))


def _incomplete_sql() -> str:
    parts = []
    for table, d in GENERATED.items():
        any_null = " OR ".join(f"{c} IS NULL" for c in d.business_key)
        all_null = " AND ".join(f"{c} IS NULL" for c in d.business_key)
        partial = f"(({any_null}) AND NOT ({all_null}))"
        parts.append(f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {partial}) AS partial_rows, "
                     f"count(*) FILTER (WHERE {all_null}) AS empty_rows, "
                     f"count(DISTINCT CASE WHEN {partial} THEN visit_id END) AS partial_visits FROM visit_extract")
    return "\nUNION ALL\n".join(parts)


INCOMPLETE_BUSINESS_KEYS_SQL = _incomplete_sql()


def key_density_check(spark: SparkSession, root: str) -> DataFrame:
    """Per generated-key dimension of one build: members, id range, distinct ids and fact rows
    whose id has no member.

    Dimension ids and fact ids of all five dimensions are unioned and grouped once by
    (dimension, id); a seed row per dimension keeps empty dimensions in the result.
    """
    star = visit_star_for(spark, root)
    fact = star["FactVisit"]
    parts = [spark.createDataFrame([(t,) for t in GENERATED], "table_name string")
             .select("table_name", F.lit(None).cast("bigint").alias("id"), F.lit(0).alias("dim_rows"),
                     F.lit(0).alias("fact_rows"))]
    for table, d in GENERATED.items():
        parts.append(star[table].select(F.lit(table).alias("table_name"), F.col(d.id_name).alias("id"),
                                        F.lit(1).alias("dim_rows"), F.lit(0).alias("fact_rows")))
    # one pass over the fact: each row yields its five non-NULL surrogate ids, tagged by dimension
    fact_ids = F.array(*[F.when(F.col(d.id_name).isNotNull(), F.struct(
        F.lit(table).alias("table_name"), F.col(d.id_name).alias("id"), F.lit(0).alias("dim_rows"),
        F.lit(1).alias("fact_rows"))) for table, d in GENERATED.items()])
    parts.append(fact.select(F.explode(fact_ids).alias("x")).where(F.col("x").isNotNull()).select("x.*"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_id = union.groupBy("table_name", "id").agg(F.sum("dim_rows").alias("d"), F.sum("fact_rows").alias("f"))
    member = F.col("d") > 0
    return per_id.groupBy("table_name").agg(
        F.sum("d").cast("bigint").alias("members"),
        F.min(F.when(member, F.col("id"))).alias("min_id"), F.max(F.when(member, F.col("id"))).alias("max_id"),
        F.count_if(member & F.col("id").isNotNull()).alias("distinct_ids"),
        F.coalesce(F.sum(F.when(~member & F.col("id").isNotNull(), F.col("f"))), F.lit(0))
        .cast("bigint").alias("unmatched_fact_rows"))


def _key_density_sql() -> str:
    parts = []
    for table, d in GENERATED.items():
        complete = " AND ".join(f"{c} IS NOT NULL" for c in d.business_key)
        parts.append(f"SELECT '{table}' AS table_name, n AS members, CASE WHEN n > 0 THEN 1 END::BIGINT AS min_id, "
                     f"CASE WHEN n > 0 THEN n END AS max_id, n AS distinct_ids, 0::BIGINT AS unmatched_fact_rows "
                     f"FROM (SELECT count(*) AS n FROM (SELECT DISTINCT {', '.join(d.business_key)} FROM visit_extract "
                     f"WHERE {complete}))")
    return "\nUNION ALL\n".join(parts)


KEY_DENSITY_CHECK_SQL = _key_density_sql()


def case_space_variants(spark: SparkSession, root: str) -> DataFrame:
    """Provider members that differ only in letter case or white space."""
    members = load_extract(spark, root).select(*PROVIDER_KEY).where(all_present(PROVIDER_KEY)).distinct()
    folded = members.select(fold_text(F.col("doctor_name")).alias("name_folded"),
                            fold_text(F.col("doctor_title")).alias("title_folded"),
                            fold_text(F.col("doctor_department")).alias("department_folded"), "doctor_name")
    groups = folded.groupBy("name_folded", "title_folded", "department_folded").agg(
        F.count(F.lit(1)).alias("members"), F.array_sort(F.collect_set("doctor_name")).alias("doctor_names"))
    return groups.where(F.col("members") > 1)


def _fold_sql(c: str) -> str:
    return f"regexp_replace(trim(regexp_replace(lower({c}), '\\s+', ' ', 'g')), '^ | $', '', 'g')"


CASE_SPACE_VARIANTS_SQL = f"""
WITH m AS (SELECT DISTINCT doctor_name, doctor_title, doctor_department FROM visit_extract
           WHERE doctor_name IS NOT NULL AND doctor_title IS NOT NULL AND doctor_department IS NOT NULL)
SELECT {_fold_sql('doctor_name')} AS name_folded, {_fold_sql('doctor_title')} AS title_folded,
       {_fold_sql('doctor_department')} AS department_folded, count(*) AS members,
       list_sort(list(DISTINCT doctor_name)) AS doctor_names
FROM m GROUP BY ALL HAVING count(*) > 1
"""


ROLES = (("primary", PRIMARY_DIAGNOSIS_KEY), ("secondary", SECONDARY_DIAGNOSIS_KEY), ("treatment", TREATMENT_KEY))


def diagnosis_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis and treatment codes seen with more than one description, per role."""
    ex = load_extract(spark, root)
    entries = [F.when(all_present(key), F.struct(F.lit(role).alias("role"), F.col(key[0]).alias("code"),
                                                  F.col(key[1]).alias("description")))
               for role, key in ROLES]
    # one scan: every row yields its complete (role, code, description) triples
    union = ex.select(F.explode(F.array(*entries)).alias("x")).where(F.col("x").isNotNull()).select("x.*").distinct()
    groups = union.groupBy("role", "code").agg(
        F.count(F.lit(1)).alias("descriptions"), F.array_sort(F.collect_list("description")).alias("description_list"))
    return groups.where(F.col("descriptions") > 1)


DIAGNOSIS_CODE_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{role}' AS role, {k[0]} AS code, count(DISTINCT {k[1]}) AS descriptions, "
    f"list_sort(list(DISTINCT {k[1]})) AS description_list FROM visit_extract "
    f"WHERE {k[0]} IS NOT NULL AND {k[1]} IS NOT NULL GROUP BY {k[0]} HAVING count(DISTINCT {k[1]}) > 1"
    for role, k in ROLES)


def shared_policies(spark: SparkSession, root: str) -> DataFrame:
    """Insurance policies carried by more than one patient, with the sorted patient ids."""
    pairs = (load_extract(spark, root).where(all_present(["insurance_id", "patient_id"]))
             .select("insurance_id", "patient_id").distinct())
    groups = pairs.groupBy("insurance_id").agg(
        F.count(F.lit(1)).alias("patients"), F.array_sort(F.collect_list("patient_id")).alias("patient_ids"))
    return groups.where(F.col("patients") > 1)


SHARED_POLICIES_SQL = """
SELECT insurance_id, count(DISTINCT patient_id) AS patients, list_sort(list(DISTINCT patient_id)) AS patient_ids
FROM visit_extract WHERE insurance_id IS NOT NULL AND patient_id IS NOT NULL
GROUP BY insurance_id HAVING count(DISTINCT patient_id) > 1
"""


def secondary_only_codes(spark: SparkSession, root: str) -> DataFrame:
    """Complete secondary diagnosis pairs never seen as a primary pair, with their visit counts."""
    ex = load_extract(spark, root)
    sec = ex.where(all_present(SECONDARY_DIAGNOSIS_KEY)).select(*SECONDARY_DIAGNOSIS_KEY, "visit_id")
    prim = (ex.where(all_present(PRIMARY_DIAGNOSIS_KEY))
            .select(F.col("primary_diagnosis_code").alias("secondary_diagnosis_code"),
                    F.col("primary_diagnosis_desc").alias("secondary_diagnosis_desc")).distinct())
    only = sec.join(prim, list(SECONDARY_DIAGNOSIS_KEY), "left_anti")
    return only.groupBy(*SECONDARY_DIAGNOSIS_KEY).agg(F.count_distinct("visit_id").alias("secondary_visits"))


SECONDARY_ONLY_CODES_SQL = """
SELECT secondary_diagnosis_code, secondary_diagnosis_desc, count(DISTINCT visit_id) AS secondary_visits
FROM visit_extract s WHERE secondary_diagnosis_code IS NOT NULL AND secondary_diagnosis_desc IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM visit_extract p WHERE p.primary_diagnosis_code = s.secondary_diagnosis_code
                  AND p.primary_diagnosis_desc = s.secondary_diagnosis_desc)
GROUP BY ALL
"""
