"""Deletion of patients from a publication."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.sql_text import CURRENT_VISITS_SQL, timestamp_sql
from starweave.operators.status import DEFAULT_CUTOFF
from starweave.plans.orders_model import NORMALIZE_BY_SPEC_SQL
from starweave.plans.publish import normalize_and_publish
from starweave.plans.spec import Star, build_natural, normalize, row_counts
from starweave.plans.visit_model import GENERATED, NATURAL, VISIT_MODEL, current_visits_for, patient_activity
from starweave.session import work_folder, written
from starweave.sources.csv_sink import current_run, read_csv_table


# Bills, prescriptions and lab orders mostly belong to one visit.
ONE_VISIT_TABLES = ("DimBilling", "DimPrescription", "DimLabOrder")


def purge_inactive(visits: DataFrame, published: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Delete the patients without a visit after ``cutoff`` from the publication in the folder ``published``.

    ``visits`` are the flat visits behind it. The patients' visits leave the fact; patients, policies, bills,
    prescriptions and lab orders become those of the remaining visits, so a shared policy stays and names a remaining
    patient. Generated ids stay as they are. All tables change at once, as one new run; a stopped purge changes none, and
    running it again deletes nothing more. Earlier runs still hold the patients: remove the folders that
    ``superseded_runs`` names to erase them for good. Returns each table's rows before and after.
    """
    spark = visits.sparkSession
    run = current_run(spark, published)
    if run is None:
        raise FileNotFoundError(f"nothing is published in {published}")
    before = {name: read_csv_table(spark, run.path(name)) for name in VISIT_MODEL.table_names}
    expired = patient_activity(visits, cutoff).where("patient_id IS NOT NULL AND patient_status = 'Inactive'").select("patient_id")
    expired = written(expired, "expired-patients")
    remaining = visits.join(expired, "patient_id", "left_anti")
    dims = [replace(d, status=d.status and replace(d.status, cutoff=cutoff)) for d in VISIT_MODEL.natural]
    after = before | {d.table: build_natural(remaining, VISIT_MODEL, d, d.table in ONE_VISIT_TABLES) for d in dims}
    # Published text has no outer spaces.
    after["FactVisit"] = before["FactVisit"].join(expired.select(F.trim("patient_id").alias("patient_id")), "patient_id", "left_anti").select(
        *VISIT_MODEL.fact_columns)
    rows_before = {r.table_name: r.row_count for r in row_counts(Star(VISIT_MODEL, before)).collect()}
    rows_after = normalize_and_publish(remaining, published, star=Star(VISIT_MODEL, after), audit=False).rows
    return spark.createDataFrame([(n, rows_before[n], rows_before[n] - rows_after[n], rows_after[n]) for n in VISIT_MODEL.table_names],
                                 "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def purge_inactive_patients(spark: SparkSession, root: str, out: str | None = None, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Delete inactive patients from the tables published in ``out``; the current visits are published there first if nothing is."""
    visits, out = current_visits_for(spark, root), out or work_folder(spark, "purged")
    if current_run(spark, out) is None:
        star = normalize(visits, VISIT_MODEL, one_per_grain=True)
        star.tables.update({name: build_natural(visits, VISIT_MODEL, NATURAL[name], few_repeats=True) for name in ONE_VISIT_TABLES})
        normalize_and_publish(visits, out, star=star, audit=False)
    return purge_inactive(visits, out, cutoff)


PURGE_INACTIVE_PATIENTS_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}),
gone AS (SELECT patient_id FROM cur WHERE patient_id IS NOT NULL GROUP BY patient_id
         HAVING max({timestamp_sql('visit_datetime')}) <= TIMESTAMP '2021-12-31 00:00:00'),
stay AS (SELECT * FROM cur WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM gone)),
b AS ({NORMALIZE_BY_SPEC_SQL.replace('visit_extract', 'cur')}), a AS ({NORMALIZE_BY_SPEC_SQL.replace('visit_extract', 'stay')}),
n AS (SELECT table_name, b.row_count AS before, CASE WHEN table_name IN {tuple(GENERATED)} THEN b.row_count ELSE a.row_count END AS after
      FROM b JOIN a USING (table_name))
SELECT table_name, before AS rows_before, before - after AS rows_deleted, after AS rows_after FROM n
"""
