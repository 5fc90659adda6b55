"""Streaming jobs over a data folder: the extract (or the delivery list) replayed in arrival order.

Each job lets the table arrive in a landing folder slice by slice. After each slice its streaming query resumes from
its checkpoint with an ``availableNow`` trigger and takes the slice as one batch. The maintained table is returned. With
a real landing folder the same ``start_*`` functions run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starweave.plans.visit_model import load_extract
from starweave.session import work_folder
from starweave.sources.extract import ARRIVAL_COLUMN, read_table
from starweave.sources.replay import arrival_slices
from starweave.streaming.changelog import run_to_end
from starweave.streaming.clinic_days import daily_clinic_table, start_daily_clinic_visits
from starweave.streaming.deliveries import processed_files, start_csv_deliveries
from starweave.streaming.visits import (current_visit_table, patient_status_table, start_patient_status,
                                        start_visit_upsert)

DEFAULT_BATCHES = 4


def stream_star_maintenance(spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Keep the eleven published visit tables current while the extract streams in; returns the
    final publication's row counts and, for generated-key dimensions, the greatest id."""
    from pyspark.sql import functions as F
    from starweave.plans.visit_model import VISIT_MODEL
    from starweave.sources.csv_sink import published_table
    from starweave.streaming.star import published_counts, start_star_maintenance
    folder = work_folder(spark, "stream_star_maintenance")
    replay_extract(spark, root, folder, lambda stream: start_star_maintenance(
        stream, VISIT_MODEL, f"{folder}/out", f"{folder}/checkpoint"), batches)
    counts = published_counts(spark, VISIT_MODEL, f"{folder}/out")
    parts = [spark.createDataFrame([(d.table,) for d in VISIT_MODEL.generated], "table_name string")
             .select("table_name", F.lit(None).cast("bigint").alias("max_id"))]
    for d in VISIT_MODEL.generated:
        t = published_table(spark, f"{folder}/out/published", d.table)
        parts.append(t.select(F.lit(d.table).alias("table_name"), F.col(d.id_name).cast("bigint").alias("max_id")))
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    ids = ids.groupBy("table_name").agg(F.max("max_id").alias("max_id"))
    return counts.join(ids, "table_name", "left")


def replay(table: DataFrame, arrival: str, landing: str, start: Callable[[DataFrame], StreamingQuery], batches: int) -> None:
    """Let the rows of ``table`` arrive in the folder ``landing`` in ``batches`` slices, and run the query that ``start``
    makes of the folder's stream to its end after each."""
    for rows in arrival_slices(table, arrival, batches):
        rows.write.mode("append").parquet(landing)
        run_to_end(start(table.sparkSession.readStream.schema(table.schema).parquet(landing)))


def replay_extract(spark: SparkSession, root: str, folder: str, start: Callable[[DataFrame], StreamingQuery],
                   batches: int = DEFAULT_BATCHES, columns: list[str] | None = None) -> None:
    """Replay the extract through ``folder/landing``; with ``columns`` only those and the arrival time."""
    extract = load_extract(spark, root)
    if columns:
        extract = extract.select(*[c for c in columns if c != ARRIVAL_COLUMN], ARRIVAL_COLUMN)
    replay(extract, ARRIVAL_COLUMN, f"{folder}/landing", start, batches)


def stream_visit_upsert(spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Upsert the arriving extract into the current-visit table; returns the final table."""
    folder = work_folder(spark, "stream_visit_upsert")
    replay_extract(spark, root, folder, lambda stream: start_visit_upsert(stream, f"{folder}/table", f"{folder}/checkpoint"), batches)
    return current_visit_table(spark, f"{folder}/table")


def stream_patient_status(spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Maintain each patient's latest visit time and status; returns the final table."""
    folder = work_folder(spark, "stream_patient_status")
    replay_extract(spark, root, folder, lambda stream: start_patient_status(stream, f"{folder}/log", f"{folder}/checkpoint"),
                   batches, ["patient_id", "visit_datetime"])
    return patient_status_table(spark, f"{folder}/log")


def stream_daily_clinic_visits(spark: SparkSession, root: str, lateness_days: int = 7,
                               batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Daily on-time visits and late rows per clinic; returns the final counts."""
    folder = work_folder(spark, "stream_daily_clinic_visits")
    replay_extract(spark, root, folder, lambda stream: start_daily_clinic_visits(
        stream, f"{folder}/log", f"{folder}/checkpoint", lateness_days * 86_400), batches, ["clinic_name", "visit_id", "visit_datetime"])
    return daily_clinic_table(spark, f"{folder}/log")


def stream_csv_deliveries(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Ingest delivered files in delivery order, each file once; returns the processed files."""
    folder = work_folder(spark, "stream_csv_deliveries")
    deliveries = read_table(spark, root, "extract_deliveries")
    lines = read_table(spark, root, "extract_csv_lines")
    replay(deliveries, "delivered_at", f"{folder}/landing",
           lambda stream: start_csv_deliveries(stream, lines, f"{folder}/out", f"{folder}/checkpoint"), batches)
    return processed_files(spark, f"{folder}/out")


# --- DuckDB statements of the final tables --------------------------------------------------------

def _sql():
    from starweave.functions.sql_text import CURRENT_VISITS_SQL, PATIENT_STATUS_SQL, timestamp_sql
    vt = timestamp_sql("visit_datetime")
    daily = f"""
WITH r AS (SELECT clinic_name, visit_id, ingested_at, {vt} AS t FROM visit_extract),
c AS (SELECT clinic_name, CAST(t AS DATE) AS visit_day, visit_id,
             epoch_us(ingested_at) > epoch_us(t) + 7 * 86400000000 AS late
      FROM r WHERE t IS NOT NULL AND visit_id IS NOT NULL)
SELECT clinic_name, visit_day, count(DISTINCT CASE WHEN NOT late THEN visit_id END) AS visits,
       count(*) FILTER (WHERE late) AS late_rows FROM c GROUP BY ALL
"""
    return CURRENT_VISITS_SQL, PATIENT_STATUS_SQL, daily


STREAM_VISIT_UPSERT_SQL, STREAM_PATIENT_STATUS_SQL, STREAM_DAILY_CLINIC_VISITS_SQL = _sql()


def _deliveries_sql() -> str:
    from starweave.plans.deliveries import CLASSIFIED_LINES_SQL
    return f"""
WITH {CLASSIFIED_LINES_SQL},
d AS (SELECT file_name, timezone('UTC', min(delivered_at)) AS delivered_at FROM extract_deliveries GROUP BY file_name)
SELECT d.file_name, d.delivered_at, count(*) FILTER (WHERE kind = 'record') AS records,
       count(*) FILTER (WHERE kind IN ('short_record', 'long_record')) AS quarantined
FROM d LEFT JOIN k USING (file_name) GROUP BY ALL
"""


STREAM_CSV_DELIVERIES_SQL = _deliveries_sql()


def _star_sql() -> str:
    from starweave.plans.orders_model import NORMALIZE_BY_SPEC_SQL
    generated = "('DimProvider', 'DimLocation', 'DimPrimaryDiagnosis', 'DimSecondaryDiagnosis', 'DimTreatment')"
    return (f"SELECT table_name, row_count, CASE WHEN table_name IN {generated} THEN row_count END AS max_id "
            f"FROM ({NORMALIZE_BY_SPEC_SQL})")


# The final publication equals the batch build: same row counts, ids dense 1..N.
STREAM_STAR_MAINTENANCE_SQL = _star_sql()
