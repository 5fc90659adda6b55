"""Streaming jobs: results equal the batch definitions for any batch size, and survive restarts."""

import tempfile

import pytest

import oracle
from starweave.plans import streams
from starweave.plans.visit_model import current_visits, load_extract, patient_activity
from starweave.sources.replay import stage_arrivals
from starweave.streaming.changelog import run_to_end
from starweave.streaming.clinic_days import daily_clinic_table, start_daily_clinic_visits
from starweave.streaming.visits import current_visit_table, patient_status_table, start_patient_status, start_visit_upsert


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/slice=*/*.parquet")


@pytest.mark.parametrize("batches", [1, 3])
def test_upsert_and_status_equal_batch_for_any_batch_size(spark, sf001, batches):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    ex = load_extract(spark, sf001)
    stage_arrivals(ex, "ingested_at", f"{work}/landing", batches)
    run_to_end(start_visit_upsert(stream_of(spark, f"{work}/landing", ex.schema), f"{work}/log", f"{work}/ck"))
    assert rows(current_visit_table(spark, f"{work}/log")) == rows(current_visits(ex))
    run_to_end(start_patient_status(stream_of(spark, f"{work}/landing", ex.schema), f"{work}/slog", f"{work}/sck"))
    assert rows(patient_status_table(spark, f"{work}/slog")) == rows(patient_activity(ex))


def test_restart_resumes_without_loss_or_double_count(spark, sf001):
    work = tempfile.mkdtemp(prefix="restart-", dir="/tmp")
    ex = load_extract(spark, sf001)
    slices = stage_arrivals(ex, "ingested_at", f"{work}/all", 4)
    landing = f"{work}/landing"
    first, rest = slices[:2], slices[2:]
    for s in first:
        spark.read.parquet(s).write.mode("overwrite").parquet(f"{landing}/{s.rsplit('/', 1)[1]}")
    run_to_end(start_visit_upsert(stream_of(spark, landing, ex.schema), f"{work}/log", f"{work}/ck"))
    run_to_end(start_daily_clinic_visits(stream_of(spark, landing, ex.schema), f"{work}/dlog", f"{work}/dck"))
    for s in rest:
        spark.read.parquet(s).write.mode("overwrite").parquet(f"{landing}/{s.rsplit('/', 1)[1]}")
    run_to_end(start_visit_upsert(stream_of(spark, landing, ex.schema), f"{work}/log", f"{work}/ck"))
    run_to_end(start_daily_clinic_visits(stream_of(spark, landing, ex.schema), f"{work}/dlog", f"{work}/dck"))
    assert rows(current_visit_table(spark, f"{work}/log")) == rows(current_visits(ex))
    got = oracle.rows_of(daily_clinic_table(spark, f"{work}/dlog").collect())
    want = oracle.rows_of(oracle.duck(sf001).execute(streams.STREAM_DAILY_CLINIC_VISITS_SQL).fetchall())
    assert got == want


def test_deliveries_skip_files_already_processed(spark, sf001):
    first = streams.stream_csv_deliveries(spark, sf001)
    names = [r.file_name for r in first.collect()]
    assert len(names) == len(set(names))
    got, want = oracle.compare(first, streams.STREAM_CSV_DELIVERIES_SQL, sf001)
    assert got == want


def test_rows_that_share_an_arrival_time_all_count(spark, tmp_path):
    """Four made-up visits with one arrival time, read in four micro-batches."""
    from starweave.streaming.clinic_days import daily_clinic_table, start_daily_clinic_visits
    from conftest import extract_rows

    source = str(tmp_path / "in")
    for i in range(4):
        extract_rows(spark, [{"visit_id": f"v{i}", "clinic_name": "c", "visit_datetime": "2023-12-31 10:00:00"}]).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", 1).parquet(source)
    start_daily_clinic_visits(stream, str(tmp_path / "log"), str(tmp_path / "state")).awaitTermination()
    assert [(r.visits, r.late_rows) for r in daily_clinic_table(spark, str(tmp_path / "log")).collect()] == [(4, 0)]
