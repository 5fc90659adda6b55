"""Replayed arrivals: slices in arrival order, written without bringing a slice into one task."""

import datetime as dt

from conftest import extract_rows

from starweave.sources.replay import stage_arrivals


def test_slices_keep_order_and_are_written_by_many_tasks(spark, tmp_path):
    """Made-up visits, one an hour."""
    start = dt.datetime(2024, 1, 1)
    rows = extract_rows(spark, [{"visit_id": f"v{i}", "ingested_at": start + dt.timedelta(hours=i * 7 % 400)} for i in range(400)]).repartition(5)
    slices = [spark.read.parquet(s) for s in stage_arrivals(rows, "ingested_at", str(tmp_path), 4)]
    times = [sorted(r.ingested_at for r in s.collect()) for s in slices]
    assert sum(times, []) == [start + dt.timedelta(hours=i) for i in range(400)]
    assert all(len(s.inputFiles()) == 5 for s in slices)
