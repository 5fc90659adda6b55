"""Some columns of the current visits. All rows are made up."""

import datetime as dt
import random

from conftest import extract_rows

from starweave.plans.visit_model import current_values, current_visits


def test_columns_equal_those_of_whole_rows(spark):
    """Few visits, times and values, so that many latest rows arrive together and differ in some columns only."""
    rng = random.Random(3)
    rows = extract_rows(spark, [{
        "visit_id": rng.choice([None, *map(str, range(40))]), "visit_type": rng.choice([None, "a", "b"]), "clinic_name": rng.choice([None, "c", "d", "e"]),
        "room_number": rng.choice(["1", "2"]), "ingested_at": dt.datetime(2024, 1, rng.randrange(1, 5))} for _ in range(300)])
    for columns in (["room_number"], ["clinic_name", "visit_type"], []):
        want = current_visits(rows).select("visit_id", *columns)
        assert sorted(map(tuple, current_values(rows, columns).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_only_the_named_columns_are_shuffled(spark, tmp_path):
    extract_rows(spark, [{"visit_id": "v", "room_number": "1"}]).write.parquet(f"{tmp_path}/visit_extract.parquet")
    from starweave.plans.analytics import room_utilization
    assert "patient_address_line1" not in room_utilization(spark, str(tmp_path))._jdf.queryExecution().toString()
