"""Patient attribute history against a brute-force computation in Python."""

import datetime as dt

import pandas as pd
import pytest

from conftest import extract_rows
from starweave.operators.sequence import sequence_within
from starweave.plans.history import attribute_history
from starweave.plans.visit_model import PATIENT_ATTRIBUTES, load_extract


def none_first(values):
    return tuple((v is not None, v or "") for v in values)


def brute_force(rows):
    by_key = {}
    for key, attrs, at in set(rows):
        if key is not None:
            by_key.setdefault(key, []).append((at, none_first(attrs), attrs))
    out = []
    for key, items in by_key.items():
        items.sort()
        starts = []
        for at, _, attrs in items:
            if not starts or starts[-1][1] != attrs:
                starts.append((at, attrs))
        for i, (at, attrs) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((key, i + 1, *attrs, at, nxt, nxt is None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_brute_force(spark, data_dir, folder):
    ex = load_extract(spark, f"{data_dir}/{folder}")
    cols = list(PATIENT_ATTRIBUTES)
    rows = [(r[0], tuple(r[1:-1]), r[-1]) for r in ex.select("patient_id", *cols, "ingested_at").collect()]
    got = sorted((tuple(r) for r in attribute_history(ex, "patient_id", cols, "ingested_at").collect()), key=repr)
    assert got == brute_force(rows)


def test_history_on_made_up_moves(spark):
    t = [dt.datetime(2024, 1, d, h) for d, h in ((1, 1), (1, 5), (3, 2), (9, 0), (9, 0))]
    df = extract_rows(spark, [
        {"patient_id": "P", "patient_city": "A", "ingested_at": t[0]},
        {"patient_id": "P", "patient_city": "A", "ingested_at": t[1]},
        {"patient_id": "P", "patient_city": "B", "ingested_at": t[2]},
        {"patient_id": "P", "patient_city": "A", "ingested_at": t[3]},
        {"patient_id": "P", "patient_city": "A", "ingested_at": t[3]},
        {"patient_id": None, "patient_city": "Z", "ingested_at": t[4]},
    ])
    got = [(r.version, r.patient_city, r.valid_from, r.valid_to, r.is_current)
           for r in attribute_history(df, "patient_id", list(PATIENT_ATTRIBUTES), "ingested_at").orderBy("version").collect()]
    assert got == [(1, "A", t[0], t[2], False), (2, "B", t[2], t[3], False), (3, "A", t[3], None, True)]


def test_sequence_positions_cross_days(spark):
    times = [dt.datetime(2024, 1, 1 + i // 3, i % 3) for i in range(9)]
    df = spark.createDataFrame([("e", t, f"v{i}") for i, t in enumerate(times)], "e string, t timestamp, v string")
    rows = sequence_within(df, "e", "t", ["v"], value="v").orderBy("t").collect()
    assert [r._seq for r in rows] == list(range(1, 10))
    assert [r._prev_value for r in rows] == [None] + [f"v{i}" for i in range(8)]
    assert [r._next_time for r in rows] == times[1:] + [None]
    assert pd.Series([r._seq for r in rows]).is_monotonic_increasing
