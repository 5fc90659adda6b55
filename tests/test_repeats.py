"""Rows that are alone with their key stay where they are. All rows are made up."""

import pytest

from starweave.operators import dedup
from starweave.operators.dedup import lone_and_repeated
from starweave.operators.dimensions import natural_dimension
from starweave.plans import visit_model


@pytest.mark.parametrize("bits", [64, 2 ** 25])
def test_every_repeated_key_is_found(spark, monkeypatch, bits):
    monkeypatch.setattr(dedup, "REPEAT_BITS", bits)
    keys = [f"k{i}" for i in range(500)] + [f"k{i}" for i in range(0, 500, 50)] + [None, None, ""]
    df = spark.createDataFrame([(k, str(i)) for i, k in enumerate(keys)], "k string, v string")
    lone, repeated = (p.collect() for p in lone_and_repeated(df, "k"))
    assert sorted(lone + repeated, key=repr) == sorted(df.collect(), key=repr)
    assert all(keys.count(r.k) == 1 for r in lone)
    assert len(lone) == 491 if bits > 64 else len(lone) > 0
    tables = [sorted(natural_dimension(df, "k", ["v"], few_repeats=few).collect(), key=repr) for few in (False, True)]
    assert tables[0] == tables[1] and len(tables[0]) == 502


def test_current_visits_move_repeated_visits_only(spark, sf001, monkeypatch):
    moved = []

    def pick(rows, *_):
        moved.append(rows.count())
        return current_visits(rows)
    current_visits = visit_model.current_visits
    monkeypatch.setattr(visit_model, "current_visits", pick)
    monkeypatch.setattr("starweave.plans.snapshot._CACHE", {})
    extract = visit_model.load_extract(spark, sf001)
    got = visit_model.current_visits_for(spark, sf001)
    assert sorted(got.collect(), key=repr) == sorted(current_visits(extract).collect(), key=repr)
    assert 0 < moved[0] < extract.count() / 4
