"""Stored tables merged by key, and key registries. All rows are made up."""

import datetime as dt
import random

import pytest
from conftest import extract_rows
from pyspark.sql import functions as F

from starweave.plans.visit_model import current_visits, stored_visits
from starweave.sources import stored_table
from starweave.sources.stored_table import KeyRegistry


def arrivals(spark, rows):
    return extract_rows(spark, [{"visit_id": v, "room_number": r, "ingested_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)} for v, r, h in rows])


def rows(df):
    return sorted((r.visit_id, r.room_number, r.ingested_at) for r in df.collect())


def test_merging_in_any_order_gives_the_current_visits(spark, tmp_path):
    rng = random.Random(4)
    sent = [(f"v{rng.randrange(60)}", str(rng.randrange(9)), rng.randrange(20)) for _ in range(300)] + [(None, "1", 1)]
    table = stored_visits(spark, str(tmp_path), buckets=7)
    for i in range(0, len(sent), 101):
        table.merge(arrivals(spark, sent[i : i + 101]), current_visits)
    want = rows(current_visits(arrivals(spark, sent)))
    assert rows(table.read()) == want
    table.merge(arrivals(spark, sent[:101]), current_visits)
    assert rows(stored_visits(spark, str(tmp_path), buckets=99).read()) == want


def test_a_batch_rewrites_only_its_parts_and_a_stopped_one_nothing(spark, tmp_path, monkeypatch):
    table = stored_visits(spark, str(tmp_path), buckets=50)
    assert table.read().count() == 0 and table.merge(arrivals(spark, []), current_visits) == []
    assert len(table.merge(arrivals(spark, [(f"v{i}", "1", 1) for i in range(400)]), current_visits)) == 50
    before = table._state()["parts"]

    def stop(*_):
        raise RuntimeError("stop")
    with monkeypatch.context() as m:
        m.setattr(stored_table, "advance", stop)
        with pytest.raises(RuntimeError):
            table.merge(arrivals(spark, [("v7", "2", 2)]), current_visits)
    assert table._state()["parts"] == before
    changed = table.merge(arrivals(spark, [("v7", "2", 2), ("v8", "old", 0)]), current_visits)
    after = table._state()["parts"]
    assert len(changed) <= 2 and {b for b in after if after[b] != before[b]} == set(changed)
    found = {r.visit_id: r.room_number for r in table.read().collect()}
    assert len(found) == 400 and found["v7"] == "2" and found["v8"] == "1"


def test_registry_keeps_ids(spark, tmp_path):
    def keys(pairs):
        return spark.createDataFrame(pairs, "clinic string, room string")
    registry = KeyRegistry(spark, str(tmp_path), ("clinic", "room"), "id")
    assert registry.extend(keys([])) == 0 and registry.read().count() == 0
    assert registry.extend(keys([("b", "1"), ("b", "1"), ("c", None), ("d", "9")])) == 2
    assert registry.extend(keys([("a", "1"), ("b", "1"), ("a", "0")])) == 2
    assert registry.extend(keys([("a", "1")])) == 0
    assert sorted(map(tuple, registry.read().collect())) == [(1, "b", "1"), (2, "d", "9"), (3, "a", "0"), (4, "a", "1")]
    assert KeyRegistry(spark, str(tmp_path), ("clinic", "room"), "id").members == 4


def test_a_merge_moves_rows_once(spark):
    """Rows that are dealt by a column that follows from the key stay in their tasks."""
    dealt = arrivals(spark, [("v1", "1", 1)]).withColumn("part", F.length("visit_id")).repartitionById(4, "part")
    plan = current_visits(dealt, ["part"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
