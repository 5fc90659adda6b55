"""Whole-row deduplication and dense keys, on made-up literal rows."""

from pyspark.sql import functions as F

from starweave.operators.dedup import first_row_per_key, latest_per_key
from starweave.operators.keys import dense_key, extend_keys
from starweave.operators.ranking import top_k_with_ties


def test_survivor_is_a_whole_row(spark):
    for rows in ([("k", "a", "z"), ("k", "b", "y")], [("k", "b", "y"), ("k", "a", "z")]):
        df = spark.createDataFrame(rows, "id string, x string, y string")
        assert [tuple(r) for r in first_row_per_key(df, ["id"]).collect()] == [("k", "a", "z")]


def test_null_key_is_one_group_and_nulls_sort_last(spark):
    df = spark.createDataFrame([(None, None), (None, "b"), ("k", None), ("k", "a")], "id string, x string")
    got = sorted(first_row_per_key(df, ["id"]).collect(), key=lambda r: (r.id is None, r.id))
    assert [tuple(r) for r in got] == [("k", "a"), (None, "b")]


def test_latest_arrival_wins_then_smallest_text(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([("v", "old", t1), ("v", "zz", t2), ("v", "aa", t2), ("v", None, t2)],
                               "id string, x string, at timestamp")
    assert [tuple(r) for r in latest_per_key(df, ["id"], "at", ["x"]).collect()] == [("v", "aa", t2)]


def test_dense_key_same_at_any_partition_count(spark):
    rooms = [("Clinic A", r) for r in ("90", "100", "7", "100", "998", "10")] + [("Clinic B", "5"), ("clinic a", "1")]
    df = spark.createDataFrame(rooms, "clinic string, room string")
    results = []
    for n in (1, 7, 32):
        numbered = dense_key(df, ["clinic", "room"], "location_id", partitions=n)
        results.append(sorted(tuple(r) for r in numbered.table.collect()))
        assert numbered.members == 7
    assert results[0] == results[1] == results[2]
    ids = {(c, r): i for i, c, r in results[0]}
    assert ids[("Clinic A", "10")] == 1 and ids[("Clinic A", "100")] == 2 and ids[("Clinic A", "90")] == 4
    assert sorted(ids.values()) == list(range(1, 8))


def test_grouped_numbering_restarts_per_group(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "y"), ("a", "x"), ("b", "w")], "g string, k string")
    numbered = dense_key(df, ["k"], "id", partitions=3, group="g")
    got = sorted(tuple(r) for r in numbered.table.collect())
    assert got == [(1, "a", "x"), (1, "b", "w"), (2, "a", "y"), (2, "b", "x")]
    assert numbered.group_members == {"a": 2, "b": 2}


def test_extend_keys_keeps_old_ids(spark):
    old = dense_key(spark.createDataFrame([("m",), ("c",)], "k string"), ["k"], "id").table
    new = extend_keys(old, spark.createDataFrame([("a",), ("m",), ("z",)], "k string"), ["k"], "id")
    assert sorted(tuple(r) for r in new.table.collect()) == [(1, "c"), (2, "m"), (3, "a"), (4, "z")]
    assert new.members == 4


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", 1)], "name string, n long")
    got = sorted((r.name, r["rank"]) for r in top_k_with_ties(df, "n", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]
    assert top_k_with_ties(df, "n", 3).count() == 3
    assert sorted(r.name for r in top_k_with_ties(df, "n", 4).collect()) == ["a", "b", "c", "d"]
    assert top_k_with_ties(df.where(F.lit(False)), "n", 3).count() == 0


def test_grouped_extension_keeps_ids_and_numbers_new_members_after(spark):
    from starweave.plans.spec import GeneratedDimension, extend_generated
    dims = [GeneratedDimension("A", "a_id", ("x", "y")), GeneratedDimension("B", "b_id", ("z",))]
    existing = {"A": spark.createDataFrame([(1, "m", "1"), (2, "p", "1")], "a_id long, x string, y string"),
                "B": spark.createDataFrame([], "b_id long, z string")}
    # made-up rows: one known A member, two new A members, one new B member, one incomplete A key
    rows = spark.createDataFrame([("m", "1", "q"), ("a", "2", None), ("z", "0", None), (None, "5", None)],
                                 "x string, y string, z string")
    grown = extend_generated(rows, dims, existing)
    assert sorted(tuple(r) for r in grown["A"].table.collect()) == [(1, "m", "1"), (2, "p", "1"), (3, "a", "2"), (4, "z", "0")]
    assert sorted(tuple(r) for r in grown["B"].table.collect()) == [(1, "q")]
    assert grown["A"].members == 4 and grown["B"].members == 1


def test_aggregate_and_window_survivors_agree(spark, sf001):
    from starweave.operators.dedup import _first_row_by_aggregate
    from starweave.plans.visit_model import load_extract
    from starweave.sources.extract import EXTRACT_COLUMNS
    ex = load_extract(spark, sf001)
    order = ["ingested_at", *EXTRACT_COLUMNS[1:]]
    a = first_row_per_key(ex, ["visit_id"], order_by=order, descending=["ingested_at"])
    b = _first_row_by_aggregate(ex, ["visit_id"], order, ["ingested_at"])
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
