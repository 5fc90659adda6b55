"""Hard negatives against a search of all pairs. All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import hard_negatives
from starweave.llm.hard_negatives import bit_planes, hard_negative_report, inner_products, mine_hard_negatives, subset_sums


def want(rows, is_anchor, positives=5, negatives=10, band=(30, 90)):
    """Every anchor against every row, in plain loops."""
    whole = [(i, l, [math.floor(256 * float(np.float32(x))) for x in v]) for i, l, v in rows
             if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, l, v in whole:
        if not is_anchor(i):
            continue
        near = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in whole if j != i)
        for s, p, _ in [n for n in near if n[2] == l][:positives]:
            hard = [n for n in near if n[2] != l and band[0] * -s <= 100 * -n[0] <= band[1] * -s][:negatives]
            out |= {(i, p, k, n[1], -s, -n[0]) for k, n in enumerate(hard, 1)}
    return out


def test_products_are_exact():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-70000, 70000, (5, 24)), rng.integers(-300, 300, (2000, 24))
    assert (inner_products(subset_sums(a), bit_planes(b)) == b @ a.T).all()
    assert (inner_products(subset_sums(a), bit_planes(b[:1] * 0)) == 0).all()


@pytest.mark.parametrize("size", [4, 10_000])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ANCHORS", size)
    rng = np.random.default_rng(1)
    hot = [0.5, -0.25, 0.125]
    vectors = [hot if i % 3 == 0 else rng.normal(size=int(rng.choice([3, 11]))).round(1).tolist() for i in range(300)]
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors)]
    rows += [(300, None, hot), (310, 1, None), (320, 1, [1.0, None]), (330, 1, [float("nan")]), (340, 2, [float("inf")]), (350, 1, []), (-10, 2, hot)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit(1)).repartition(5)
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == want(rows, lambda i: i % 10 == 0)


@pytest.mark.parametrize("scale", [1.0, 30_000.0])
def test_many_rows_in_one_task(spark, scale):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(9000, 8)).astype(np.float32) * np.float32(scale / 5)).tolist()
    rows = [(i, i % 4, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").coalesce(1)
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 1000 == 0).collect()]
    assert len(got) == 450 and set(got) == want(rows, lambda i: i % 1000 == 0)


def test_few_rows_repeats_and_empty_tables(spark):
    df = spark.createDataFrame([(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.5]), (2, 2, [0.5])], "vec_id long, label int, embedding array<double>")
    got = sorted(tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") == 0).collect())
    assert got == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert mine_hard_negatives(df, F.lit(False)).count() == 0
    assert mine_hard_negatives(df.where("false"), F.lit(True)).count() == 0


def test_report_over_the_embeddings_table(spark, sf001):
    rows = [(r.vec_id, r.label, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    moved = [(i, (l + 1) % 10 if i % 7 == 0 and l is not None else l, v) for i, l, v in rows]
    got = [tuple(r) for r in hard_negative_report(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == want(moved, lambda i: i % 100 == 0)
