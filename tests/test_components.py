"""Connected components by rounds and by one task, against union-find. All edges are made up."""

import random

import pytest

from starweave.operators import components
from starweave.operators.components import connected_components


@pytest.mark.parametrize("finish", [0, 60, 1_000_000])
def test_equals_union_find(spark, monkeypatch, finish):
    monkeypatch.setattr(components, "FINISH", finish)
    rng = random.Random(6)
    order = rng.sample(range(300, 420), 120)
    edges = [(rng.randrange(250), rng.randrange(250)) for _ in range(150)] + list(zip(order, order[1:])) + [(500, 500), (None, 1), (2, None)]
    label = {}

    def root(i):
        while label.setdefault(i, i) != i:
            i = label[i]
        return i
    for a, b in edges:
        if None not in (a, b):
            a, b = sorted((root(a), root(b)))
            label[b] = a
    df = spark.createDataFrame(edges, "a long, b long").repartition(5)
    assert sorted(map(tuple, connected_components(df, "a", "b").collect())) == sorted((i, root(i)) for i in label)
    assert connected_components(df.where("false"), "a", "b").count() == 0
