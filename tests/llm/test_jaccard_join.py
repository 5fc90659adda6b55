"""The Jaccard join against a comparison of all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm.jaccard_join import divide_regions, drop_near_copies, find_regions, in_company, jaccard_components, link_groups, near_copy_report, spanning_links

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, words):
    w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()


def brute(docs, words, percent):
    """Component by union-find over all pairs that share a shingle."""
    sets = {i: shingles(t, words) for i, t in docs.items()}
    parent = {i: i for i in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in sets.items():
        for g in s:
            holders.setdefault(g, []).append(i)
    for i, s in sets.items():
        for j in {j for g in s for j in holders[g] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in docs}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_equals_all_pairs(spark, words, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 4, 8, 15, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", " \t"]).join(copy).upper())
    texts += ["", None, "  ", "é É", "É é", "one", "ONE "]
    docs = dict(enumerate(texts, start=5))
    df = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, N_shingles int").repartition(4)
    got = {r[0]: (r[3], r[4]) for r in jaccard_components(df, words=words, percent=percent).collect()}
    assert got == brute(docs, words, percent)


def test_dividing_regions_loses_no_close_pair(spark):
    rng = np.random.default_rng(3)
    centres = [rng.integers(0, 10**9, 60) for _ in range(6)]
    rows = []
    for n in range(240):
        own = centres[n % 6 if n % 2 else 0].copy()
        own[rng.integers(0, 60, rng.integers(0, 9))] = rng.integers(0, 10**9)
        rows.append((7, n, sorted({int(v) for v in own})))
    members = spark.createDataFrame(rows, "region long, node long, shingles array<long>")
    parts = divide_regions(members.drop("region"), members.drop("shingles"), 80, limit=50).groupBy("region").agg(F.collect_set("node").alias("n")).collect()
    assert max(len(p.n) for p in parts) <= 50
    together = {(a, b) for p in parts for a in p.n for b in p.n}
    sets = {n: set(s) for _, n, s in rows}
    for a in sets:
        for b in sets:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                assert (a, b) in together


def near_copies(count):
    """Many copies of one set that differ in some shingles, and others that are a little too far off or reach them over a chain."""
    rng = np.random.default_rng(9)
    base = rng.integers(0, 10**12, 60)
    sets = {}
    for n in range(count):
        own = base.copy()
        changed = rng.integers(0, 5) if n % 40 else rng.integers(6, 14)
        own[rng.permutation(60)[:changed]] = rng.integers(0, 10**12, changed)
        sets[n] = sorted({int(v) for v in own})
    return sets


def components(sets, pairs, percent=80):
    label = {n: n for n in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            label[b] = a
    return {n: root(n) for n in sets}


def test_a_group_of_copies_is_linked_in_linear_work(spark):
    rows = {}
    for count in (400, 800):
        sets = near_copies(count)
        df = spark.createDataFrame(list(sets.items()), "node long, shingles array<long>").repartition(3).checkpoint()
        regions, links = link_groups(df, df.select("node", F.lit(7).cast("long").alias("region")), 80, limit=100)
        parts = regions.groupBy("region").agg(F.collect_set("node").alias("n")).collect()
        whole = {n: set(s) for n, s in sets.items()}
        found = [(r.node, r.hub) for r in links.collect()] + [(a, b) for p in parts for a in p.n for b in p.n if a < b]
        assert components(whole, found) == components(whole, [(a, b) for a in sets for b in range(a)])
        rows[count] = sum(len(p.n) for p in parts) + links.count()
    assert rows[800] < 2.5 * rows[400]


def test_chained_regions_are_looked_up_again(spark):
    """Sets that share a passage chain to one region; linked pairs stay together, lone sets leave."""
    rng = np.random.default_rng(5)
    passages = [rng.integers(0, 10**12, 20) for _ in range(5)]
    sets = {}
    for n in range(0, 300, 3):
        base = np.r_[passages[n % 5], passages[(n + 1) % 5], rng.integers(0, 10**12, 40)]
        copy = base.copy()
        copy[-rng.integers(1, 12):] = rng.integers(0, 10**12)
        lone = np.r_[passages[n % 5], rng.integers(0, 10**12, 60)]
        sets |= {n: base, n + 1: copy, n + 2: lone}
    sets = {n: sorted({int(v) for v in s}) for n, s in sets.items()}
    df = spark.createDataFrame(list(sets.items()), "node long, shingles array<long>").repartition(3)
    stay = {r.node for r in in_company(df, 80, 64).collect()}
    linked = {(a, b) for a in sets for b in sets if a < b
              and 100 * len(set(sets[a]) & set(sets[b])) >= 80 * len(set(sets[a]) | set(sets[b]))}
    assert linked and {n for pair in linked for n in pair} <= stay
    assert not {n for n in sets if n % 3 == 2} & stay
    region = {}
    for r in find_regions(df, 80, 64, limit=20).collect():
        region.setdefault(r.node, set()).add(r.region)
    assert all(region[a] & region[b] for a, b in linked)


def test_links_in_a_region():
    a, b = np.arange(100), np.arange(4, 104)
    assert spanning_links([a, b, np.arange(500, 600), np.arange(8, 108)], 90).tolist() == [0, 0, 2, 0]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (4, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.component_id) for r in jaccard_components(df).collect())
    assert got == [("3", 3), ("3", 3), ("4", 4), ("None", 3)]
    assert jaccard_components(df.where("false")).count() == 0
    assert sorted(r.doc_id for r in drop_near_copies(df).collect()) == [3, 3, 4]


def test_report_over_the_documents_table(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_report(spark, sf001).collect()}
    assert got == brute(docs, 3, 90)
