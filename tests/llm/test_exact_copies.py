"""Exact deduplication, also of frequent texts. All texts are made up."""

import hashlib
from collections import defaultdict

import numpy as np

from starweave.llm import exact_copies
from starweave.llm.exact_copies import drop_exact_copies, exact_copy_report, mark_exact_copies, reduce_counters


def want(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def test_frequent_and_rare_copies(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "COUNTERS", 3)
    rows = [(i, ["hot", "warm", None, "", f"t{i % 50}", f"u{i}"][min(5, i % 9)]) for i in range(500)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, Kept int, digest int").repartition(6)
    got = sorted((r[0], r[4], r[5], r[6], r[7]) for r in mark_exact_copies(docs).collect())
    assert got == want(rows)
    assert sorted(r.doc_id for r in drop_exact_copies(docs).collect()) == [g[0] for g in got if g[3]]
    assert drop_exact_copies(docs).columns == docs.columns


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = mark_exact_copies(docs).collect()
    assert sorted((r.text, str(r.keep_id), r.group_size) for r in rows if r.kept) == [("a", "1", 3), ("b", "None", 2)]
    assert drop_exact_copies(docs).count() == 2
    assert mark_exact_copies(docs.where("false")).count() == 0


def test_counters_keep_every_frequent_digest():
    rng = np.random.default_rng(1)
    digests = np.where(rng.random(5000) < 0.3, 7, rng.integers(0, 2000, 5000)).astype(str).astype("S64")
    kept, counts = np.zeros(0, "S64"), np.zeros(0, int)
    for part in np.split(digests, 10):
        kept, counts = reduce_counters(np.r_[kept, part], np.r_[counts, np.ones(len(part), int)], 10)
        assert len(kept) <= 10
    assert b"7" in kept and counts[kept == b"7"][0] >= (digests == b"7").sum() - 5000 / 11


def test_report_over_the_documents_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copy_report(spark, sf001).collect())
    assert got == want(docs)
