"""Benchmark search against a plain scan of all windows. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from starweave.llm import decontaminate
from starweave.llm.decontaminate import benchmark_overlap_report, cut_benchmark_text, find_benchmark_text
from starweave.llm.fm_index import FMIndex

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute(docs, items):
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    sizes = {len(w) for w in windows}
    out = {}
    for i, t in docs:
        w, hit, ids = words(t), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[k:k + n]))) is not None:
                    hit.update(range(k, k + n))
                    ids |= {str(x) for x in own if x is not None}
        out[i] = (len(w), len(hit), sorted(ids))
    return out


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(1, 5, 3000)
    phrases = rng.integers(1, 6, (200, 5))
    lengths = rng.integers(1, 6, 200)
    index = FMIndex(text)
    for p, n, a, b in zip(phrases, lengths, *index.search(phrases, lengths), strict=True):
        want = [i for i in range(len(text) - n + 1) if (text[i:i + n] == p[:n]).all()]
        assert sorted(index.locate(np.arange(a, b))) == want


@pytest.mark.parametrize("block", [16 << 20, 200])
def test_equals_a_plain_scan(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choices(["ab", "Cd", "é", "x1", "yy", "zé", "QQ"], k=n))
    items = [(i, some(rng.randint(1, 30) if i % 7 else 2)) for i in range(30)] + [(None, some(12)), (3, some(15)), (90, ""), (91, None)]
    docs = []
    for i in range(120):
        text = some(rng.randint(0, 30))
        for _ in range(rng.randint(0, 2)):
            w = (rng.choice(items)[1] or "").split()
            text += rng.choice([" ", ", ", "\n"]) + "! ".join(w[rng.randint(0, 3):]).upper() + " " + some(3)
        docs.append((i, text))
    docs += [(500, None), (501, ""), (502, "...")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, Items int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute(docs, items)
    texts = dict(docs)
    for r in find_benchmark_text(df, bench).collect():
        assert (r[3], sum(x.last - x.first for x in r[4]), r[5]) == want[r.doc_id]
        for x in r[4]:
            assert words(texts[r.doc_id].encode()[x.start:x.stop].decode()) == words(texts[r.doc_id])[x.first:x.last]


def test_cutting_leaves_clean_texts_alone(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Start, {item.upper()}! End", 9), (2, "one two three", 13), (None, None, None)],
                                 "doc_id long, text string, n_chars long")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(map(tuple, cut_benchmark_text(docs, bench).collect()), key=str) == [
        (1, "Start, ! End", 12), (2, "one two three", 13), (None, None, None)]
    assert cut_benchmark_text(docs, bench.where("false")).collect() == docs.collect()
    assert cut_benchmark_text(docs.where("false"), bench).count() == 0


def test_report_over_the_documents_table(spark, sf001):
    read = lambda t: [tuple(r)[:2] for r in spark.read.parquet(f"{sf001}/{t}.parquet").collect()]
    want = brute(read("documents"), read("benchmark"))
    rows = benchmark_overlap_report(spark, sf001).collect()
    assert sum(r.contaminated for r in rows) > 0
    for r in rows:
        n, hit, ids = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(ids), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
