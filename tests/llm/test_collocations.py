"""Collocations against plain counting of all phrases. All texts are made up."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starweave.llm import collocations as module
from starweave.llm.collocations import collocation_report, collocations


def want(docs, least, longest=5, top=2000):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = {p[:1] + q for p, a in frequent.items() for q in (p[1:-1], p[2:]) if counts[p[:1] + q] == a}
    rows = []
    for p, a in frequent.items():
        if p not in inside:
            lang, n = p[0], totals[p[0]]
            parts = [(counts[p[: k + 1]], counts[(lang, *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            rows.append((lang, -score, -a, " ".join(p[1:]).encode(), l, r, n))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return out


def random_docs(count=1500):
    rng = random.Random(3)
    words = ["a", "A", "b", "c", "É", "é", "new", "york", "New York", "in the end of it", "x\x00", "\x1f", "中文", "hot line that all share"]
    gaps = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", " - "]
    docs = [(rng.choice(["en", "de", None, "und", "en"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 25)))) for _ in range(count)]
    return docs + [("en", None), ("en", ""), (None, " . "), ("fr", "b " * 30_000), ("fr", "b " * 50)] + [("de", "Same text again, same text again")] * 40


@pytest.mark.parametrize("least,top,run", [(20, 2000, 1 << 21), (5, 30, 100)])
def test_equals_plain_counting(spark, monkeypatch, least, top, run):
    monkeypatch.setattr(module, "RUN", run)
    monkeypatch.setattr(module, "WORDS", run)
    docs = random_docs()
    df = spark.createDataFrame(docs, "lang string, text string").withColumn("key", F.lit(1)).withColumn("N", F.lit(2)).repartition(7)
    assert sorted(tuple(r) for r in collocations(df, least=least, top=top).collect()) == sorted(want(docs, least, top=top))


def test_large_counts_and_empty_tables(spark):
    df = spark.createDataFrame([("en", "a b")] * 3, "lang string, text string")
    assert [tuple(r) for r in collocations(df, least=3, longest=2).collect()] == [("en", 1, "a b", 3, 3, 3, 6, 2000)]
    assert collocations(df, least=4).count() == 0
    assert collocations(df.where("false")).count() == 0


def test_report_over_the_documents_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in collocation_report(spark, root).collect()) == sorted(want(docs, 100))
