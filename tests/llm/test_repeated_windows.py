"""Removal of repeated passages against a brute-force count of all windows. All texts are made up."""

import hashlib
import random
from collections import Counter

import pytest

from starweave.llm.repeated_windows import remove_repeats, repeated_text_report


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        hit = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                hit[i:i + length] = b"\1" * length
        out.append((bytes(b for b, h in zip(d, hit) if not h), sum(hit), len([x for x in bytes(hit).split(b"\0") if x])))
    return out


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghié") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.mark.parametrize("length", [40, 400])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    scale = length // 40
    shared = [words(rng, 12 * scale) for _ in range(4)]
    texts = []
    for i in range(60):
        parts = [words(rng, rng.randint(1, 30 * scale))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            parts += [s[rng.randint(0, 20 * scale):][: rng.randint(20, 80) * scale], words(rng, rng.randint(0, 5))]
        texts.append(" ".join(parts))
    texts += texts[:5] + ["", None, "a" * (3 * length), "ab " * length, "x" * length, "x" * (length - 1), texts[7][3:]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, removed int").repartition(5)
    got = {r.doc_id: (bytes(r.kept), sum(s.stop - s.start for s in r.removed_), len(r.removed_))
           for r in remove_repeats(docs, length=length).collect()}
    for i, want in enumerate(brute(texts, length)):
        assert got[i] == want, i


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "q" * 30 + "".join(chr(97 + i % 23) for i in range(500))
    docs = spark.createDataFrame([(None, text), (None, text), (1, None), (2, "short")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeats(docs).collect())
    assert got == [(0, 0), (0, 0), (1, 0), (2, 5)]
    assert remove_repeats(docs.where("false")).count() == 0


def test_report_over_the_documents_table(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = dict(zip(docs, brute(docs.values(), 400), strict=True))
    rows = repeated_text_report(spark, sf001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        kept, removed, spans = want[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(docs[r.doc_id].encode()), removed, spans)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_report_returns_the_remaining_text(spark, tmp_path):
    rng = random.Random(5)
    passage, clean = "x" + words(rng, 90) + "x", words(rng, 90)
    # Made-up texts. They also share the space before the passage and the first byte of é and è, so that a cut splits these characters.
    texts = ["one " + passage + "é", "two " + passage + "è", clean, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text for r in repeated_text_report(spark, str(tmp_path)).collect()}
    assert got == {0: "one\ufffd", 1: "two\ufffd", 2: clean, 3: ""}
