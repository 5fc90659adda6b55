"""Cross-parsing against a plain parse, and held-out accuracy. All small texts are made up."""

import random

import numpy as np

from starweave.llm.language import STRETCH, CrossParser, language_report, learn_languages, symbols, with_language


def plain_phrases(text, reference):
    n = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in reference and text[at:at + 1] in reference:
            size += 1
        at, n = at + size, n + 1
    return n


def test_phrases_equal_a_plain_parse():
    rng = random.Random(1)
    references = {n: "".join(rng.choices(a, k=400)).encode() for n, a in (("x", "ab "), ("y", "abcd"))}
    references = {n: t.replace(b" ", b"\0") for n, t in references.items()}
    texts = ["".join(rng.choices("abcdE, ", k=k)).encode() for k in (0, 1, 30, 200, 700, 256)]
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])]
    got = CrossParser(references).phrases(offsets, np.frombuffer(b"".join(texts), np.uint8))
    for t, row in zip(texts, got, strict=True):
        own = symbols(np.array([0, len(t)]), np.frombuffer(t, np.uint8))[0].tobytes()
        parts = [own[i:i + STRETCH] for i in range(0, len(own), STRETCH)]
        assert list(row) == [sum(plain_phrases(p, references[name]) for p in parts) for name in "xy"]


def test_a_hundred_languages():
    rng = random.Random(2)
    texts = {}
    for i in range(100):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 7))) for _ in range(300)]
        texts[f"l{i:02}"] = [" ".join(rng.choices(words, k=k)).encode().replace(b" ", b"\0") for k in (1200, 40)]
    parser = CrossParser({name: t[0] for name, t in texts.items()})
    new = [texts[name][1] for name in parser.languages]
    count = parser.phrases(np.r_[0, np.cumsum([len(t) for t in new])], np.frombuffer(b"".join(new), np.uint8))
    assert list(count.argmin(axis=1)) == list(range(100))
    assert sum(a.nbytes for a in (parser.base, parser.owner, parser.target)) < 40 * sum(len(t[0]) for t in texts.values())


def test_odd_rows(spark):
    rows = [(i, "the cat and the dog " * 5 if i % 2 else "der hund und die katze " * 5, "en" if i % 2 else "de", 1) for i in range(80)]
    docs = spark.createDataFrame(rows + [(100, None, "en", 1), (101, "", "fr", 1), (102, "12 !?", "en", 1), (103, "слово", None, 1), (None, "The dog", None, 1)],
                                 "doc_id long, text string, lang string, lang_pred int")
    got = {r.doc_id: (r[4], r[5]) for r in with_language(docs, learn_languages(docs)).collect()}
    assert all(got[i][0] == ("en" if i % 2 else "de") for i in range(80))
    assert got[100] == got[101] == got[102] == ("und", 0.0)
    assert got[103][0] == "de" and got[103][1] == 0.5 and got[None][0] == "en"
    assert {r[4] for r in with_language(docs, {}).collect()} == {"und"}
    assert with_language(docs.where("false"), learn_languages(docs)).count() == 0


def test_held_out_accuracy(spark, sf001):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language_report(spark, sf001).collect() if r.held_out]
    wrong = [(r.doc_id, r.lang_pred, lang[r.doc_id], round(r.score, 2)) for r in rows if r.lang_pred != lang[r.doc_id]]
    assert len(wrong) <= 0.02 * len(rows), wrong
