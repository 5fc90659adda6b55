"""The cleaning stages on made-up documents and on the documents table."""

import random

import corpus_pipeline


def test_stages_take_effect_on_the_documents_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    good = corpus_pipeline.good_quality(spark, docs, sf001)
    kept = {r.doc_id for r in good.select("doc_id").collect()}
    assert sum((i in kept) == (q == 1) for i, q in labels.items()) > 0.97 * len(labels)
    result = corpus_pipeline.run(spark, sf001)
    texts = [r.text for r in result.collect()]
    assert len(texts) == len(set(texts)) > 100
    assert result.columns[: len(docs.columns)] == docs.columns


def test_clean_documents_stay(spark, tmp_path):
    rng = random.Random(0)
    some = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    item = some(30)
    rows = [(i, some(60)) for i in range(40)]
    rows += [(40, rows[0][1]), (41, rows[1][1] + " more"), (42, some(20) + " " + item + " " + some(20))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.one_of_equal_texts, corpus_pipeline.one_of_near_copies, corpus_pipeline.no_benchmark_text):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    got = {r.doc_id: r.text for r in docs.collect()}
    assert set(got) == {*range(1, 41), 42}
    assert all(got[i] == t for i, t in rows[1:40]) and item not in got[42] and len(got[42].split()) == 40
