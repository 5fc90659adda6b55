"""Raking against the same steps in numpy, and the draw. All small tables are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm.mixing import mix_documents, mix_sources, mixture_report, rake, tempered_targets, word_count


def test_margins_fit_their_targets(spark):
    rng = np.random.default_rng(8)
    rows = [(f"s{i}", f"l{j}", int(rng.integers(1, 10**6))) for i in range(6) for j in range(4)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    shares = {"source": [0.5, 0.1, 0.1, 0.1, 0.1, 0.1], "lang": [0.4, 0.3, 0.2, 0.1]}
    targets = spark.createDataFrame([(m, f"{m[0]}{i}", s) for m, own in shares.items() for i, s in enumerate(own)], "margin string, value string, share double")
    got = {(r.source, r.lang): r.weight for r in rake(cells, ["source", "lang"], targets).collect()}
    table = np.array([[got[f"s{i}", f"l{j}"] for j in range(4)] for i in range(6)])
    assert np.allclose(table.sum(1) / table.sum(), shares["source"], atol=2e-3)
    assert np.allclose(table.sum(0) / table.sum(), shares["lang"], atol=2e-3)
    start = np.array([t for *_, t in rows], float).reshape(6, 4)
    odds = lambda t: t[0, 0] * t[1, 1] / (t[0, 1] * t[1, 0])
    assert odds(table) == pytest.approx(odds(start))


def test_draw_follows_the_targets(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "small").alias("Source"),
                                     F.lit("one two three").alias("text"), F.lit(1).alias("N_tokens"))
    targets = spark.createDataFrame([("source", "big", 0.5), ("source", "small", 0.25), ("source", "(none)", 0.25)], "margin string, value string, share double")
    drawn = mix_sources(docs, {"source": docs["Source"]}, word_count(docs["text"]), targets=targets)
    assert drawn.columns == [*docs.columns, "n_tokens_", "probability"]
    count = {r.Source: r["count"] for r in drawn.groupBy("Source").count().collect()}
    assert count["small"] == count[None] == 2000 and abs(count["big"] - 4000) < 250


def test_short_cells_repeat_within_the_budget(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"), F.lit("one two three").alias("text"))
    targets = spark.createDataFrame([("source", "big", 0.5), ("source", "small", 0.5)], "margin string, value string, share double")
    drawn = mix_sources(docs, {"source": docs["source"]}, word_count(docs["text"]), targets=targets, budget=1.0)
    count = {r.source: (r.rows, r.n) for r in drawn.groupBy("source").agg(F.count("*").alias("rows"), F.sum("copies").alias("n")).collect()}
    assert abs(count["big"][0] - 10000) < 300 and count["big"][0] == count["big"][1]
    assert count["small"][0] == 4000 and abs(count["small"][1] - 10000) < 200
    assert {r.copies for r in drawn.where("source = 'small'").select("copies").distinct().collect()} == {2, 3}


def test_a_rare_value_does_not_thin_the_others(spark):
    docs = spark.range(20000).select("id", F.lit("web").alias("source"), F.when(F.col("id") == 0, "xx").when(F.col("id") % 2 == 0, "de").otherwise("en").alias("lang"),
                                     F.when(F.col("id") == 0, "a b c d e").otherwise(F.repeat(F.lit("word "), 100)).alias("text")).withColumnRenamed("id", "doc_id")
    drawn = mix_documents(docs)
    assert drawn.count() > 0.98 * 20000
    assert drawn.where("lang = 'xx'").first().copies > 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a"), (2, " x  y\n", "b")], "doc_id long, text string, source string")
    margins = {"source": docs["source"]}
    rows = mix_sources(docs, margins, word_count(docs["text"])).collect()
    assert sorted(r.n_tokens for r in rows) == [0, 0, 0, 3]
    assert mix_sources(docs.where("false"), margins, word_count(docs["text"])).count() == 0
    assert tempered_targets(spark.createDataFrame([("a", 9), ("b", 1)], "source string, tokens long"), ["source"], 0.5).orderBy("value").collect()[0].share == 0.75


def test_report_moves_shares_towards_even(spark, sf001):
    drawn = mixture_report(spark, sf001)
    share = lambda d: {r.lang: r.n for r in d.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    before, after = share(spark.read.parquet(f"{sf001}/documents.parquet")), share(drawn)
    assert max(after.values()) / sum(after.values()) < max(before.values()) / sum(before.values())
    assert drawn.agg(F.max("probability")).first()[0] == pytest.approx(1)
