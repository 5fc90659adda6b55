"""Token counts against the library on whole texts. All texts are made up."""

import os
import random

import pytest

from starweave.llm.token_counts import token_count_report, with_token_counts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encode(model):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=model).encode


def test_equals_the_library(spark, model, encode):
    rng = random.Random(5)
    parts = ["the", "The", "word", " ", "  ", "\n", "\t", "▁", "<s>", "</s>", "<0x0A>", "<unk>", "é", "中文", "\U0001f600", "1234", "...", "a" * 90, " ", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)] + ["", None, " ", "  ", "   ", " a ", "a  "]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, over_limit boolean")
    for r in with_token_counts(docs, model, limit=3).collect():
        n = len(encode(texts[r.doc_id] or ""))
        assert (r[3], r[4], r[5]) == (len((texts[r.doc_id] or "").encode()), n, n > 3), repr(texts[r.doc_id])
    assert with_token_counts(docs.where("false"), model).count() == 0


def test_report_over_the_documents_table(spark, sf001, encode):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: r.n_tokens for r in token_count_report(spark, sf001).collect()}
    assert got == {i: len(encode(t)) for i, t in texts.items()}
