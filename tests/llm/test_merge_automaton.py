"""Encoding by the merge automaton against the library, and decoding back. All texts are made up."""

import hashlib
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm.merge_automaton import Automaton, Encoder, Vocabulary, byte_signs, decode, parts, round_trip_report, with_token_ids, words


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def vocabulary(file):
    return Vocabulary(file)


def test_words_are_split_as_the_library_does(library):
    for c in [*range(0xD800), *range(0xE000, 0x110000)]:
        text = f"a{chr(c)} {chr(c)}1"
        assert words(text) == [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)], hex(c)


def test_equals_the_library(spark, library, vocabulary):
    rng = random.Random(5)
    parts = ["the", " the", "tion", "a", "aa", "e", " ", "  ", "\n", "\t", "'s", "é", "中文", "\U0001f600", "1234", "...", "-" * 9, "\0", "<|endoftext|>", "<|end", " ", "ж"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)] + ["", None, " ", "  ", "ab" * 40_000, "a" * 50_000, "the same", "the same"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, Token_Ids long")
    coded = with_token_ids(docs, vocabulary)
    got = coded.select("doc_id", "token_ids_", decode(spark, F.col("token_ids_"), vocabulary).alias("back")).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.token_ids_ == library.encode(text, add_special_tokens=False).ids, repr(text[:99])
        assert r.back == library.decode(r.token_ids_, skip_special_tokens=False) == text
    assert with_token_ids(docs.where("false"), vocabulary).count() == 0


def test_decoding_of_any_ids(spark, library, vocabulary):
    rng = random.Random(6)
    lists = [[rng.randrange(50257) for _ in range(rng.randint(0, 9))] for _ in range(500)] + [[128, 200], [-1, 64, 99_999], None]
    rows = spark.createDataFrame(list(enumerate(lists)), "i long, ids array<int>")
    for r in rows.select("i", decode(spark, F.col("ids"), vocabulary).alias("text")).collect():
        known = [t for t in lists[r.i] or [] if 0 <= t < 50257]
        assert r.text == library.decode(known, skip_special_tokens=False)


def test_long_texts_are_cut_between_words():
    rng = random.Random(8)
    for _ in range(500):
        text = "".join(rng.choices(["ab", " ", "  ", "\n", "1", ".", "\x1c", "\u00a0"], k=60))
        assert [w for p in parts(text, 7) for w in words(p)] == words(text)


def merged(word, ranks):
    """Apply each merge in turn to the whole word."""
    parts = list(word)
    for u, v in ranks:
        at = 0
        while at < len(parts) - 1:
            if parts[at : at + 2] == [u, v]:
                parts[at : at + 2] = [u + v]
            at += 1
    return parts


def test_automaton_of_made_up_merges():
    rng = random.Random(7)
    for _ in range(150):
        texts, merges = list("abc"), []
        while len(merges) < 12:
            u, v = rng.choice(texts), rng.choice(texts)
            if u + v not in texts:
                texts.append(u + v)
                merges.append((u, v))
        known = {t: i for i, t in enumerate([*byte_signs(), *texts[3:]])}
        names, encoder = {i: t for t, i in known.items()}, Encoder(Automaton(known, merges))
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randint(1, 14)))
            assert [names[i] for i in encoder.ids(word.encode())] == merged(word, merges), (merges, word)


def test_other_files_are_refused(tmp_path, file):
    with open(file, encoding="utf-8") as f:
        spec = json.load(f)
    spec["normalizer"] = {"type": "Lowercase"}
    other = tmp_path / "other.json"
    other.write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(str(other))


def test_report_over_the_documents_table(spark, sf001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = round_trip_report(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
