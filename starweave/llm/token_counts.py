"""Token counts of whole texts under a SentencePiece BPE model.

No piece of such a model holds a space after another character, so merges never reach over the start of
a space. A text is therefore the sum of its pre-tokens: words with the spaces before them. Which
vocabulary strings encode as one token by themselves is found out once, on the driver; words among them
are counted by lookup, and only the other words are merged by the library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.batches import free_name, utf8

#: Merged words that a task remembers; beyond it the memory starts afresh.
REMEMBERED = 400_000
#: Longer words are merged each time. In scripts without spaces a "word" can be a whole paragraph.
LONGEST_REMEMBERED = 40
LIMIT = 4096
SPACE = "▁"


def whole_tokens(model: bytes) -> set[str]:
    """The words that encode as one token. Fails for models whose merges could reach over spaces."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rule = spec.normalizer_spec
    pieces = [p.piece for p in spec.pieces]
    if (rule.precompiled_charsmap or rule.remove_extra_whitespaces or not rule.add_dummy_prefix or not rule.escape_whitespaces
            or spec.trainer_spec.model_type != spec.trainer_spec.BPE or any(SPACE in p.lstrip(SPACE) for p in pieces)):
        raise ValueError("this model normalizes text or merges over spaces; encode whole texts instead")
    words = [p[1:] for p in pieces if len(p) > 1 and p[0] == SPACE and p[1] != SPACE]
    tokens = SentencePieceProcessor(model_proto=model).encode(words, num_threads=1)
    return {w for w, t in zip(words, tokens, strict=True) if len(t) == 1}


class WordCounts(dict):
    """Tokens of each word at a word start; words not seen yet are merged by the library."""

    def __init__(self, model: bytes, whole: set[str]):
        from sentencepiece import SentencePieceProcessor

        self.encode = SentencePieceProcessor(model_proto=model).encode
        self.whole = whole
        super().__init__(dict.fromkeys(whole, 1))

    def __missing__(self, word: str) -> int:
        n = len(self.encode(word))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) > REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[word] = n
        return n

    def of_text(self, text: str) -> int:
        if not text:
            return 0
        if SPACE in text:  # the model's own sign for a space
            return len(self.encode(text))
        words = text.split(" ")
        if "" not in words:
            return sum(map(self.__getitem__, words))
        total = spaces = 0
        for word in words:
            if word:
                total += self[" " * spaces + word]
                spaces = 0
            else:
                spaces += 1
        return total + (self[" " * (spaces - 1)] if spaces > 1 else spaces)


def token_count(spark: SparkSession, text: Column, model_file: str) -> Column:
    """The number of tokens of ``text``, without begin or end tokens; 0 for NULL."""
    with open(model_file, "rb") as f:
        model = f.read()
    shared = spark.sparkContext.broadcast((model, whole_tokens(model)))

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = WordCounts(*shared.value)
        for batch in texts:
            yield pa.array([counts.of_text(t.as_py().decode("utf-8", "replace")) for t in batch], pa.int64())

    return count(utf8(text))


def with_token_counts(docs: DataFrame, model_file: str, text: str = "text", limit: int = LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text.

    NULL and empty texts have no bytes and no tokens. Each row counts for itself, repeated or not. A
    clashing column name gets a trailing underscore.
    """
    n_bytes, n_tokens, over = (free_name(docs, n) for n in ("n_bytes", "n_tokens", "over_limit"))
    counted = docs.select("*", F.octet_length(utf8(docs[text])).cast("long").alias(n_bytes),
                          token_count(docs.sparkSession, docs[text], model_file).alias(n_tokens))
    return counted.withColumn(over, F.col(n_tokens) > limit)


def token_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
