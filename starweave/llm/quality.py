"""Document quality from boosted trees over statistics of whole texts.

Statistics are counts of byte kinds, words, lines and their repetition, taken for blocks of documents at
once. The trees are fitted on the driver from at most ``SAMPLE`` labelled documents, which are chosen by
hash over all labels; only their statistics leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.batches import blocks, free_name, utf8
from starweave.llm.boosted_trees import BoostedTrees, fit
from starweave.llm.windows import Fingerprints, word_prints

SAMPLE = 20_000

_KINDS = ("lower", "upper", "digit", "space", "line", "stop", "comma", "shout", "quote", "bar", "symbol", "high")
_KIND = np.full(256, _KINDS.index("symbol"), np.int64)
for _kind, _bytes in (("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)), ("space", b" \t\r"), ("line", b"\n"),
                      ("stop", b"."), ("comma", b",;:"), ("shout", b"!?"), ("quote", b"\"'()-"), ("bar", b"|"), ("high", range(128, 256))):
    _KIND[list(_bytes)] = _KINDS.index(_kind)


def _distinct(row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Distinct values of each row."""
    order = np.lexsort((value, row))
    r, v = row[order], value[order]
    return np.bincount(r[np.r_[True, (r[1:] != r[:-1]) | (v[1:] != v[:-1])]] if len(r) else r, minlength=n)


def statistics(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row of numbers for each text of a block; an empty text has zeros only."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * len(_KINDS) + _KIND[data], minlength=n * len(_KINDS)).reshape(n, -1)
    row, word, start, stop = word_prints(offsets, data)
    words = np.bincount(row, minlength=n)
    length = stop - start
    pair = word[1:] * np.uint64(3) + word[:-1]
    same = row[1:] == row[:-1]
    capital = (_KIND[data[start]] == 1) if len(start) else np.zeros(0, bool)
    line_end = np.flatnonzero(np.isin(np.arange(len(data)), offsets[1:] - 1) | (data == 10)) + 1
    line_start = np.r_[0, line_end[:-1]][: len(line_end)]
    lines = Fingerprints(data).slices(line_start, line_end) if len(line_end) else np.zeros(0, np.uint64)
    line_row = owner[line_start] if len(line_start) else np.zeros(0, np.int64)
    n_lines = np.bincount(line_row, minlength=n)
    per = lambda value, whole: value / np.maximum(whole, 1)
    return np.column_stack([
        np.log1p(sizes), np.log1p(words), per(kinds, sizes[:, None]),
        per(np.bincount(row, length, n), words), per(np.bincount(row, length.astype(float) ** 2, n), words),
        per(_distinct(row, word, n), words), per(_distinct(row[1:][same], pair[same], n), words),
        per(np.bincount(row[1:][same & (word[1:] == word[:-1])], minlength=n), words),
        per(np.bincount(row[capital], minlength=n), words), per(words, n_lines), per(_distinct(line_row, lines, n), n_lines)])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text, given as bytes."""
    rows = [statistics(offsets, data) for _, _, offsets, data in blocks(texts)]
    return pa.array([r.tolist() for block in rows for r in block], pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", label: str = "quality",
                sample: int = SAMPLE) -> BoostedTrees:
    """Fit trees to labels 0 and 1 of at most ``sample`` documents; NULL labels and ids are ignored."""
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).groupBy(id).agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64(id), id).limit(sample)
    rows = (docs.select(F.col(id), utf8(text).alias("text")).join(F.broadcast(chosen), id)
            .select(id, "label", text_statistics("text").alias("x")).toPandas().sort_values(id, kind="stable"))
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), -1 if len(rows) else 1)
    return fit(x, rows["label"].to_numpy(float))


def quality_score(spark: SparkSession, text: Column, trees: BoostedTrees) -> Column:
    """The probability that a text is of label 1; NULL counts as the empty text."""
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [shared.value.predict(statistics(offsets, data)) for _, _, offsets, data in blocks(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(utf8(text))


def with_quality(docs: DataFrame, trees: BoostedTrees, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Every row gets a score, also for NULL and empty texts; equal texts get equal scores. A clashing
    column name gets a trailing underscore.
    """
    score, predicted = free_name(docs, "score"), free_name(docs, "predicted")
    scored = docs.withColumn(score, quality_score(docs.sparkSession, docs[text], trees))
    return scored.withColumn(predicted, (F.col(score) >= 0.5).cast("int"))


def fold(id: str | Column, folds: int) -> Column:
    """A stable fold number from the checksum of the id; a NULL id is in fold 0."""
    text = F.coalesce((F.col(id) if isinstance(id, str) else id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document. A third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = with_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
