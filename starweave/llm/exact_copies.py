"""Exact deduplication that treats frequent texts apart from the rest.

Texts are compared by SHA-256 digest. A Misra-Gries summary of each task, merged over tasks, names every
digest that could be frequent, in bounded space. Their true counts and survivors are then computed and
broadcast (at most ``COUNTERS`` rows), so that copies of frequent texts are decided where they lie.
All other digests occur at most ``2 / COUNTERS`` of all rows each and go through an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.batches import free_name

#: Counters of a summary; the most digests that are broadcast.
COUNTERS = 1000


def reduce_counters(digests: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge counters of one digest and keep ``size`` at most, by the Misra-Gries rule."""
    digests, where = np.unique(digests, return_inverse=True)
    counts = np.bincount(where, weights=counts).astype(np.int64)
    if len(counts) > size:
        counts = counts - np.partition(counts, -size - 1)[-size - 1]
        digests, counts = digests[counts > 0], counts[counts > 0]
    return digests, counts


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests, counts = np.zeros(0, "S64"), np.zeros(0, np.int64)
    for batch in batches:
        new = np.array(batch.column(0).to_pylist(), "S64")
        digests, counts = reduce_counters(np.r_[digests, new], np.r_[counts, np.ones(len(new), np.int64)], COUNTERS)
    yield pa.record_batch({"digest": pa.array(digests.astype(str).tolist(), pa.string()), "n": pa.array(counts)})


def frequent_texts(rows: DataFrame) -> DataFrame:
    """``(digest, frequent_keep, frequent_size)`` of the frequent digests of ``rows`` of ``(digest, id)``."""
    total = rows.count()
    candidates = (rows.select("digest").mapInArrow(_summaries, "digest string, n long").groupBy("digest").agg(F.sum("n").alias("n"))
                  .where(F.col("n") > total / (COUNTERS + 1)).select("digest"))
    return (rows.join(F.broadcast(candidates), "digest").groupBy("digest")
            .agg(F.max("id").alias("frequent_keep"), F.count(F.lit(1)).alias("frequent_size")))


def _decide(docs: DataFrame, text: str, id: str, only_kept: bool) -> tuple[DataFrame, dict[str, str]]:
    new = {n: free_name(docs, n) for n in ("text_sha256", "keep_id", "group_size", "kept", "frequent_keep", "frequent_size", "spread")}
    digest = F.sha2(F.coalesce(docs[text], F.lit("")).cast("binary"), 256)
    frequent = frequent_texts(docs.select(digest.alias("digest"), docs[id].alias("id")))
    frequent = frequent.toDF(new["text_sha256"], new["frequent_keep"], new["frequent_size"]).checkpoint()
    rows = docs.withColumn(new["text_sha256"], digest).join(F.broadcast(frequent), new["text_sha256"], "left")
    beaten = F.col(new["frequent_size"]).isNotNull() & ~F.col(id).eqNullSafe(F.col(new["frequent_keep"]))
    if only_kept:
        rows = rows.where(~beaten)
    # Rows that a frequent text's survivor has beaten need no partner: they spread over all tasks.
    rows = rows.withColumn(new["spread"], F.when(beaten, F.xxhash64(F.col(id))).otherwise(0))
    group = Window.partitionBy(new["text_sha256"], new["spread"])
    first = group.orderBy(F.col(id).desc_nulls_last())
    return rows.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col(new["frequent_size"]).isNotNull(), F.col(new["frequent_keep"])).otherwise(F.max(id).over(group)).alias(new["keep_id"]),
        F.coalesce(new["frequent_size"], F.count(F.lit(1)).over(group)).alias(new["group_size"]),
        (~beaten & (F.row_number().over(first) == 1)).alias(new["kept"]), new["text_sha256"]), new


def mark_exact_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with identical text the one with the largest id is kept; ``keep_id`` is that id. NULL counts
    as the empty text. A NULL id is below all others. Of repeated rows with the largest id, one is kept.
    A clashing column name gets a trailing underscore.
    """
    return _decide(docs, text, id, only_kept=False)[0]


def drop_exact_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``mark_exact_copies`` keeps; other copies of frequent texts are not shuffled."""
    rows, new = _decide(docs, text, id, only_kept=True)
    return rows.where(F.col(new["kept"])).select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return mark_exact_copies(docs).drop("text")
