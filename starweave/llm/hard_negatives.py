"""Hard negatives for contrastive training: wrong answers that score nearly as well as right ones.

Scores are exact integer inner products, computed by table lookup (the Four-Russians method). For every
eight dimensions of an anchor the sums of all 256 subsets of its components are laid out once. A candidate
is packed into bit planes, so that one byte names the subset of a group whose components have a given bit.
Looking the bytes up plane by plane, doubling the total in between, gives the whole product.

Anchors are taken in rounds of at most ``ANCHORS``, each broadcast to all tasks. A round reads the vectors twice:
for the best rows of the anchor's own label, then for rows of other labels in the band below each of those.
A task returns its best rows only, so what is shuffled follows the anchors, not the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.session import work_folder

#: Anchors of a round. With 64 dimensions they take 8 MB.
ANCHORS = 16_384
#: Anchors and rows scored at a time, so that tables and totals stay in a core's cache.
TILE, ROWS = 128, 1024
_NONE = np.iinfo(np.int64).min
#: Scores times the rows they are ordered with stay below this.
_MOST = 1 << 61

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, subset, anchor]``: the sum of each subset of each eight components of each anchor."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + groups[:, i : i + 1]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``[plane, row, group]``: the bits of eight components each as one byte, the sign's plane first."""
    bits = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits(((vectors >> b) & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(bits - 1, -1, -1)])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``[row, anchor]``: the exact inner product of every row with every anchor."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    for at in range(0, len(total), ROWS):
        part = total[at : at + ROWS]
        for i, plane in enumerate(planes[:, at : at + ROWS]):
            part += part
            for group, subsets in enumerate(sums):
                found = subsets.take(plane[:, group], axis=0)
                if i:
                    part += found
                else:
                    part -= found
    return total


def whole_components(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """``floor(256 x)`` of each component, with zeros up to ``width`` (or the longest row, in steps of eight)."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 256)
    if len(flat) and np.abs(flat).max() >= 2**24:
        raise ValueError("vector components must lie below 65,536 for exact scores")
    width = width or max(8, -(-int(lengths.max(initial=0)) // 8) * 8)
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


class Best:
    """The first ``size`` rows for each anchor and each band of scores, over all rows seen."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high, self.size = low, high, size
        self.scores = np.full((*low.shape, size), _NONE)
        self.ids = np.zeros((*low.shape, size), np.int64)

    def add(self, at: slice, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in ``scores`` of ``[row, anchor]``; rows come in ascending order of ids."""
        n = len(ids)
        # One number orders rows by score and, for equal scores, by id.
        keys = np.where(allowed, scores.astype(np.int64) * n + np.arange(n - 1, -1, -1)[:, None], _NONE).T
        keys = np.sort(keys, axis=1)
        most = _MOST // n
        for band in range(self.low.shape[1]):
            low, high = (np.clip(side[at, band], -most, most) for side in (self.low, self.high))
            end = (keys < (high[:, None] + 1) * n).sum(axis=1)
            place = end[:, None] - 1 - np.arange(self.size)
            key = np.take_along_axis(keys, np.maximum(place, 0), axis=1)
            good = (place >= 0) & (key != _NONE) & (key >= low[:, None] * n)
            new = np.where(good, key // n, _NONE)
            scores_ = np.concatenate([self.scores[at, band], new], axis=1)
            ids_ = np.concatenate([self.ids[at, band], np.where(good, ids[n - 1 - key % n], 0)], axis=1)
            first = np.lexsort((ids_, -np.maximum(scores_, _NONE + 1)), axis=1)[:, : self.size]
            self.scores[at, band] = np.take_along_axis(scores_, first, axis=1)
            self.ids[at, band] = np.take_along_axis(ids_, first, axis=1)

    def rows(self) -> pa.RecordBatch:
        anchor, band, place = np.nonzero(self.scores != _NONE)
        return pa.record_batch({"anchor": pa.array(anchor, pa.int32()), "band": pa.array(band, pa.int32()),
                                "id": pa.array(self.ids[anchor, band, place]), "score": pa.array(self.scores[anchor, band, place])})


def _search(shared, size: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchors, low, high = shared.value
        best = Best(low, high, size)
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch.column(0)))
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = whole_components(batch.column(2), anchors.shape[1])
            largest = int(np.abs(vectors).max(initial=0)) * int(np.abs(anchors).max(initial=0)) * anchors.shape[1]
            step = min(len(batch), _MOST // (largest + 2))
            for row in range(0, len(batch), step or 1):
                rows = slice(row, row + step)
                planes = bit_planes(vectors[rows])
                for start in range(0, len(anchors), TILE):
                    at = slice(start, start + TILE)
                    scores = inner_products(subset_sums(anchors[at].astype(np.int32 if largest < 2**29 else np.int64)), planes)
                    allowed = (labels[rows, None] == anchor_labels[at]) == same_label
                    best.add(at, scores, ids[rows], allowed & (ids[rows, None] != anchor_ids[at]))
        yield best.rows()
    return search


def _first(found: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _round(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    spark = rows.sparkSession
    ids, labels = (anchors.column(i).to_numpy() for i in (0, 1))
    vectors = whole_components(anchors.column(2).combine_chunks()).astype(np.int32)
    schema = "anchor int, band int, id long, score long"
    unbounded = np.full((len(ids), 1), _MOST)
    shared = spark.sparkContext.broadcast((ids, labels, vectors, -unbounded, unbounded))
    found = _first(rows.mapInArrow(_search(shared, positives, True), schema), positives).toArrow()

    anchor, place, score, other = (found.column(c).to_numpy().astype(np.int64) for c in ("anchor", "rank", "score", "id"))
    low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
    low[anchor, place - 1] = -(-band[0] * score // 100)
    high[anchor, place - 1] = band[1] * score // 100
    shared = spark.sparkContext.broadcast((ids, labels, vectors, low, high))
    mined = _first(rows.mapInArrow(_search(shared, negatives, False), schema), negatives)
    pairs = spark.createDataFrame(pa.table({"anchor": anchor, "band": place - 1, "anchor_id": ids[anchor],
                                            "positive_id": other, "positive_score": score}))
    return mined.join(F.broadcast(pairs), ["anchor", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in a band of scores.

    The band is given in percent of the positive's score. A score is the inner product of ``floor(256 x)`` of all
    components. Equal scores are ordered by id. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; an anchor without positives or without negatives in the band has no rows.

    Rows with a NULL id, label or vector, or with a component that is NULL or not finite, take no part. Missing
    trailing components count as 0. Rows with an anchor's own id are not its partners; other repeated rows count
    each. Of repeated anchors the first by label and vector is used. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col("v"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    named = vectors.select(F.col(id).cast("long").alias("i"), F.col(label).cast("long").alias("l"), F.col(vector).alias("v"), is_anchor.alias("a"))
    rows = named.where(F.col("i").isNotNull() & F.col("l").isNotNull() & F.col("v").isNotNull() & finite)
    anchors = rows.where("a").groupBy("i").agg(F.min(F.struct("l", "v")).alias("r")).select("i", "r.*")
    folder = work_folder(spark, "hard_negatives")
    anchors.write.parquet(f"{folder}/anchors")
    anchors = spark.read.schema(anchors.schema).parquet(f"{folder}/anchors")
    rounds = -(-anchors.count() // (ANCHORS * 3 // 4))
    for i in range(rounds):
        # Dealt by hash, a round stays below ANCHORS.
        part = anchors.where(F.pmod(F.xxhash64("i"), F.lit(rounds)) == i).toArrow()
        if len(part):
            _round(rows.select("i", "l", "v"), part, positives, negatives, band).write.parquet(f"{folder}/mined/{i}")
    if not rounds:
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(f"{folder}/mined/*")


def hard_negative_report(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after the labels of every seventh were moved on by one."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
