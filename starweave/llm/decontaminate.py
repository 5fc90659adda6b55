"""Finding and cutting benchmark text in training documents with an FM-index per shard.

Benchmark items are cut into windows of ten consecutive words. Each task indexes shards of its own
documents and searches all windows in the index at once. Only stretches of benchmark words that are long
enough for a window enter the index; nothing else can match. Documents are neither shuffled nor grouped.

The windows reach the tasks in blocks of at most ``BLOCK_BYTES`` of benchmark text, one broadcast each.
A larger benchmark takes more blocks, and each document's hits are merged over the blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.batches import blocks, free_name, utf8
from starweave.llm.fm_index import FMIndex
from starweave.llm.spans import without_spans

WINDOW = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 8 << 20

#: Bytes of words stay, A-Z in lower case; every other byte becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
HITS = "n_words int, runs array<struct<first:int,last:int,start:int,stop:int>>, items array<string>"


class Phrases:
    """The distinct windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.words: dict[bytes, int] = {}
        owners = defaultdict(set)
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 2) for w in text.translate(WORD_BYTES).split()]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[i : i + window])].add(item)
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.symbols = np.array([p + (0,) * (window - len(p)) for p in owners], np.int64).reshape(-1, window)
        self.owners = [sorted(i for i in o if i is not None) for o in owners.values()]
        self.shortest = int(self.lengths.min(initial=window))


def search_shard(offsets: np.ndarray, data: bytes, phrases: Phrases) -> list[tuple[int, list, list]]:
    """For each text of a shard: number of words, runs of hit words, and items found."""
    n = len(offsets) - 1
    known = phrases.words.get
    per_text = [data[a:b].translate(WORD_BYTES).split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    counts = np.array([len(w) for w in per_text])
    # Symbol 1 stands between texts and for words that no benchmark item has.
    ids = np.fromiter((i for words in per_text for i in (*(known(w, 1) for w in words), 1)), np.int64, int(counts.sum()) + n)
    begins = np.cumsum(counts + 1) - counts - 1
    edge = np.flatnonzero(np.diff(np.r_[False, ids > 1, False]))
    stretch = edge.reshape(-1, 2)
    stretch = stretch[stretch[:, 1] - stretch[:, 0] >= phrases.shortest]
    runs, items = [[] for _ in range(n)], [set() for _ in range(n)]
    if len(stretch) and len(phrases.lengths):
        sizes = stretch[:, 1] - stretch[:, 0] + 1
        at = np.arange(sizes.sum()) + np.repeat(stretch[:, 0] - (np.cumsum(sizes) - sizes), sizes)
        index = FMIndex(ids[at])
        low, high = index.search(phrases.symbols, phrases.lengths)
        found = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(found)), found)
        first = at[index.locate(np.arange(found.sum()) + np.repeat(low - (np.cumsum(found) - found), found))]
        depth = np.zeros(len(ids) + 1, np.int64)
        np.add.at(depth, first, 1)
        np.subtract.at(depth, first + phrases.lengths[phrase], 1)
        hit = np.flatnonzero(np.diff(np.r_[False, np.cumsum(depth) > 0])).reshape(-1, 2)
        for (a, b), text in zip(hit, np.searchsorted(begins, hit[:, 0], side="right") - 1, strict=True):
            runs[text].append((int(a - begins[text]), int(b - begins[text])))
        owner = np.searchsorted(begins, first, side="right") - 1
        for text, p in np.unique(np.stack([owner, phrase], axis=1), axis=0):
            items[text].update(phrases.owners[p])
    return [(int(c), _with_bytes(data[a:b], r) if r else [], sorted(i))
            for c, r, i, a, b in zip(counts, runs, items, offsets[:-1], offsets[1:], strict=True)]


def _with_bytes(text: bytes, runs: list[tuple[int, int]]) -> list[dict]:
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.r_[False, inside, False])).reshape(-1, 2)
    return [{"first": a, "last": b, "start": int(edge[a, 0]), "stop": int(edge[b - 1, 1])} for a, b in runs]


def _searcher(spark: SparkSession, items: list[tuple[str | None, bytes]], window: int):
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(HITS)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        phrases = Phrases(shared.value, window)
        kind = pa.struct([("n_words", pa.int32()), ("runs", pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "start", "stop")]))),
                          ("items", pa.list_(pa.string()))])
        for batch in texts:
            rows = [dict(zip(("n_words", "runs", "items"), r, strict=True))
                    for _, _, offsets, data in blocks(batch, SHARD_BYTES) for r in search_shard(offsets, data.tobytes(), phrases)]
            yield pa.array(rows, kind)
    return search


def _benchmark_blocks(benchmark: DataFrame, text: str, id: str) -> Iterator[list[tuple[str | None, bytes]]]:
    held, size = [], 0
    for row in benchmark.select(F.col(id).cast("string"), utf8(text)).toLocalIterator():
        held.append((row[0], bytes(row[1])))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    yield held


def _merged(runs: Column) -> Column:
    """Sorted runs with overlapping ones joined."""
    def add(done: Column, run: Column) -> Column:
        top = F.element_at(done, -1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], run["last"]).alias("last"),
                          top["start"].alias("start"), F.greatest(top["stop"], run["stop"]).alias("stop"))
        overlaps = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= run["first"])
        return F.when(overlaps, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(run)))
    return F.aggregate(F.sort_array(runs), F.array().cast("array<struct<first:int,last:int,start:int,stop:int>>"), add)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``items``.

    ``runs`` lists the hit stretches of each text: ``[first, last)`` in words and ``[start, stop)`` in
    bytes. A word is hit when it lies in an occurrence of a window; an item shorter than ``window``
    words is one window. ``items`` holds the ids of the items found, as text, sorted.

    NULL and empty texts have no words. Items without words match nothing; an item without an id marks
    words but is not listed. Repeated rows count each for itself, repeated items once. A clashing
    column name gets a trailing underscore.
    """
    n_words, runs, items = (free_name(docs, n) for n in ("n_words", "runs", "items"))
    parts, found = [], docs
    for block in _benchmark_blocks(benchmark, item_text, item):
        parts.append(free_name(found, "benchmark_hits"))
        found = found.withColumn(parts[-1], _searcher(docs.sparkSession, block, window)(utf8(found[text])))
    all_runs = F.col(parts[0])["runs"] if len(parts) == 1 else _merged(F.concat(*[F.col(p)["runs"] for p in parts]))
    all_items = F.col(parts[0])["items"] if len(parts) == 1 else F.array_sort(F.array_distinct(F.concat(*[F.col(p)["items"] for p in parts])))
    return found.select(*[found[c] for c in docs.columns], F.col(parts[0])["n_words"].alias(n_words), all_runs.alias(runs), all_items.alias(items))


def cut_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", length: str = "n_chars", **options) -> DataFrame:
    """``docs`` without the benchmark passages inside their texts; ``length`` is set to the new length.

    Texts without a hit stay as they are, and every row stays.
    """
    found = find_benchmark_text(docs, benchmark, text, **options)
    runs = F.col(found.columns[-2])
    rest = F.when(F.size(runs) > 0, without_spans(utf8(text), runs).cast("string")).otherwise(F.col(text))
    hit = free_name(found, "was_cut")
    cut = found.select(*[rest.alias(c) if c == text else found[c] for c in docs.columns], (F.size(runs) > 0).alias(hit))
    if length in docs.columns:
        kind = docs.schema[length].dataType
        cut = cut.withColumn(length, F.when(F.col(hit), F.length(text).cast(kind)).otherwise(F.col(length)))
    return cut.select(docs.columns)


def benchmark_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat ten-word windows of benchmark items, and of which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
