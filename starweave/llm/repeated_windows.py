"""Removal of long passages that occur more than once (exact substring deduplication).

A byte is removed when it lies in a string of ``length`` bytes that also starts somewhere else in the
corpus. All strings of that length are the suffixes of the corpus cut at ``length``; they are brought
into equal groups by radix passes, most significant digit first, and never ordered further:

1. The first digit of a window is its *anchor*: the 64-byte string inside it with the smallest
   fingerprint. Consecutive windows mostly share one anchor, so a run of about a hundred windows is a
   single record. Runs whose anchor occurs once hold no repeated window and leave.
2. The next digit is the fingerprint of everything the run covers. Runs with equal digits are repeated
   as a whole and leave with all their windows.
3. The few runs left are told apart window by window, by the fingerprint of all ``length`` bytes.

Every pass streams records through tasks partitioned by the digit. A task remembers the first record
of each digit only, so frequent passages cost no memory. Text is read where it lies and joined with
spans by row; no group of documents meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.batches import FirstSeen, blocks, buckets_of, byte_view, free_name, gathered, scatter, utf8
from starweave.llm.spans import without_spans
from starweave.llm.windows import Fingerprints, sliding_minimum
from starweave.session import work_folder

LENGTH = 400
ANCHOR = 64
#: Windows of one task in the last pass; more windows mean more tasks.
WINDOWS_PER_TASK = 1 << 21
#: Positions of an anchor that the last pass sends to one task.
OFFSETS = 32
#: Window starts of a long document that are worked on at a time.
SLICE = 1 << 21

_PLACE = np.uint64((1 << 24) - 1)
RUN = np.dtype([("anchor", "i8"), ("content", "i8"), ("key", "i8"), ("key2", "i4"), ("at", "i4"), ("start", "i4"), ("end", "i4")])
PIECE = np.dtype([("key", "i8"), ("key2", "i4"), ("start", "i4"), ("n", "i4")])
WINDOW = np.dtype([("print", "i8"), ("key", "i8"), ("key2", "i4"), ("at", "i4")])


def runs_of_windows(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in a buffer of documents that end at ``ends``.

    Returns anchor fingerprint, fingerprint of the covered bytes, anchor position, first and last
    window start of each run.
    """
    prints = Fingerprints(data)
    gram = min(ANCHOR, length)
    grams = prints.all_of_length(gram)
    places = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_minimum(places, length - gram + 1) & _PLACE).astype(np.int64)
    outside = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(outside, np.maximum(np.r_[0, ends[:-1]], ends - length + 1), 1)
    np.subtract.at(outside, ends, 1)
    valid = np.flatnonzero(np.cumsum(outside)[: len(anchors)] == 0)
    if not len(valid):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    own = anchors[valid]
    cut = np.flatnonzero((own[1:] != own[:-1]) | (valid[1:] != valid[:-1] + 1)) + 1
    first, last = valid[np.r_[0, cut]], valid[np.r_[cut - 1, len(valid) - 1]]
    at = own[np.r_[0, cut]]
    return grams[at], prints.slices(first, last + length), at, first, last


def _find_runs(length: int, buckets: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, keys2 = batch.column("key").to_numpy(), batch.column("key2").to_numpy()
            found = []
            for lo, _, offsets, data in blocks(batch.column("text")):
                for begin in range(0, max(1, len(data) - length + 1), SLICE):
                    part = data[begin : begin + SLICE + length - 1]
                    if len(part) < length:
                        continue
                    ends = offsets[1:] if begin == 0 and len(part) == len(data) else np.array([len(part)])
                    anchor, content, at, first, last = runs_of_windows(part, ends, length)
                    row = np.searchsorted(offsets, begin + first, side="right") - 1
                    out = np.empty(len(first), RUN)
                    out["anchor"], out["content"] = anchor.view(np.int64), content.view(np.int64)
                    out["key"], out["key2"] = keys[lo + row], keys2[lo + row]
                    for name, value in (("at", at), ("start", first), ("end", last)):
                        out[name] = begin + value - offsets[row]
                    found.append(out)
            if found:
                yield scatter(np.concatenate(found), "anchor", buckets)
    return find


def _shared_anchors(buckets: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = FirstSeen("anchor")
        for runs in gathered(batches, RUN):
            repeats, _, shared = seen.add(runs)
            if len(repeats) + len(shared):
                yield scatter(np.concatenate([repeats, shared]), "content", buckets)
    return keep


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``open``: NULL for a repeated run; true for one that is not repeated as a whole; false for the
    first of each group of equal runs, which stands for the group where open runs need it."""
    seen = FirstSeen("content")

    def rows(runs: np.ndarray, is_open: bool | None) -> pa.RecordBatch:
        names = ("anchor", "key", "key2", "at", "start", "end")
        return pa.record_batch({n: pa.array(np.ascontiguousarray(runs[n])) for n in names}
                               | {"open": pa.array([is_open] * len(runs), pa.bool_())})

    for runs in gathered(batches, RUN):
        repeats, _, _ = seen.add(runs)
        yield rows(repeats, None)
    if seen.keys is not None:
        yield rows(seen.shared(), False)
        yield rows(seen.left_alone(), True)


def _send_windows(length: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = byte_view(batch.column("text"))
            lists = batch.column("runs")
            per_row = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten()
            anchor, at, start, end = (flat.field(i).to_numpy() for i in range(4))
            rows = np.repeat(np.arange(len(batch)), per_row)
            keys, keys2 = batch.column("key").to_numpy()[rows], batch.column("key2").to_numpy()[rows]
            base = offsets[rows]
            for lo in range(0, len(rows), 2048):
                part = slice(lo, lo + 2048)
                yield _pieces(data, base[part], anchor[part], at[part], start[part], end[part], keys[part], keys2[part],
                              length, buckets)
    return send


def _pieces(data, base, anchor, at, start, end, keys, keys2, length, buckets) -> pa.RecordBatch:
    """The window fingerprints of some runs, cut where the anchor's place in the window changes block."""
    sizes = end - start + length
    begin = np.r_[0, np.cumsum(sizes)]
    index = np.arange(begin[-1]) + np.repeat(base + start - begin[:-1], sizes)
    prints = Fingerprints(data[index]).all_of_length(length)
    counts = end - start + 1
    run = np.repeat(np.arange(len(start)), counts)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    prints = prints[begin[run] + step]
    block = (at[run] - start[run] - step) // OFFSETS
    cut = np.r_[0, np.flatnonzero((run[1:] != run[:-1]) | (block[1:] != block[:-1])) + 1]
    first = run[cut]
    piece = np.empty(len(cut), PIECE)
    piece["key"], piece["key2"] = keys[first], keys2[first]
    piece["start"], piece["n"] = start[first] + step[cut], np.diff(np.r_[cut, len(run)])
    digit = anchor[first].astype(np.uint64) + block[cut].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bucket = ((digit >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    heads, bodies = [], []
    stop = cut + piece["n"]
    for group in groups:
        heads.append(piece[group].tobytes())
        bodies.append(b"".join(prints[a:b].tobytes() for a, b in zip(cut[group], stop[group], strict=True)))
    return pa.record_batch({"bucket": pa.array([bucket[g[0]] for g in groups], pa.int32()),
                            "pieces": pa.array(heads, pa.binary()), "prints": pa.array(bodies, pa.binary())})


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = FirstSeen("print")

    def windows() -> Iterator[np.ndarray]:
        held, n = [], 0
        for batch in batches:
            for head, body in zip(batch.column("pieces"), batch.column("prints"), strict=True):
                piece = np.frombuffer(head.as_py(), PIECE)
                out = np.empty(int(piece["n"].sum()), WINDOW)
                out["print"] = np.frombuffer(body.as_py(), np.int64)
                which = np.repeat(np.arange(len(piece)), piece["n"])
                out["key"], out["key2"] = piece["key"][which], piece["key2"][which]
                out["at"] = piece["start"][which] + np.arange(len(out)) - (np.cumsum(piece["n"]) - piece["n"])[which]
                held.append(out)
                n += len(out)
                if n >= 1 << 18:
                    yield np.concatenate(held)
                    held, n = [], 0
        if held:
            yield np.concatenate(held)

    for chunk in windows():
        repeats, _, shared = seen.add(chunk)
        found = np.concatenate([repeats, shared])
        if not len(found):
            continue
        found = found[np.lexsort((found["at"], found["key2"], found["key"]))]
        new = np.r_[True, (found["key"][1:] != found["key"][:-1]) | (found["key2"][1:] != found["key2"][:-1])
                    | (found["at"][1:] > found["at"][:-1] + 1)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:] - 1, len(found) - 1]
        yield pa.record_batch({n: pa.array(np.ascontiguousarray(v)) for n, v in (
            ("key", found["key"][first]), ("key2", found["key2"][first]),
            ("start", found["at"][first]), ("end", found["at"][last]))})


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(key, key2, spans)``: sorted, disjoint ``[start, stop)`` byte spans that repeats cover.

    ``texts`` holds ``key`` (64 bit) and ``key2`` (32 bit), which name a row together, and ``text`` as
    bytes. Rows without a repeat are left out.
    """
    spark = texts.sparkSession
    buckets = buckets_of(texts)
    runs = texts.mapInArrow(_find_runs(length, buckets), "bucket int, records binary").repartition("bucket")
    runs = runs.mapInArrow(_shared_anchors(buckets), "bucket int, records binary").repartition("bucket")
    runs = runs.mapInArrow(_sort_out, "anchor long, key long, key2 int, at int, start int, end int, open boolean")
    folder = work_folder(spark, "repeated-windows")
    runs.write.parquet(folder)
    runs = spark.read.schema(runs.schema).parquet(folder)

    undecided = runs.where("open")
    stand_in = runs.where("not open").join(undecided.select("anchor").distinct(), "anchor", "left_semi")
    asked = undecided.unionByName(stand_in.select(undecided.columns))
    total = asked.agg(F.sum(F.col("end") - F.col("start") + 1)).first()[0] or 0
    per_row = asked.groupBy("key", "key2").agg(F.collect_list(F.struct("anchor", "at", "start", "end")).alias("runs"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // WINDOWS_PER_TASK))
    equal = (texts.join(per_row, ["key", "key2"]).select("key", "key2", "text", "runs")
             .mapInArrow(_send_windows(length, 8 * tasks), "bucket int, pieces binary, prints binary")
             .repartition(tasks, "bucket").mapInArrow(_equal_windows, "key long, key2 int, start int, end int"))

    covered = runs.where("open is null or not open").select("key", "key2", "start", "end").unionByName(equal)
    covered = covered.select("key", "key2", "start", (F.col("end") + length).alias("stop"))
    row = Window.partitionBy("key", "key2").orderBy("start", "stop")
    reached = F.max("stop").over(row.rowsBetween(Window.unboundedPreceding, -1))
    apart = covered.withColumn("new", F.when(reached >= F.col("start"), 0).otherwise(1))
    islands = apart.withColumn("island", F.sum("new").over(row.rowsBetween(Window.unboundedPreceding, 0)))
    spans = islands.groupBy("key", "key2", "island").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return spans.groupBy("key", "key2").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``docs`` with two more columns: ``removed`` and ``kept``.

    ``removed`` lists the ``[start, stop)`` byte spans covered by strings of ``length`` bytes that also
    start elsewhere in ``docs``, in the same text included; ``kept`` holds the other bytes in order.
    A cut may fall inside a character, so ``kept`` is binary.

    NULL and empty texts, and texts shorter than ``length``, keep all they have. Repeated rows are
    repeats of each other. If ``docs`` has a column named ``removed`` or ``kept``, the new one gets a
    trailing underscore.
    """
    removed, kept = free_name(docs, "removed"), free_name(docs, "kept")
    key, key2, spans = (free_name(docs, n) for n in ("row_key", "row_key2", "row_spans"))
    names = [F.xxhash64(docs[id], docs[text]).alias(key), F.hash(docs[id], docs[text]).alias(key2)]
    texts = docs.select(names[0].alias("key"), names[1].alias("key2"), utf8(docs[text]).alias("text"))
    found = repeated_spans(texts, length).toDF(key, key2, spans)
    joined = docs.select("*", *names).join(found, [key, key2], "left")
    span_list = F.coalesce(F.col(spans), F.array().cast("array<struct<start:int,stop:int>>"))
    return joined.select(*[joined[c] for c in docs.columns], span_list.alias(removed), without_spans(utf8(text), span_list).alias(kept))


def repeated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document when passages of 400 bytes that occur again are cut, and how much that is.

    In ``text``, the rest of a character that a cut has split is U+FFFD; ``kept_sha256`` stands for the bytes themselves.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    cut = remove_repeats(docs)
    size = F.octet_length(utf8("text")).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
