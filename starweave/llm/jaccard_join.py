"""Exact Jaccard join of documents by their word shingles, as a join in a metric space.

The Jaccard distance ``1 - |A & B| / |A | B|`` is a metric, so distances to a few pivots bound the
distance between documents. Nearly all pairs of documents have distance 1, where pivots tell nothing
apart; those pairs are ruled out first, and pivots then divide what lies close together:

1. *Own text.* A linked document shares at least the asked part of its shingles. For a third of all possible
   shingles, picked by hash, it is counted how many of a document's occur in another one. Documents with too
   many of their own leave here, which is most of an ordinary corpus.
2. *Projections.* Shingles are dealt to classes by hash. Two sets that differ in at most ``d``
   shingles differ in at most ``d`` classes, so with more than ``d`` classes they agree on one whole
   class. Documents that agree on no class cannot link. What agrees, directly or through others,
   forms a region. Equal sets count as one document throughout.
3. *Voronoi regions.* Where no group takes up most of a region, its pivots divide it. Each document belongs to its
   nearest pivot and is copied to every pivot at most twice the join distance farther away. By the
   triangle inequality every linked pair then meets in some region. Regions divide again until they are
   small. Where pivots fail to divide a region, its documents are dealt to blocks and each pair of
   blocks becomes a region, which is exact too.
5. *Joins.* A small region counts the common shingles of its documents as one matrix product and
   returns links that span its components, not all pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.batches import CHUNK, FirstSeen, blocks, buckets_of, free_name, gathered, scatter, utf8
from starweave.llm.windows import mix, word_prints
from starweave.operators.components import connected_components
from starweave.session import checkpoint_root, work_folder

#: Documents of a region that one task joins at once.
REGION = 2048
#: One in so many possible shingles is looked up in other documents.
LOOKED_UP = 3
PIVOTS = 8
#: Signs of a set that are compared before the others.
FIRST = 4

_STEP = np.uint64(0x9E3779B97F4A7C15)
SIGN = np.dtype([("sign", "i8"), ("node", "i8")])
#: Half of a sign travels; with the bucket it is told apart well enough, and a false match costs time only.
SENT = np.dtype([("sign", "u4"), ("node", "i8")])
COUNT = np.dtype([("node", "i8"), ("n", "i8")])


def shingle_sets(offsets: np.ndarray, data: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct shingles of a block of texts, sorted by row.

    A text with fewer words than ``words`` has its whole word sequence as its one shingle; a text
    without words has none.
    """
    row, word, _, _ = word_prints(offsets, data)
    if not len(word):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = np.bincount(row, minlength=len(offsets) - 1)
    n = len(word) - words + 1
    full = np.zeros(max(n, 0), np.uint64)
    for i in range(words if n > 0 else 0):
        full = full * _STEP + word[i : i + n]
    whole = np.flatnonzero(row[: len(full)] == row[words - 1 :][: len(full)])
    rows, prints = row[whole], full[whole]
    first = np.cumsum(count) - count
    for few in range(1, words):
        short = np.flatnonzero(count == few)
        own = np.full(len(short), few, np.uint64)
        for i in range(few):
            own = own * _STEP + word[first[short] + i]
        rows, prints = np.r_[rows, short], np.r_[prints, own]
    prints = mix(prints)
    order = np.lexsort((prints, rows))
    rows, prints = rows[order], prints[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (prints[1:] != prints[:-1])] if len(rows) else np.zeros(0, bool)
    return rows[new], prints[new]


class SizeLevels:
    """Size levels so that linked sets lie in the same or in neighbouring levels.

    ``classes[l]`` exceeds the number of shingles in which two linked sets can differ, when the larger one is
    of level ``l``, by the spare classes: linked sets agree on ``spare[l]`` classes at least. There are
    enough of them that few sets have as many classes with less than two shingles.
    """

    def __init__(self, percent: int, largest: int):
        starts, classes, spare = [1], [], []
        while starts[-1] <= largest * 100 // percent + 1:
            low = starts[-1]
            starts.append(low * 100 // percent + 1)
            differ = (100 - percent) * 2 * (starts[-1] - 1) // (100 + percent)
            extra = 3
            for _ in range(3):
                fill = low / (differ + extra)
                weak = (differ + extra) * (1 + fill) * math.exp(-fill)
                extra = 3 + min(differ // 2, math.ceil(weak + 2 * math.sqrt(weak)))
            spare.append(extra)
            classes.append(differ + extra)
        self.starts, self.classes, self.spare = np.array(starts), np.array(classes), np.array(spare)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, side="right") - 1


def signatures(rows: np.ndarray, prints: np.ndarray, nodes: np.ndarray, percent: int, seed: int = 0) -> np.ndarray:
    """The projections of each set: records ``(sign, node)``; sets that can link share a sign.

    Each ``seed`` deals the shingles to classes anew.
    """
    prints = mix(prints + _STEP * np.full(1, seed, np.uint64))
    sizes = np.bincount(rows, minlength=len(nodes))
    levels = SizeLevels(percent, int(sizes.max(initial=1)))
    own = levels.of(np.maximum(sizes, 1))
    found = []
    for up in (0, 1):
        level = own + up
        count = levels.classes[level]
        begin = np.r_[0, np.cumsum(count)]
        cell = begin[rows] + (prints % count[rows].astype(np.uint64)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        cells = cell[order]
        at = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.zeros(0, np.int64)
        total = np.add.reduceat(prints[order] * (prints[order] >> np.uint64(7) | np.uint64(1)), at) if len(at) else np.zeros(0, np.uint64)
        row = rows[order][at]
        place = (cells[at] - begin[row]).astype(np.uint64)
        sign = mix(total + (place + np.uint64(1)) * _STEP + (level[row].astype(np.uint64) << np.uint64(48)))
        # Linked sets agree on `spare` classes at least. Both rank the classes alike, so the fullest agreed one is never
        # among the `spare - 1` emptiest of either set; those say little, as frequent phrases fill them, and stay out.
        fill = np.diff(np.r_[at, len(cells)])
        sent = count - levels.spare[level] + 1
        best = np.lexsort((sign, -fill, row))
        held = np.bincount(row, minlength=len(nodes))
        rank = np.arange(len(best)) - (np.cumsum(held) - held)[row[best]]
        told = best[rank < sent[row[best]]]
        bare = np.flatnonzero((held < sent) & (sizes > 0))
        sign, row = np.r_[sign[told], mix(level[bare].astype(np.uint64) + np.uint64(1))], np.r_[row[told], bare]
        out = np.empty(len(sign), SIGN)
        out["sign"], out["node"] = sign.view(np.int64), nodes[row]
        found.append(out)
    return np.concatenate(found)


def _digests(rows: np.ndarray, prints: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit name for each set, equal for equal sets."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(prints * _STEP))]
    sizes = np.bincount(rows, minlength=n)
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64) * _STEP).view(np.int64)


def _looked_up(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(8)) % np.uint64(LOOKED_UP) == 0


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, offsets, data in blocks(batch.column("text")):
                rows, prints = shingle_sets(offsets, data, words)
                sizes = np.bincount(rows, minlength=hi - lo).astype(np.int64)
                yield pa.record_batch({"key": batch.column("key").slice(lo, hi - lo), "id": batch.column("id").slice(lo, hi - lo), "n_shingles": pa.array(sizes),
                                       "n_looked_up": pa.array(np.bincount(rows[_looked_up(prints)], minlength=hi - lo).astype(np.int64)),
                                       "node": pa.array(_digests(rows, prints, hi - lo), mask=sizes == 0)})
    return describe


def _look_up(words: int, buckets: int):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for lo, hi, offsets, data in blocks(batch.column("text")):
                rows, prints = shingle_sets(offsets, data, words)
                nodes = _digests(rows, prints, hi - lo)
                chosen = _looked_up(prints)
                out = np.empty(int(chosen.sum()), SIGN)
                out["sign"], out["node"] = prints[chosen].view(np.int64), nodes[rows[chosen]]
                held.append(out)
            if held:
                yield scatter(np.concatenate(held), "sign", buckets, SENT)
    return look_up


def _sums(held: list[np.ndarray]) -> np.ndarray:
    """One record ``(node, n)`` for each node, with its counts added up."""
    records = np.concatenate(held) if held else np.zeros(0, COUNT)
    nodes, where = np.unique(records["node"], return_inverse=True)
    out = np.empty(len(nodes), COUNT)
    out["node"], out["n"] = nodes, np.bincount(where, weights=records["n"], minlength=len(nodes))
    return out


def _count_shared(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = FirstSeen("sign"), []
        for chunk in _whole_signs(batches):
            repeats, firsts, _ = seen.add(chunk)
            apart = repeats["node"] != firsts["node"]
            found = np.unique(np.concatenate([repeats[apart], firsts[apart]]))
            part = np.empty(len(found), COUNT)
            part["node"], part["n"] = found["node"], 1
            held = [_sums([*held, part])]
        yield scatter(_sums(held), "node", buckets)
    return count


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    for part in gathered(batches, COUNT):
        held = [_sums([*held, part])]
    total = _sums(held)
    yield pa.record_batch({"node": pa.array(total["node"]), "n_shared": pa.array(total["n"])})


def shared_counts(signs: DataFrame, buckets: int) -> DataFrame:
    """``(node, n_shared)``: how many of the shingles sent in ``signs`` another set has too; never too few."""
    packed = signs.repartition("bucket").mapInArrow(_count_shared(max(1, buckets // 8)), "bucket int, records binary")
    return packed.repartition("bucket").mapInArrow(_add_up, "node long, n_shared long")


def _send_shingles(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                sets = batch.column("shingles").slice(lo, 1000)
                out = np.empty(len(sets.flatten()), SIGN)
                out["sign"] = sets.flatten().to_numpy()
                out["node"] = np.repeat(batch.column("node").slice(lo, 1000).to_numpy(), np.diff(sets.offsets.to_numpy()))
                yield scatter(out, "sign", buckets, SENT)
    return send


def in_company(sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """The sets of ``(node, shingles)`` of which other sets hold as large a part as a linked set would."""
    shared = shared_counts(sets.mapInArrow(_send_shingles(buckets), "bucket int, records binary"), buckets)
    return (sets.join(shared, "node").where(100 * F.col("n_shared") >= percent * F.size("shingles"))
            .select("node", "shingles"))


def _smallest(records: np.ndarray, count: int) -> np.ndarray:
    """The records with the ``count`` smallest signs of each node."""
    records = np.unique(records)  # ordered by sign
    records = records[np.argsort(records["node"], kind="stable")]
    start = np.flatnonzero(np.r_[True, records["node"][1:] != records["node"][:-1]][: len(records)])
    return records[np.arange(len(records)) - np.repeat(start, np.diff(np.r_[start, len(records)])) < count]


def _project(percent: int, buckets: int, seed: int, first: int | None = None):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                sets = part.column("shingles")
                rows = np.repeat(np.arange(len(part)), np.diff(sets.offsets.to_numpy()))
                found = signatures(rows, sets.flatten().to_numpy().view(np.uint64), part.column("node").to_numpy(), percent, seed)
                yield scatter(_smallest(found, first) if first else found, "sign", buckets, SENT)
    return project


def _whole_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    held, n = [], 0
    for batch in batches:
        for bucket, piece in zip(batch.column("bucket").to_pylist(), batch.column("records"), strict=True):
            sent = np.frombuffer(piece.as_py(), SENT)
            part = np.empty(len(sent), SIGN)
            part["sign"], part["node"] = sent["sign"].astype(np.int64) + (bucket << 32), sent["node"]
            held.append(part)
            n += len(part)
            if n >= CHUNK:
                yield np.concatenate(held)
                held, n = [], 0
    if held:
        yield np.concatenate(held)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each set to the first set with the same sign."""
    seen = FirstSeen("sign")
    for chunk in _whole_signs(batches):
        repeats, firsts, _ = seen.add(chunk)
        apart = repeats["node"] != firsts["node"]
        edges = np.unique(np.stack([repeats["node"][apart], firsts["node"][apart]]), axis=1)
        yield pa.record_batch({"node": pa.array(edges[0]), "hub": pa.array(edges[1])})


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, offsets, data in blocks(batch.column("text")):
                rows, prints = shingle_sets(offsets, data, words)
                ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=hi - lo))].astype(np.int32)
                yield pa.record_batch({"node": batch.column("node").slice(lo, hi - lo),
                                       "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(prints.view(np.int64)))})
    return sets


def spanning_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component, where sets with enough in common are linked."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(m), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    common = np.zeros((m, m), np.float32)
    width = max(64, (1 << 21) // m)
    for lo in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [lo, lo + width])
        part = np.zeros((m, width), np.float32)
        part[owner[a:b], column[a:b] - lo] = 1
        common += part @ part.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    np.fill_diagonal(linked, True)
    label = np.arange(m)
    while True:
        lower = np.where(linked, label[None, :], m).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _join(percent: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, nodes, sets = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(sets) > 1:
                label = spanning_links(sets, percent)
                ids = np.array(nodes)
                moved = label != np.arange(len(label))
                if moved.any():
                    yield pa.record_batch({"node": pa.array(ids[moved]), "hub": pa.array(ids[label[moved]])})

        for batch in batches:
            ends = batch.column("shingles").offsets.to_numpy()
            flat = batch.column("shingles").values.to_numpy()
            for i, (r, n) in enumerate(zip(batch.column("region").to_pylist(), batch.column("node").to_pylist(), strict=True)):
                if r != region:
                    yield from links()
                    region, nodes, sets = r, [], []
                nodes.append(n)
                sets.append(flat[ends[i] : ends[i + 1]].copy())
        yield from links()
    return join


def _agreeing(pool: DataFrame, percent: int, buckets: int, seed: int) -> DataFrame:
    """``(node, region)`` of the sets of ``(node, shingles)`` that agree on some class, directly or through others.

    Copies agree on most classes. So the smallest signs are compared first, and the others only between the groups
    that result: the edges of a group of copies then grow with its members, not with those times the classes."""
    count = pool.count()
    # Few sets are packed by few tasks into few buckets, not into a record or two each.
    tasks, buckets = max(1, count // 1000), min(buckets, max(64, count // 200))

    def meet(sets: DataFrame, first: int | None) -> DataFrame:
        return (sets.coalesce(tasks).mapInArrow(_project(percent, buckets, seed, first), "bucket int, records binary")
                .repartition("bucket").mapInArrow(_meet, "node long, hub long"))

    groups = connected_components(meet(pool, FIRST), "node", "hub").withColumnRenamed("component", "group").checkpoint()
    named = pool.join(groups, "node", "left").select(F.coalesce("group", "node").alias("node"), "shingles")
    joined = connected_components(meet(named, None), "node", "hub").toDF("group", "region").checkpoint()
    nodes = pool.select("node").join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("group"), F.col("group").isNotNull().alias("met"))
    return (nodes.join(joined, "group", "left").where(F.col("met") | F.col("region").isNotNull())
            .select("node", F.coalesce("region", "group").alias("region")))


def find_regions(sets: DataFrame, percent: int, buckets: int, limit: int = REGION) -> DataFrame:
    """``(node, region)`` of the sets of ``(node, shingles)`` that agree on some class with another one.

    Chance agreements can chain unrelated sets to a large region. There all shingles are looked up in the other
    sets, and sets with too many of their own leave. The rest is projected again, with classes dealt anew: true
    links agree every time, and chance ones are fewer among fewer sets. This ends when the large regions hardly
    shrink.
    """
    pool, done, before = sets, None, None
    for seed in itertools.count():
        found = _agreeing(pool, percent, buckets, seed).checkpoint()
        large = found.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit).checkpoint()
        total = large.agg(F.sum("n")).first()[0] or 0
        if not total or before is not None and total > 0.75 * before:
            return found if done is None else done.unionByName(found)
        small = found.join(large, "region", "left_anti").select("node", "region")
        done = small if done is None else done.unionByName(small)
        pool = sets.join(found.join(large, "region", "left_semi").select("node"), "node").select("node", "shingles")
        pool = _written(in_company(pool, percent, buckets), "shingle-sets")
        before = total


def link_groups(sets: DataFrame, regions: DataFrame, percent: int, limit: int = REGION) -> tuple[DataFrame, DataFrame | None]:
    """Link the large groups in regions of over ``limit`` members. Returns the regions left to compare, and the links found.

    Pivots are taken from outside the largest group of a region, round by round. Once at most half of ``limit`` documents are
    outside, these are compared with each block of the group; inside the group nothing is left to find. A region whose
    outside hardly shrinks stays as it is.
    """
    sizes = regions.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit).checkpoint()
    if sizes.isEmpty():
        return regions, None
    kept = regions.join(sizes, "region", "left_anti").select("node", "region")
    open_ = regions.join(sizes, "region").select("region", "node", F.lit(False).alias("inside"), F.col("n").alias("outside")).checkpoint()
    links = None
    while not open_.isEmpty():
        order = Window.partitionBy("region").orderBy(F.xxhash64("node"), "node")
        pivots = open_.where("not inside").withColumn("r", F.row_number().over(order)).where(F.col("r") <= PIVOTS).select("region", "node")
        pivots = _written(pivots.join(sets, "node").groupBy("region").agg(F.collect_list(F.struct("node", "shingles")).alias("pivots")), "pivots")
        common = lambda p: F.size(F.array_intersect(p["shingles"], F.col("shingles")))
        near = lambda p: 100 * common(p) >= percent * (F.size(p["shingles"]) + F.size("shingles") - common(p))
        found = (open_.join(sets, "node").join(pivots, "region")
                 .select("node", F.explode(F.transform(F.filter("pivots", near), lambda p: p["node"])).alias("hub")))
        links = _written(found if links is None else links.unionByName(found), "group-links")
        group = connected_components(links, "node", "hub")
        now = open_.select("region", "node", "outside").join(group, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
        count = now.groupBy("region", "component").agg(F.count(F.lit(1)).alias("k"), F.first("outside").alias("outside"))
        main = count.groupBy("region").agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.max("k").alias("k"),
                                           F.sum("k").alias("n"), F.first("outside").alias("before")).checkpoint()
        now = now.join(main, "region").withColumn("inside", F.col("component") == F.col("main")).withColumn("left", F.col("n") - F.col("k"))
        few = F.col("left") <= limit // 2
        blocks = F.ceil(F.col("k") / F.greatest(limit - F.col("left"), F.lit(1))).cast("int")
        block = F.when(F.col("inside"), F.array(F.pmod(F.xxhash64("node"), blocks).cast("int"))).otherwise(F.sequence(F.lit(0), blocks - 1))
        compared = (now.where(few & (F.col("left") > 0)).select("node", "region", F.explode(block).alias("block"))
                    .select("node", F.xxhash64("region", "block", F.lit("group")).alias("region")))
        stuck = ~few & (F.col("left") > 0.75 * F.col("before"))
        kept = kept.unionByName(compared).unionByName(now.where(stuck).select("node", "region"))
        open_ = now.where(~few & ~stuck).select("region", "node", "inside", F.col("left").alias("outside")).checkpoint()
    return kept.checkpoint(), links


def divide_regions(sets: DataFrame, regions: DataFrame, percent: int, limit: int = REGION) -> DataFrame:
    """Divide regions of ``(node, region)`` until each has at most ``limit`` members.

    Every pair within the join distance shares a region of the result. Only names travel between steps;
    ``sets`` of ``(node, shingles)`` is joined where distances are needed.
    """
    done = None
    while True:
        large = regions.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit).checkpoint()
        if large.isEmpty():
            return regions if done is None else done.unionByName(regions)
        small = regions.join(large, "region", "left_anti").select("node", "region")
        done = small if done is None else done.unionByName(small)
        rest = regions.join(large, "region")
        rank = F.xxhash64("node", "region")
        picked = F.pmod(rank, F.greatest(F.lit(1), (F.col("n") / (4 * PIVOTS)).cast("long"))) == 0
        pivots = (rest.groupBy("region").agg(F.slice(F.array_union(F.array(F.min("node")), F.array_sort(F.collect_set(
            F.when(picked, F.col("node"))))), 1, PIVOTS).alias("ids")).select("region", F.explode("ids").alias("node")))
        pivots = pivots.join(sets, "node").groupBy("region").agg(F.sort_array(F.collect_list(F.struct("node", "shingles"))).alias("pivots"))
        common = lambda p: F.size(F.array_intersect(p["shingles"], F.col("shingles")))
        distance = lambda p: 1 - common(p) / (F.size(p["shingles"]) + F.size("shingles") - common(p))
        far = rest.join(sets, "node").join(pivots, "region").select("region", "n", "node", F.transform("pivots", distance).alias("far"))
        within = F.array_min("far") + 2 * (1 - percent / 100) + 1e-9
        near = far.select("region", "n", "node", F.explode(F.filter(
            F.transform("far", lambda d, i: F.when(d <= within, i)), lambda i: i.isNotNull())).alias("part")).checkpoint()
        parts = near.groupBy("region", "n", "part").agg(F.count(F.lit(1)).alias("k")).groupBy("region", "n").agg(
            F.max("k").alias("k"), F.sum("k").alias("copies"))
        stuck = parts.where((F.col("k") * 4 > F.col("n") * 3) | (F.col("copies") > 2 * F.col("n"))).select("region")
        divided = near.join(stuck, "region", "left_anti").select("node", F.xxhash64("region", "part").alias("region"))
        count = F.ceil(2 * F.col("n") / limit * 1.25).cast("int")
        pairs = (rest.join(stuck, "region").withColumn("own", F.pmod(rank, count).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
                 .select("node", F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"), F.lit("blocks")).alias("region")))
        regions = divided.unionByName(pairs).checkpoint()


def _written(table: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared folder and read again."""
    folder = work_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def jaccard_components(docs: DataFrame, text: str = "text", id: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with two more columns: ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100 (compared in whole numbers). ``component_id`` is the smallest id that a document
    reaches over links, its own included. Words are what white space separates, A-Z in lower case.

    A text with fewer words counts as one shingle. NULL and empty texts have no shingle and link with
    nothing. Rows with equal shingles link. A NULL id is never the smallest of several; repeated ids
    stay separate rows. A clashing column name gets a trailing underscore.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size_name, component = free_name(docs, "n_shingles"), free_name(docs, "component_id")
    key = free_name(docs, "row_key")
    keyed = docs.select(F.xxhash64(docs[id], docs[text]).alias("key"), docs[id].alias("id"), utf8(docs[text]).alias("text"))
    buckets = buckets_of(docs)
    sets = _written(keyed.mapInArrow(_describe(words), f"key long, id {docs.schema[id].dataType.simpleString()}, "
                                     "n_shingles long, n_looked_up long, node long").distinct(), "shingle-counts")

    shared = shared_counts(keyed.select("text").mapInArrow(_look_up(words, buckets), "bucket int, records binary"), buckets)
    own = F.col("n_looked_up") - F.coalesce("n_shared", F.lit(0))
    stand_in = (sets.where("node is not null").groupBy("node", "n_shingles", "n_looked_up").agg(F.min("key").alias("key"))
                .join(shared, "node", "left").where(100 * own <= (100 - percent) * F.col("n_shingles")).select("key", "node"))
    close = _written(keyed.select("key", "text").join(stand_in, "key").dropDuplicates(["key"]).select("node", "text")
                     .mapInArrow(_sets(words), "node long, shingles array<long>"), "shingle-sets")

    regions, grouped = link_groups(close, find_regions(close, percent, buckets), percent)
    regions = divide_regions(close, regions, percent)
    members = close.join(regions, "node").select("region", "node", "shingles")
    links = (members.repartition("region").sortWithinPartitions("region").mapInArrow(_join(percent), "node long, hub long"))
    linked = connected_components(links if grouped is None else links.unionByName(grouped), "node", "hub")

    named = sets.join(linked, "node", "left").withColumn("class", F.coalesce("component", "node"))
    smallest = named.where("class is not null").groupBy("class").agg(F.min("id").alias("smallest"))
    found = named.join(smallest, "class", "left").select("key", "id", "n_shingles", F.coalesce("smallest", "id").alias("smallest"))
    rows = docs.select("*", F.xxhash64(docs[id], docs[text]).alias(key))
    full = rows.join(found, (rows[key] == found["key"]) & rows[id].eqNullSafe(found["id"]))
    return full.select(*[rows[c] for c in docs.columns], found["n_shingles"].alias(size_name), found["smallest"].alias(component))


def near_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = jaccard_components(docs, words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame, text: str = "text", id: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows without words are kept, and so are repeated rows with the id that stays.
    """
    found = jaccard_components(docs, text, id, words, percent)
    size_name, component = found.columns[-2:]
    return found.where((F.col(size_name) == 0) | F.col(component).eqNullSafe(F.col(id))).select(docs.columns)
