"""Phrases whose words occur together far more often than by chance, per language.

Counting is the costly part. A phrase is named by two keys, that of its words but the last and that of its words
but the first, so longer phrases follow from overlapping shorter ones. Tasks sort their phrases in runs, count
equal neighbours and shuffle only sums. As no phrase is more frequent than a part of it, a filter of fixed size,
made from the frequent phrases of the pass before, keeps most rare ones from being sent at all. What passes it by
mistake costs time only: counts are exact.

Scores need the counts of all first and last parts of a phrase, and those of the phrases one word longer. Each
length is a stream of counts that is read in two orders: by first part and by last part. Merge joins move
through two sorted streams in step, handing the known parts on from each length to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starweave.llm.batches import blocks, byte_view, utf8
from starweave.llm.windows import _LOWER, Fingerprints, mix
from starweave.session import written

#: Bits of the filter (as a power of 2): 8 MB, whatever the corpus.
FILTER_BITS = 26
#: Phrases that a task sorts at a time, and distinct words that it counts before it passes them on.
RUN, WORDS = 1 << 21, 1 << 19
UNKNOWN = "und"

_STEP, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BREAK = np.zeros(256, bool)
_BREAK[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[[9, 32]] = True


def piece_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, piece, fingerprint, start and stop of every word of a block of texts.

    Spaces and tabs separate words; punctuation and line ends also separate pieces. A-Z count as lower case.
    """
    inner = np.r_[False, ~_OUTSIDE[data], False]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inner[1:] & (~inner[:-1] | edge))
    stop = np.flatnonzero(inner[:-1] & (~inner[1:] | edge))
    row = np.searchsorted(offsets, start, side="right") - 1
    piece = np.cumsum(_BREAK[data])[start] + row if len(start) else start
    prints = Fingerprints(_LOWER[data]).slices(start, stop) if len(start) else np.zeros(0, np.uint64)
    return row, piece, prints, start, stop


def joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The key of the phrase whose words but the last have key ``first``, and whose words but the first have ``last``."""
    return mix(first * _STEP + last * _SECOND)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Languages by row and, for each block of texts, row, piece, key, start and stop of its words, and its bytes."""
    for batch in batches:
        langs, texts = batch.columns
        begin, name = byte_view(langs)
        lang = Fingerprints(name).slices(begin[:-1], begin[1:]) if len(langs) else np.zeros(0, np.uint64)
        for top, _, offsets, data in blocks(texts):
            row, piece, prints, start, stop = piece_words(offsets, data)
            yield langs, top + row, piece, joined(prints, lang[top + row]), start, stop, data


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, int] = {}
    words: dict[int, tuple[bytes, bytes | None]] = {}
    totals: dict[bytes, int] = {}

    def rows() -> pa.RecordBatch:
        langs, texts = zip(*words.values(), *((lang, None) for lang in totals), strict=True) if totals else ((), ())
        return pa.record_batch({"lang": pa.array(langs, pa.binary()).cast(pa.string()), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                                "key": pa.array([*counts, *(0 for _ in totals)], pa.int64()),
                                "n": pa.array([*counts.values(), *totals.values()], pa.int64())})

    for langs, row, _, key, start, stop, data in _texts(batches):
        keys, first, n = np.unique(key.view(np.int64), return_index=True, return_counts=True)
        for k, at, times in zip(keys.tolist(), first.tolist(), n.tolist(), strict=True):
            if k in counts:
                counts[k] += times
            else:
                counts[k] = times
                words[k] = langs[int(row[at])].as_py(), _LOWER[data[start[at] : stop[at]]].tobytes()
            lang = words[k][0]
            totals[lang] = totals.get(lang, 0) + times
        if len(counts) > WORDS:
            yield rows()
            for held in (counts, words, totals):
                held.clear()
    yield rows()


def _count_phrases(shared, of: int, longest: int):
    """Count the phrases of ``of + 1`` to ``longest`` words whose parts of ``of`` words all pass the filter."""
    def runs(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        size, first, last = (np.concatenate(c) for c in zip(*held, strict=True))
        _, at, n = np.unique(joined(first, last), return_index=True, return_counts=True)
        return pa.record_batch({"size": pa.array(size[at]), "first": pa.array(first[at].view(np.int64)),
                                "last": pa.array(last[at].view(np.int64)), "n": pa.array(n, pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        held, waiting = [], 0
        for _, _, piece, key, _, _, _ in _texts(batches):
            place = np.arange(len(key))
            for size in range(1, longest):
                if size == of:
                    bit = key >> np.uint64(64 - FILTER_BITS)
                    good = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    key, place = key[good], place[good]
                # Neighbours of one piece overlap in all words but one each.
                both = np.flatnonzero((np.diff(place) == 1) & (piece[place[1:] + size - 1] == piece[place[:-1]]))
                first, last = key[both], key[both + 1]
                if size >= of:
                    held.append([np.full(len(both), size + 1, np.int32), first, last])
                    waiting += len(both)
                key, place = joined(first, last), place[both]
            if waiting > RUN:
                yield runs(held)
                held, waiting = [], 0
        if held:
            yield runs(held)
    return count


def _filter(frequent: DataFrame):
    """A broadcast bitmap of the keys of ``frequent``."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1  # the bitmap functions count from 1
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in parts.collect():
        bits[(r["part"] - 1) * 4096 :][: len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return frequent.sparkSession.sparkContext.broadcast(bits)


@F.arrow_udf(LongType())
def _key(first: pa.Array, last: pa.Array) -> pa.Array:
    key = joined(*(np.array(a, np.int64).view(np.uint64) for a in (first, last)))
    return pa.array(key.view(np.int64))


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Word totals ``(lang, total)`` and all phrases of up to ``longest`` words that occur ``least`` times in a language.

    Phrases have ``size`` (in words), ``key``, ``n``, the keys ``first`` and ``last`` of their parts one word shorter and,
    for single words, ``lang`` and ``text``.
    """
    rows = docs.select(F.coalesce(docs[lang].cast("string"), F.lit(UNKNOWN)).cast("binary").alias("lang"), utf8(docs[text]).alias("text"))
    words = rows.mapInArrow(_count_words, "lang string, text string, key long, n long").groupBy("lang", "text", "key").agg(F.sum("n").alias("n"))
    words = written(words.where((F.col("n") >= least) | F.col("text").isNull()), "words")
    totals = words.where(F.col("text").isNull()).select("lang", F.col("n").alias("total"))
    known = words.where(F.col("text").isNotNull() & (F.col("n") >= least)).withColumn("size", F.lit(1))
    frequent = known
    # Pairs are counted first; they rule out most longer phrases.
    for of, up_to in ((1, 2), (2, longest)):
        if up_to > of:
            found = rows.mapInArrow(_count_phrases(_filter(frequent), of, up_to), "size int, first long, last long, n long")
            found = found.groupBy("size", "first", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            frequent = written(found.withColumn("key", _key("first", "last")), "phrases")
            known = known.unionByName(frequent, allowMissingColumns=True)
    return totals, known


def with_parts(phrases: DataFrame, longest: int) -> DataFrame:
    """Phrases of two words and more with their text and the counts of all their first and last parts.

    ``firsts[k - 1]`` counts the first ``k`` words and ``rests[k - 1]`` those after them. ``longer`` is the greatest count of a
    phrase with one word more at either end.
    """
    none = F.array().cast("array<long>")
    shorter = phrases.where("size = 1").select("lang", "key", "n", "text", F.col("text").alias("end"), none.alias("firsts"), none.alias("rests"))
    done = []
    for size in range(2, longest + 1):
        stream = phrases.where(F.col("size") == size).select("key", "n", "first", "last")
        begins = shorter.select(F.col("key").alias("first"), "lang", "text", F.concat("firsts", F.array("n")).alias("firsts"))
        ends = shorter.select(F.col("key").alias("last"), "end", F.concat(F.array("n"), "rests").alias("rests"))
        stream = stream.join(begins.hint("merge"), "first").join(ends.hint("merge"), "last")
        shorter = written(stream.select("lang", "key", "n", F.concat_ws(" ", "text", "end").alias("text"), "end", "firsts", "rests"), "parts")
        longer = phrases.where(F.col("size") == size + 1)
        longer = longer.select(F.explode(F.array("first", "last")).alias("key"), "n").groupBy("key").agg(F.max("n").alias("longer"))
        done.append(shorter.join(longer.hint("merge"), "key", "left") if size < longest else shorter.withColumn("longer", F.lit(None).cast("long")))
    parts = done[0]
    for d in done[1:]:
        parts = parts.unionByName(d)
    return parts


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates are phrases of two to ``longest`` words that occur ``a`` times, at least ``least``, within pieces of text between
    punctuation. Each is cut in two where ``1000 * a * n / (l * r)``, rounded down, is lowest, then as early as possible; ``l`` and
    ``r`` count the two parts and ``n`` all words of the language. A candidate that never occurs outside one longer
    candidate is left out. Equal scores are ordered by ``a``, then by phrase.

    A NULL language counts as ``und``; NULL and empty texts have no words. Repeated rows count each. Other columns are
    ignored.
    """
    totals, phrases = frequent_phrases(docs, least, longest, text, lang)
    whole = with_parts(phrases, longest).where(F.col("longer").isNull() | (F.col("longer") < F.col("n")))
    wide = whole.withColumnRenamed("n", "a").join(F.broadcast(totals.withColumnRenamed("total", "n")), "lang")
    # Products can pass 64 bits.
    cuts = F.expr("""transform(arrays_zip(firsts, rests), (c, i) -> struct(
        (1000 * cast(a as decimal(18, 0)) * cast(n as decimal(18, 0))) div (cast(c.firsts as decimal(18, 0)) * cast(c.rests as decimal(18, 0))) as score,
        i, c.firsts as l, c.rests as r))""")
    scored = wide.withColumn("cut", F.array_min(cuts)).select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
