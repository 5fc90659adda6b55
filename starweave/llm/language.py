"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled text. A text is parsed
against it greedily: each phrase is the longest match that starts where the last phrase ended. Text in the
automaton's own language needs the fewest phrases. Whole texts are parsed, many stretches of them side by
side, one symbol per numpy step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.batches import blocks, free_name, utf8
from starweave.llm.quality import fold

#: Symbols that are parsed without a break; a longer text is parsed as several stretches.
STRETCH = 256
UNDETERMINED = "und"
_PAD = 1  # no folded byte has this value


def _fold_bytes() -> np.ndarray:
    """Letters in lower case, also the second bytes of accented Latin letters; 0 for what is no letter."""
    table = np.zeros(256, np.uint8)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    table[0x80:0x9F] += 0x20
    return table


_FOLDED = _fold_bytes()


def symbols(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes of a block of texts, with each run of other bytes as one 0, and their text."""
    own = _FOLDED[data]
    keep = own > 0
    keep[1:] |= own[:-1] > 0
    return own[keep], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[keep]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings of ``text``; state 0 is the start."""
    follow, link, length = [{}], [-1], [0]
    last = 0
    for c in text:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = state
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[p] + 1 == length[q]:
                link[state] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return follow


def pack_arcs(follow: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(base, owner, target)``: the arc of a state for symbol c is at ``base[state] + c`` if the state owns that place.

    The rows of all states share one array. States with several arcs take the first places where all of
    them fit; those with one arc, by far the most, then fill the gaps.
    """
    arcs = sum(map(len, follow))
    owner = np.full(4 * arcs + 1024, -1, np.int32)
    target, base = np.zeros_like(owner), np.zeros(len(follow), np.int32)
    taken = bytearray(len(owner))
    branching = sorted((s for s, row in enumerate(follow) if len(row) > 1), key=lambda s: -len(follow[s]))
    at, size = 0, 0
    for state in branching:
        row = follow[state]
        if len(row) != size:
            at, size = 0, len(row)  # smaller rows may fit where larger ones did not
        while any(taken[at + c] for c in row):
            at += 1
        if at + 512 > len(taken):
            taken.extend(bytes(len(taken)))
            owner, target = np.r_[owner, np.full_like(owner, -1)], np.r_[target, np.zeros_like(target)]
        base[state] = at
        for c, to in row.items():
            taken[at + c], owner[at + c], target[at + c] = 1, state, to
    single = [(s, *next(iter(row.items()))) for s, row in enumerate(follow) if len(row) == 1]
    if single:
        state, symbol, to = np.array(single, np.int32).T
        free = np.flatnonzero(np.frombuffer(taken, np.uint8)[256:] == 0)[: len(state)] + 256
        base[state], owner[free], target[free] = free - symbol, state, to
    end = max(int(np.flatnonzero(owner >= 0).max(initial=0)), int(base.max())) + 256
    return base, np.r_[owner, np.full(256, -1, np.int32)][:end], np.r_[target, np.zeros(256, np.int32)][:end]


class CrossParser:
    """The automata of all languages, with their arcs packed into common arrays.

    A language takes about 30 bytes for each byte of its labelled text. Where a match cannot go on, a
    phrase ends and the next begins with the symbol. A symbol that a language lacks is a phrase by itself.
    """

    def __init__(self, texts: dict[str, bytes]):
        self.languages = sorted(texts)
        self.start = np.zeros((len(texts), 1), np.int32)
        self.first = np.zeros((len(texts), 256), np.int32)  # state after a new phrase has begun with a symbol
        self.lacks = np.ones((len(texts), 256), np.int32)
        self.lacks[:, _PAD] = 0
        packed, states, places = [], 0, 0
        for i, name in enumerate(self.languages):
            follow = suffix_automaton(texts[name])
            base, owner, target = pack_arcs(follow)
            packed.append((base + places, np.where(owner < 0, -1, owner + states), target + states))
            self.start[i] = self.first[i] = states
            for c, to in follow[0].items():
                self.first[i, c], self.lacks[i, c] = to + states, 0
            states, places = states + len(base), places + len(owner)
        self.base, self.owner, self.target = (np.concatenate(part).astype(np.int32) for part in zip(*packed, strict=True))

    def phrases(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Phrases that each text (row) needs in each language (column)."""
        own, text = symbols(offsets, data)
        n = len(offsets) - 1
        sizes = np.bincount(text, minlength=n)
        lanes = -(-sizes // STRETCH)
        begin, lane = np.cumsum(sizes) - sizes, np.cumsum(lanes) - lanes
        grid = np.full((int(lanes.sum()), STRETCH), _PAD, np.uint8)
        grid.ravel()[lane[text] * STRETCH + np.arange(len(own)) - begin[text]] = own
        state = np.repeat(self.start, len(grid), axis=1)
        count = np.zeros_like(state)
        for step in np.ascontiguousarray(grid.T):
            place = self.base.take(state) + step
            ends = self.owner.take(place) != state
            count += ends & (state != self.start)
            count += self.lacks.take(step, axis=1)
            state = np.where(ends, self.first.take(step, axis=1), self.target.take(place))
        count += state != self.start
        owner = np.repeat(np.arange(n), lanes)
        return np.stack([np.bincount(owner, c, n) for c in count], axis=1)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", id: str = "doc_id", documents: int = 64,
                    sample_bytes: int = 600) -> dict[str, bytes]:
    """Labelled text of each language: ``sample_bytes`` of up to ``documents`` documents.

    The documents, and the place in each, are chosen by a hash of the id.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    pick = F.xxhash64(F.col(id), F.lit("language sample"))
    place = F.pmod(F.xxhash64(pick), F.greatest(F.octet_length(text) - sample_bytes, F.lit(0)) + 1) + 1
    chosen = known.groupBy(F.col(lang), F.pmod(pick, F.lit(documents)).alias("part")).agg(F.min(pick).alias("pick"))
    chosen = chosen.select(F.col(lang).alias("name"), "pick")
    rows = (known.join(F.broadcast(chosen), (F.col(lang) == F.col("name")) & (pick == F.col("pick")))
            .select("name", "pick", F.substring(utf8(text), place.cast("int"), F.lit(sample_bytes)).alias("sample")).distinct().collect())
    texts: dict[str, bytes] = {}
    for row in sorted(rows):
        data = np.frombuffer(bytes(row.sample), np.uint8)
        texts[row.name] = texts.get(row.name, b"") + symbols(np.array([0, len(data)]), data)[0].tobytes() + b"\0"
    shortest = min(map(len, texts.values()), default=0)
    # Equal amounts of text make the counts of phrases comparable.
    return {name: t[: max(shortest, len(t) // 4)] for name, t in texts.items()}


def with_language(docs: DataFrame, texts: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1: how far the other languages lie behind).

    NULL, empty and letterless texts are ``und`` with score 0, and so is every text when no language was
    learned. Ties go to the first language by name. Equal texts get equal results. A clashing column name
    gets a trailing underscore.
    """
    name, score, found = (free_name(docs, n) for n in ("lang_pred", "score", "language_found"))
    if not texts:
        return docs.select("*", F.lit(UNDETERMINED).alias(name), F.lit(0.0).alias(score))
    shared = docs.sparkSession.sparkContext.broadcast(CrossParser(texts))

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = shared.value
        for batch in batches:
            best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, _, offsets, data in blocks(batch, 2 << 20):
                count = parser.phrases(offsets, data)
                best.append(count.argmin(axis=1))
                sure.append(1 / np.exp2(np.minimum(count.min(axis=1, keepdims=True) - count, 0)).sum(axis=1))
            names = pa.array(parser.languages, pa.string()).take(pa.array(np.concatenate(best)))
            yield pa.StructArray.from_arrays([names, pa.array(np.concatenate(sure))], ["lang", "score"])

    readable = F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False))
    result = docs.withColumn(found, identify(utf8(docs[text])))
    return result.select(*[result[c] for c in docs.columns],
                         F.when(readable, F.col(found)["lang"]).otherwise(UNDETERMINED).alias(name),
                         F.when(readable, F.col(found)["score"]).otherwise(0.0).alias(score))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document. A quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    texts = learn_languages(docs.where(fold("doc_id", 4) != 2))
    found = with_language(docs.select("doc_id", "text"), texts)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
