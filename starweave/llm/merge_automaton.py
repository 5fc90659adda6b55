"""Byte-level BPE encoding by a deterministic automaton over tokens, and decoding by its arc labels.

The automaton accepts exactly the token sequences that the merges produce. It starts with one state and an
arc for every byte, and takes the merges in order of rank. Merging ``u`` and ``v`` splits the state that ``u``
leads to: the copy loses its arc for ``v``, as the two no longer stand side by side, and a new arc for ``uv``
goes from wherever ``u`` had one to where ``v`` led. All arcs of one token lead to one state, so a state is
named by the token before it. It is stored as what its copies lost, and when: a table as long as the merges.

Every prefix of a word has one accepted sequence, so each byte of a word is reached in one state at most. Encoding
follows the arcs from there, longest token first, and visits no byte twice; no merge is searched for or undone.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.batches import byte_view, free_name, utf8

#: Words (of at most ``SHORT`` letters) and arcs that a task remembers; beyond it the memory starts afresh.
REMEMBERED, SHORT = 400_000, 48
#: Letters or tokens of a long text that are taken up at a time.
PART = 1 << 20
#: Letters and digits of Unicode 17 and later (code points in hexadecimal). Tokenizers count them as signs, so that the
#: words of a text do not change with the Unicode version.
NEW_CHARACTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF
18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168-1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E-2B81E 2CEA2-2CEAD
323B0-33479 3D000-3FC3F"""
_NEW = "".join("-".join(chr(int(c, 16)) for c in part.split("-")) for part in NEW_CHARACTERS.split())
_may_be_new = re.compile("[\u0558-\U0010ffff]").search


def _splitter(letter: str, digit: str, sign: str, flags: int = 0):
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{sign}+|\s+(?!\S)|\s+", flags).findall


_split = _splitter(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
_split_new = _splitter(rf"[\p{{L}}--[{_NEW}]]", rf"[\p{{N}}--[{_NEW}]]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{_NEW}])", regex.V1)


_between = re.compile(r"(?<=\S) (?=\S)").search


def words(text: str) -> list[str]:
    """The words that byte-level vocabularies split a text into; together they are the text."""
    return _split_new(text) if _may_be_new(text) else _split(text)


def parts(text: str, size: int = PART) -> Iterator[str]:
    """A long text in parts of about ``size`` letters, cut where a word ends."""
    at = 0
    while at + size < len(text) and (gap := _between(text, at + size)):
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:] if at else text


_NEVER = 1 << 62


def byte_signs() -> dict[str, int]:
    """The sign of each byte in byte-level vocabularies: its own character if visible, else one from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Automaton:
    """The automaton of a vocabulary (token text to id) and its merges in order of rank."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        signs = byte_signs()
        size = max(vocabulary.values()) + 1
        self.labels = [b""] * size
        for text, token in vocabulary.items():
            self.labels[token] = bytes(signs[c] for c in text)
        self.left, self.right, self.born = [-1] * size, [-1] * size, [-1] * size
        self.lost: dict[tuple[int, int], int] = {}
        made = {token for token, label in enumerate(self.labels) if len(label) == 1}
        if len(made) != 256:
            raise ValueError("the vocabulary must have one token for each byte")
        laid = set(made)
        for rank, (u, v) in enumerate(merges):
            u, v, uv = vocabulary[u], vocabulary[v], vocabulary[u + v]
            if uv in made or u not in made or v not in made:
                raise ValueError("each token must come from one merge of earlier tokens")
            made.add(uv)
            self.left[uv], self.right[uv], self.born[uv] = u, v, rank
            # Parts that never meet leave the automaton as it is.
            if u in laid and v in laid and self.has_arc(u, v):
                self.lost[u, v] = rank
                laid.add(uv)
        #: Every beginning of a token that has arcs, with that token or -1.
        self.begins: dict[bytes, int] = {}
        for token in laid:
            label = self.labels[token]
            for stop in range(1, len(label)):
                self.begins.setdefault(label[:stop], -1)
            self.begins[label] = token

    def _lost_at(self, state: int, token: int) -> int:
        """When the state after token ``state`` lost its arc for ``token``."""
        until = _NEVER
        while state >= 0:
            rank = self.lost.get((state, token), _NEVER)
            if rank < until:
                return rank
            # Before it was merged, its right part stood there and lost arcs of its own.
            until, state = self.born[state], self.right[state]
        return _NEVER

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can follow the token ``state``."""
        until = _NEVER - 1
        while token >= 0:
            # An arc for a merged token was laid only if the arc for its left part was still there.
            if self._lost_at(state, token) <= until:
                return False
            until, token = self.born[token], self.left[token]
        return True


class Encoder(dict):
    """The ids of each word as packed 32-bit numbers."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton, self.arcs = automaton, {}

    def _arc(self, state: int, token: int) -> bool:
        key = state, token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) > REMEMBERED:
                self.arcs.clear()
            known = self.arcs[key] = state < 0 or self.automaton.has_arc(state, token)
        return known

    def ids(self, word: bytes) -> list[int]:
        begins, n = self.automaton.begins, len(word)
        last = [-1] * (n + 1)
        at, state = 0, -1
        steps: list[tuple[int, int, int]] = []
        while at < n:
            for stop in range(at + 1, n + 1):
                token = begins.get(word[at:stop])
                if token is None:
                    break
                if token >= 0:
                    steps.append((state, token, stop))
            # Go on with the longest token that has an arc; each byte is reached by one sequence, so once is enough.
            while True:
                state, token, at = steps.pop()
                if last[at] < 0 and self._arc(state, token):
                    last[at] = state = token
                    break
        out = []
        while n:
            out.append(last[n])
            n -= len(self.automaton.labels[last[n]])
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.ids(word.encode()), np.int32).tobytes()
        if len(word) <= SHORT:
            if len(self) > REMEMBERED:
                self.clear()
            self[word] = packed
        return packed


class Vocabulary:
    """A byte-level BPE tokenizer file: the automaton and the special strings that are tokens of their own."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and not spec["normalizer"] and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split["add_prefix_space"] and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
                 and not any(t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word")))
        if not plain:
            raise ValueError("only byte-level BPE files without normalization are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton({t: i for t, i in model["vocab"].items() if t not in self.special}, merges)

    def labels(self) -> list[bytes]:
        """The text of every id; ids without a token have none, and a last empty entry stands for all other numbers."""
        texts = dict(enumerate(self.automaton.labels)) | {i: t.encode() for t, i in self.special.items()}
        return [texts.get(i, b"") for i in range(max(texts) + 1)] + [b""]


def encode(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """The token ids of ``text``; none for NULL. Special strings inside a text become their own tokens."""
    shared = spark.sparkContext.broadcast((vocabulary.automaton, vocabulary.special))

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, special = shared.value
        encoder = Encoder(automaton)
        cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")").split if special else lambda t: [t]
        special = {t: np.int32(i).tobytes() for t, i in special.items()}
        for batch in texts:
            packed = []
            for text in batch:
                text = text.as_py().decode("utf-8", "replace")
                pieces = cut(text) if any(s in text for s in special) else [text]
                packed.append(b"".join(special.get(piece) or b"".join(b"".join(map(encoder.__getitem__, words(p))) for p in parts(piece))
                                       for piece in pieces))
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return ids(utf8(text))


def decode(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of token ids, special ones included. Ids without a token give nothing, nor does NULL; bytes that are not UTF-8 become U+FFFD."""
    shared = spark.sparkContext.broadcast(vocabulary.labels())

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = shared.value
        for batch in batches:
            tokens = batch.flatten().to_numpy(zero_copy_only=False)
            tokens = np.where((tokens >= 0) & (tokens < len(labels)), tokens, -1)
            stops = np.cumsum(batch.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64).tolist()
            rows = [b"".join(b"".join(map(labels.__getitem__, tokens[at : min(at + PART, b)].tolist())) for at in range(a, b, PART))
                    for a, b in zip([0, *stops], stops, strict=False)]
            yield pa.array([r.decode("utf-8", "replace") for r in rows], pa.string())

    return text(F.coalesce(ids, F.array().cast("array<int>")))


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` of every whole text.

    NULL and empty texts have no tokens. Repeated rows are encoded each. A clashing column name gets a trailing
    underscore.
    """
    return docs.withColumn(free_name(docs, "token_ids"), encode(docs.sparkSession, docs[text], vocabulary))


def round_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_token_ids(docs, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("token_ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"))
