"""Arrow batches of texts as numpy arrays, and packed records exchanged between tasks.

Text reaches Python as UTF-8 bytes. Blocks keep the memory of a task small whatever the size of an
Arrow batch: a block holds about ``BLOCK`` bytes, or one longer document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 19
#: Records that one step of a streaming pass takes up at a time.
CHUNK = 1 << 18


def utf8(column: str | Column) -> Column:
    """The text as UTF-8 bytes; NULL is the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case of letters)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def byte_view(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a binary array, without a copy."""
    wide = pa.types.is_large_binary(array.type)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[array.offset : array.offset + len(array) + 1]
    return offsets.astype(np.int64), np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def blocks(array: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, offsets from 0, bytes)`` of consecutive rows."""
    if not len(array):
        return
    offsets, data = byte_view(array)
    at = 0
    while at < len(array):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, to, offsets[at : to + 1] - offsets[at], data[offsets[at] : offsets[to]]
        at = to


def scatter(records: np.ndarray, key: str, buckets: int, packed: np.dtype | None = None) -> pa.RecordBatch:
    """Packed records by bucket of their key: rows ``(bucket, records)``.

    With ``packed``, fields are cut to the sizes it gives; the bucket still follows the whole key.
    """
    bucket = (records[key].astype(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    records, bucket = records[order], bucket[order]
    cuts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)] if len(bucket) else np.zeros(1, int)
    if packed is not None:
        whole, records = records, np.empty(len(records), packed)
        for name in packed.names:
            records[name] = whole[name].astype(packed[name])
    raw = records.tobytes()
    width = records.dtype.itemsize
    return pa.record_batch({
        "bucket": pa.array(bucket[cuts[:-1]].astype(np.int32), pa.int32()),
        "records": pa.array([raw[a * width : b * width] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def gathered(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> Iterator[np.ndarray]:
    """The packed records that reached a task, in chunks of about ``CHUNK``."""
    held, n = [], 0
    for batch in batches:
        for piece in batch.column("records"):
            part = np.frombuffer(piece.as_py(), dtype=dtype)
            held.append(part)
            n += len(part)
            if n >= CHUNK:
                yield np.concatenate(held)
                held, n = [], 0
    if held:
        yield np.concatenate(held)


def buckets_of(df: DataFrame) -> int:
    """Buckets enough to fill every shuffle partition evenly."""
    return 8 * max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


class FirstSeen:
    """The first record of every key that passed so far.

    Memory follows the number of distinct keys of a task, however often a key repeats.
    """

    def __init__(self, key: str):
        self.key, self.keys, self.records, self.alone = key, None, None, None

    def add(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take a chunk in. Returns ``(repeats, firsts of those, newly shared firsts)``.

        ``repeats`` are the records of the chunk whose key came before, aligned with the first
        record of that key; the third array holds first records that had been alone until now.
        """
        order = np.argsort(records[self.key], kind="stable")
        records = records[order]
        k = records[self.key]
        new = np.r_[True, k[1:] != k[:-1]] if len(k) else np.zeros(0, bool)
        start = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        if self.keys is None:
            self.keys, self.records, self.alone = k[:0], records[:0], np.zeros(0, bool)
        at = np.searchsorted(self.keys, k[start])
        known = np.zeros(len(start), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == k[start][inside]
        first = records[start].copy()
        first[known] = self.records[at[known]]
        counts = np.diff(np.r_[start, len(k)])
        repeat = ~new | known[group]
        was_alone = known.copy()
        was_alone[known] = self.alone[at[known]]
        self.alone[at[known]] = False
        shared = np.concatenate([first[was_alone], first[~known & (counts > 1)]])
        fresh = ~known
        where = at[fresh]
        self.keys = np.insert(self.keys, where, k[start][fresh])
        self.records = np.insert(self.records, where, first[fresh])
        self.alone = np.insert(self.alone, where, counts[fresh] == 1)
        return records[repeat], first[group[repeat]], shared

    def left_alone(self) -> np.ndarray:
        """First records whose key never came again."""
        return self.records[self.alone] if self.keys is not None else np.zeros(0)

    def shared(self) -> np.ndarray:
        """First records of the keys that came again."""
        return self.records[~self.alone] if self.keys is not None else np.zeros(0)
