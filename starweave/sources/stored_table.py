"""Stored tables that grow by batches: rows merged by key, and registries of surrogate keys.

Both are folders of Parquet parts and a version file that names the current ones (``sources/versions.py``). A stopped
merge leaves the table as it was, and running it again gives the same result. Parts that no version names any more stay
until someone removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.operators.keys import dense_key
from starweave.sources.versions import advance, current_version, names


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per ``key``, in ``buckets`` parts by hash of the key.

    Each merge reads and rewrites only the parts that hold keys of its batch. Choose ``buckets`` for parts of some
    hundred megabytes; a table keeps the number that it was made with.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: str
    buckets: int

    def _state(self) -> dict:
        return json.loads(current_version(self.spark, self.root) or json.dumps({"buckets": self.buckets, "parts": {}}))

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in sorted(folders)])

    def read(self) -> DataFrame:
        """All rows of the table."""
        return self._read(list(self._state()["parts"].values()))

    def merge(self, batch: DataFrame, pick: Callable[[DataFrame, Sequence[str]], DataFrame]) -> list[str]:
        """Merge ``batch`` in; returns the parts rewritten.

        ``pick(rows, within)`` keeps one of several rows with the same key. The columns ``within`` follow from the key, and
        rows that are equal in them are already in one task, so rows move between tasks once in a merge."""
        run, state = uuid.uuid4().hex, self._state()
        parts, folder = state["parts"], f"data/{run}"
        bucket = F.pmod(F.xxhash64(self.key), F.lit(state["buckets"])).cast("int")
        rows = batch.select(*self.schema.names)
        if parts:
            old = [parts[str(r.part)] for r in rows.select(bucket.alias("part")).distinct().collect() if str(r.part) in parts]
            rows = self._read(old).unionByName(rows)
        dealt = rows.withColumn("part", bucket).repartitionById(state["buckets"], "part")
        pick(dealt, ["part"]).write.partitionBy("part").parquet(f"{self.root}/{folder}")
        new = {n.removeprefix("part="): f"{folder}/{n}" for n in names(self.spark, f"{self.root}/{folder}") if n.startswith("part=")}
        if new:
            advance(self.spark, self.root, run, json.dumps({"buckets": state["buckets"], "parts": parts | new}))
        return sorted(new)


@dataclass(frozen=True)
class KeyRegistry:
    """A stored dimension of business keys and their surrogate ids. Ids once given never change."""

    spark: SparkSession
    root: str
    business_key: tuple[str, ...]
    id_name: str

    def _state(self) -> dict:
        return json.loads(current_version(self.spark, self.root) or '{"parts": [], "members": 0}')

    @property
    def members(self) -> int:
        """The number of members, which is also the greatest id."""
        return self._state()["members"]

    def read(self) -> DataFrame:
        """All members with their ids."""
        schema = f"{self.id_name} bigint, " + ", ".join(f"{c} string" for c in self.business_key)
        parts = self._state()["parts"]
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in parts]) if parts else self.spark.createDataFrame([], schema)

    def extend(self, rows: DataFrame) -> int:
        """Number the complete business keys of ``rows`` that are new, in key order after the greatest id; returns how many."""
        state, run, keys = self._state(), uuid.uuid4().hex, list(self.business_key)
        new = rows.select(*keys).dropna().distinct().join(self.read().select(*keys), keys, "left_anti")
        numbered = dense_key(new, keys, self.id_name)
        if numbered.members:
            part = f"data/{run}"
            numbered.table.withColumn(self.id_name, F.col(self.id_name) + state["members"]).write.parquet(f"{self.root}/{part}")
            advance(self.spark, self.root, run, json.dumps({"parts": [*state["parts"], part], "members": state["members"] + numbered.members}))
        return numbered.members
