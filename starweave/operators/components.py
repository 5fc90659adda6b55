"""Connected components of a graph given as an edge table.

The algorithm alternates two map-side-combined steps ("large star" and "small star"). Each connects
the neighbours of a node to the smallest node among them, so that every component shrinks to a star
around its smallest node. The number of rounds grows with the logarithm of the longest chain, not
with its length. There is no cap on rounds: they go on until no round changes an edge, or until so few edges are left
(``FINISH``) that one task can join them in memory. Small graphs need no round at all.

Edges are checkpointed every round, so lineage stays short and a lost executor recomputes one round
at most. Only a count and a checksum of the edges reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import checkpoint_root

#: Edges that one task can join at once.
FINISH = 1_000_000


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge; ``component`` is its smallest node.

    Edges with a NULL end are ignored; a node linked only with itself is its own component.
    """
    checkpoint_root(edges.sparkSession)
    given = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint(eager=True))
    loops, star = given.where(F.col("u") == F.col("v")), given.where(F.col("u") != F.col("v"))
    before = _state(star)
    while before[0] > FINISH:
        star = _small_star(_large_star(star)).checkpoint(eager=True)
        after = _state(star)
        if after == before:
            break
        before = after
    if 0 < before[0] <= FINISH:
        star = star.coalesce(1).mapInArrow(_finish, star.schema).checkpoint(eager=True)
    member = star.select(F.col("u").alias("node"), F.col("v").alias("component"))
    root = star.select(F.col("v").alias("node"), F.col("v").alias("component")).union(loops)
    return member.union(root).groupBy("node").agg(F.min("component").alias("component"))


def smallest_reached(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` numbered nodes, the smallest one that it reaches over the edges."""
    label = np.arange(count)
    while True:
        a, b = label[left], label[right]
        low = np.minimum(a, b)
        if (a == b).all():
            return label
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while (label != label[label]).any():
            label = label[label]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    if not len(edges):
        return
    ends = pa.chunked_array(edges["u"].chunks + edges["v"].chunks).combine_chunks()
    nodes = ends.unique()
    nodes = nodes.take(pa.compute.sort_indices(nodes))
    place = pa.compute.index_in(ends, nodes).to_numpy()
    label = smallest_reached(place[: len(edges)], place[len(edges) :], len(nodes))
    moved = np.flatnonzero(label != np.arange(len(label)))
    yield pa.record_batch([nodes.take(pa.array(moved)), nodes.take(pa.array(label[moved]))], ["u", "v"])


def link_components(edges: DataFrame, entity: str, link: str) -> DataFrame:
    """``(entity, component, component_size)`` for every entity of ``edges`` (entity, link pairs).

    Entities that share a link are connected. ``component`` is the smallest entity id of the
    component (by code point for text ids).
    """
    pairs = edges.select(entity, link).where(F.col(entity).isNotNull() & F.col(link).isNotNull()).distinct()
    hubs = pairs.groupBy(link).agg(F.min(entity).alias("_hub"))
    labels = connected_components(pairs.join(hubs, link).select(entity, "_hub"), entity, "_hub")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(entity), "component", "component_size")


def _large_star(star: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour (or to itself)."""
    both = star.union(star.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(star: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = star.groupBy("u").agg(F.min("v").alias("m"))
    moved = star.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest).distinct()


def _state(star: DataFrame) -> tuple:
    """Count and checksum of the edges."""
    return tuple(star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
