"""Connected components of a large graph by alternating star contractions.

Every task also joins what its own edges connect, which leaves few turns, and none for
a graph that one task may hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from billrun.session import stash

#: Edges that a task joins at once. Larger graphs are dealt to more tasks.
EDGES_AT_ONCE = 500_000


def _contract(edges: DataFrame, below: bool) -> DataFrame:
    """Link the larger (or, with ``below``, the smaller) neighbours of each node to its smallest neighbour.

    Edges are ``a > b``. Neighbour minima are partial aggregates, so a node with
    very many neighbours is combined before the shuffle. There are never more
    edges than before, but some may repeat.
    """
    if below:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return lowest.select("a", F.col("low").alias("b")).unionByName(moved)
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("low").alias("b"))


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node that has a smaller one in its component, and the smallest one there."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _join_within_tasks(edges: DataFrame, tasks: int) -> DataFrame:
    """Edges that connect the same nodes, as stars within each ``EDGES_AT_ONCE`` edges of each of the ``tasks``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += batch.num_rows
            if held >= EDGES_AT_ONCE:
                yield stars(waiting)
                waiting, held = [], 0
        if held:
            yield stars(waiting)

    def stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([batch.column(i).to_numpy() for batch in batches]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _stars(a, b)], names=["a", "b"])

    return edges.select("a", "b").coalesce(tasks).mapInArrow(join, "a long, b long")


def _store(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges, stored, and a mark that changes with them, taken while they are written."""
    seen = Observation()
    marks = (F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes"))
    stored = stash(edges.observe(seen, *marks), "edges")
    return stored, (seen.get["n"], seen.get["hashes"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``edges`` has two integer columns ``a`` and ``b``; direction, repeated
    edges, loops and rows with a null end don't matter. The smallest node of a
    component gets no row of its own. No edges give no rows.
    """
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    edges, before = _store(edges.where("a != b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
    while before[0] > EDGES_AT_ONCE:
        joined, before = _store(_join_within_tasks(edges, -(-before[0] // EDGES_AT_ONCE)).distinct())
        larger = stash(_contract(joined, below=False), "larger-neighbours")
        edges, after = _store(_contract(larger, below=True).distinct())
        if after == before:
            break
        before = after
    else:
        edges = stash(_join_within_tasks(edges, 1), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
