"""Connected components, and links among rows that share a key, without listing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.shared import settle

#: Nodes from which a search within a key goes on at once.
ABREAST = 64


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``; long) reaches: ``node``, ``root``.

    Alternates two steps until nothing changes: every node links its larger neighbours
    to its smallest one, then its smaller ones.  The number of rounds grows with the
    logarithm of the size, and each step aggregates before it shuffles.
    """
    edges, before = settle(edges.where("a != b").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        downward = settle(larger.where("a != b").distinct(), "links").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = downward.groupBy("a").agg(F.min("b").alias("m"))
        smaller = downward.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = settle(smaller.where("a != b").distinct(), "links")


def link_by_keys(keys: DataFrame, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Components of the graph that links two nodes if they share a key and ``alike`` holds.

    ``keys`` has rows of ``key`` and ``node``; ``alike`` compares two arrays of nodes, with numpy's
    broadcasting.  Returns ``node``, ``root`` for nodes that have a link.  Rows move once, sorted by
    key.  A task then spreads from one node of each key to those like it, and from these on, so
    that a group of near copies costs about its size and every link is still seen.
    """
    kind = keys.schema["node"].dataType.simpleString()

    def link(batches):
        key, node = np.empty(0, "i8"), None
        for batch in batches:
            key = np.concatenate([key, batch.column("key").to_numpy()])
            own = batch.column("node").to_numpy(zero_copy_only=False)
            node = own if node is None else np.concatenate([node, own])
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on
            yield from told(key[:whole], node[:whole])
            key, node = key[whole:], node[whole:]
        if len(key):
            yield from told(key, node)

    def told(key: np.ndarray, node: np.ndarray):
        for a, b in shared_key_links(key, node, alike):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    ordered = keys.select("key", "node").repartition("key").sortWithinPartitions("key", "node")
    return connected_components(ordered.mapInArrow(link, f"a {kind}, b {kind}"))


def shared_key_links(key: np.ndarray, node: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join, within each run of equal keys, all nodes that steps between ``alike`` ones connect."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    sizes = np.diff(np.append(starts, len(key)))
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    if not len(starts):
        return
    first = np.repeat(starts, sizes)
    row = first + np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    near = alike(node[row], node[first])
    yield node[row[near]], node[first[near]]
    ends = np.cumsum(sizes)
    for k in np.flatnonzero(np.add.reduceat(~near, ends - sizes)):
        own, reached = node[row[ends[k] - sizes[k] : ends[k]]], near[ends[k] - sizes[k] : ends[k]]
        root, front, left = own[:1], own[reached], own[~reached]
        while len(left):
            while len(front) and len(left):
                some, front = front[:ABREAST], front[ABREAST:]
                hit = alike(some[:, None], left).any(axis=0)
                if hit.any():
                    yield left[hit], np.repeat(root, int(hit.sum()))
                    front, left = np.concatenate([front, left[hit]]), left[~hit]
            root, front, left = left[:1], left[:1], left[1:]
