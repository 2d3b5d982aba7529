"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.sources.scratch import staged

#: Links that a task holds at a time to shorten the paths among them.
PIECE = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """Name every linked node by the smallest node that it can reach.

    ``links`` has two columns of one orderable type; either direction will do, and
    repeated, reflexive and NULL links are ignored. Returns one row ``(node, component)``
    per node with a link to another node; no links give an empty result.

    Each pass links every node to the smallest of its neighbours, first for its larger
    neighbours and then for the smaller ones, which flattens any component to a star in a
    number of passes that grows with the logarithm of its size. Neighbours are only ever
    reduced to their minimum, so a node of any degree is aggregated before the shuffle.
    Before a pass is written, each task replaces the paths among the links that it holds
    anyway by direct links, which saves most of the passes that long chains would need.
    """
    a, b = links.columns
    edges = staged(
        _shorten(
            links.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
            .distinct()
        ),
        "links",
    )
    state = _fingerprint(edges)
    while state[0]:
        edges = staged(_shorten(_link_smaller(_link_larger(edges))), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")), F.sum(F.hash("node", "component"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
    return (
        both.where("component > node")
        .join(least, "node")
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.where("node != component").unionByName(least.toDF("node", "component")).distinct()


def _shorten(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest one that it reaches over links of the same piece of a partition.

    What is connected stays connected, and stars stay as they are.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PIECE:
                yield from _stars(pa.Table.from_batches(held))
                held = []
        if held:
            yield from _stars(pa.Table.from_batches(held))

    return edges.mapInArrow(shorten, edges.schema)


def _stars(edges: pa.Table) -> list[pa.RecordBatch]:
    ends = [edges.column(c).to_numpy() for c in ("node", "component")]
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = at.reshape(2, -1)
    least = np.arange(len(nodes))
    while (least[a] != least[b]).any():
        # Roots on both sides of a link join the smaller one; then every node looks up its root.
        x, y = least[a], least[b]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (least[least] != least).any():
            least = least[least]
    linked = np.flatnonzero(least != np.arange(len(nodes)))
    return pa.table([nodes[linked], nodes[least[linked]]], schema=edges.schema).to_batches()
