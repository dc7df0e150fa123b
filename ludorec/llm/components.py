"""Distributed connected components for graphs that need not fit on a single machine."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from ludorec.functions.batches import Batches, coalesce_batches
from ludorec.operators.joins import join_dimension, measure_bytes
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint
from ludorec.runtime.shipping import map_batches

CHUNKS_PER_TASK = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the minimum reachable id.

    The minimum node of a component has no output row. In each iteration, tasks contract their
    partition of the edges into star graphs, and both endpoints of every edge are then relabelled
    with their minimum neighbour, which halves long chains. The edges of a high-degree node are
    never collected into one group; they are only aggregated to a minimum or joined.
    """
    n_edges = CHUNKS_PER_TASK * settings.chunk_rows(links.sparkSession)
    contract = partial(_contract_edges, n_edges=n_edges)
    edges = links.toDF("node", "parent")
    while True:
        edges = checkpoint(edges)
        coalesced = edges.coalesce(edges.count() // n_edges + 1)
        star_edges = checkpoint(
            map_batches(coalesced, contract, "node BIGINT, parent BIGINT")
        )
        min_parents = checkpoint(
            star_edges.groupBy("node").agg(F.min("parent").alias("component"))
        )
        size_bytes = measure_bytes(min_parents)
        joined = join_dimension(star_edges, min_parents, ["node"], "inner", size_bytes)
        joined = join_dimension(
            joined,
            min_parents.toDF("parent", "grandparent"),
            ["parent"],
            "left",
            size_bytes,
        )
        is_min_parent = col("parent") == col("component")
        if not joined.filter(~is_min_parent | col("grandparent").isNotNull()).count():
            return min_parents
        edges = joined.select(
            when(is_min_parent, col("node")).otherwise(col("component")).alias("node"),
            coalesce("grandparent", "parent").alias("parent"),
        ).distinct()


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from non-root nodes to their component's minimum id, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _contract_edges(batches: Batches, n_edges: int) -> Batches:
    for edges in coalesce_batches(batches, n_edges):
        nodes, roots = spanning_stars(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": roots})
