"""Distributed connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.hot_keys import explode_salts, with_salt, collect_salts
from costloom.llm.runtime import (
    Batches,
    map_batches,
    materialise,
    materialise_with_metrics,
)

# Approximate maximum number of edges a task contracts at a time.
_EDGE_BATCH_SIZE = 1 << 21


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in the component of each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the ``(node, parent)`` edges to its component's smallest node, which has no row of its own.

    Each iteration repartitions the edges by node, contracts them within each task, and then points
    every node to its grandparent (pointer jumping). This halves the tree height, so the number of
    iterations is logarithmic in the component size. Each contraction leaves one edge per node, so
    a high-degree node sends a task at most one edge per contraction.
    """
    edges = _contract_edges(edges)
    while True:
        forest = materialise(_contract_edges(edges.repartition("node")))
        children = with_salt(forest, "node")
        endpoints = forest.select("node", F.col("parent").alias("above")).unionByName(
            children.select(F.col("parent").alias("node"), "salt"),
            allowMissingColumns=True,
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("above").alias("above"),
            F.count("above").alias("parents"),
            collect_salts(),
        )
        needs_update = (F.col("parents") > 1) | (
            (F.col("parents") == 1) & F.isnotnull("salts")
        )
        nodes, metrics = materialise_with_metrics(
            nodes.filter(needs_update), count=F.count("*")
        )
        if not metrics["count"]:
            return forest
        grandparents = explode_salts(
            nodes.select(F.col("node").alias("parent"), "above", "salts")
        )
        edges = children.join(grandparents, ["parent", "salt"], "left")
        edges = edges.select("node", F.coalesce("above", "parent").alias("parent"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    return map_batches(
        edges.select("node", "parent"), _contract_batches, "node long, parent long"
    )


def _contract_batches(batches: Batches) -> Batches:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[
        find_component_roots(len(nodes), indices[: len(edges)], indices[len(edges) :])
    ]
    return pa.record_batch(
        {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
    )
