"""Connected components by iterative graph contraction."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from breachlake.operators.skew import with_group_aggregates
from breachlake.scratch import Scratch

# An odd multiplier for Fibonacci hashing of 64-bit integers (2**64 over the golden ratio).
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def build_star_edges(
    members_df: DataFrame, node_col: str, group_col: str, hot_keys: list
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect the nodes sharing a ``group_col`` value.

    Each node is connected to the minimum node in its group, so n nodes produce n - 1 edges.
    """
    with_center_df = with_group_aggregates(
        members_df.select(node_col, group_col),
        group_col,
        hot_keys,
        b=f"min({node_col})",
    )
    return with_center_df.selectExpr(f"{node_col} AS a", "b").filter("a <> b")


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative of its ``component``.

    In each iteration, every task contracts its partition of edges, whose size Spark bounds, into
    stars. A node that appears in several partitions connects the centers of its stars, and those
    edges form the next, much smaller graph. Centers are chosen in a hash order that changes every
    iteration, so even a long chain converges in a logarithmic number of iterations. Every iteration
    is materialized to shared storage.
    """
    label_stack = []
    for iteration in count(1):
        symmetric_df = edges_df.distinct().selectExpr("stack(2, a, b, b, a) AS (a, b)")
        stars_df = symmetric_df.hint("rebalance", "a").mapInArrow(
            _make_star_builder(pow(_HASH_MULTIPLIER, iteration, 2**64)),
            "node bigint, center bigint",
        )
        # A node has at most one row per task, so these window partitions stay small.
        node_window = "OVER (PARTITION BY node ORDER BY center)"
        ranked_df = scratch.materialize(
            stars_df.selectExpr(
                "*",
                f"min(center) {node_window} AS component",
                f"row_number() {node_window} AS place",
            )
        )
        label_stack.append(ranked_df.filter("place = 1").select("node", "component"))
        edges_df = ranked_df.filter("center <> component").selectExpr(
            "center AS a", "component AS b"
        )
        if edges_df.isEmpty():
            break

    labels_df = label_stack.pop()
    while label_stack:
        labels_df = scratch.materialize(
            label_stack.pop()
            .join(labels_df.toDF("component", "final_label"), "component", "left")
            .selectExpr("node", "coalesce(final_label, component) AS component")
        )
    return labels_df


def _make_star_builder(multiplier: int) -> Callable:
    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not chunks:
            return
        endpoints = np.concatenate(chunks).ravel()
        hashes = endpoints.view(np.uint64) * np.uint64(multiplier)
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        edges = ranks.reshape(-1, 2)

        parent = np.arange(len(nodes))
        while len(edges):
            np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            edges = parent[edges]
            edges = edges[edges[:, 0] != edges[:, 1]]
        yield from pa.table({"node": nodes, "center": nodes[parent]}).to_batches(
            100_000
        )

    return build_stars
