"""Connected components using union-find within partitions and star contraction across them."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.llm.tasks import ship_library
from starmill.operators.components import find_connected_components
from starmill.operators.staging import materialize


def find_roots(edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` must be materialized, with columns ``one`` and ``other``. It is partitioned by both
    endpoints to avoid skew from high-degree nodes. Each task reduces its partition to a star
    forest, and the forests are then merged in distributed passes.
    """
    ship_library(edges.sparkSession)
    num_partitions = max(ceil(edges.count() / edges_per_task), 1)
    forests = materialize(
        edges.repartition(num_partitions, "one", "other").mapInArrow(
            _build_forest, "node long, root long"
        )
    )
    return (
        forests
        if num_partitions == 1
        else find_connected_components(forests, "node", "root")
    )


def _build_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find, using union by smaller root and full path compression."""
    edge_arrays = [np.column_stack([batch["one"], batch["other"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays).ravel(), return_inverse=True)
    parent = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    roots = nodes[parent]
    yield pa.record_batch({"node": nodes, "root": roots}).filter(roots != nodes)
