"""Connected components for graphs of any size and shape, using iterative graph contraction.

Each task labels the components within a bounded partition of the edges. A node labelled differently
by different tasks links those labels, and these links form the next, much smaller graph. A node has
at most one row per task, so high-degree nodes and giant components cause no skew.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from roadledger.session import checkpoint

EDGES_PER_TASK = 500_000

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges``. A component is identified by one of its nodes.

    ``edges`` is undirected and must have two non-null columns of the same type, integer or string.
    It is read more than once, so checkpoint it if it is expensive to compute.
    """
    levels = []
    remaining = edges.toDF("a", "b")
    while (n_tasks := math.ceil(remaining.count() / edges_per_task)) > 1:
        # Random leader selection shrinks even a long path by a constant factor in each iteration.
        priority = struct(xxhash64("component", lit(len(levels))), "component")
        labels = checkpoint(
            _label_partition_components(
                remaining.repartitionByRange(n_tasks, "a", "b")
            ).withColumn(
                "leader", min_by("component", priority).over(Window.partitionBy("node"))
            )
        )
        levels.append(labels.select("node", "leader").distinct())
        links = (
            labels.filter(col("leader") != col("component"))
            .select("leader", "component")
            .distinct()
        )
        remaining = checkpoint(links.toDF("a", "b"))

    # coalesce(1) is safe: the remaining edges were just counted and fit in a single task.
    components = _label_partition_components(remaining.coalesce(1))
    for level in reversed(levels):
        merged = level.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = checkpoint(
            merged.select("node", coalesce("component", "leader").alias("component"))
        )
    return components


def with_component(df: DataFrame, node: Column, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node and checkpoint the result. An isolated node is its own component."""
    labelled = df.withColumn("node", node).join(
        connected_components(edges), "node", "left"
    )
    return checkpoint(
        labelled.withColumn("component", coalesce("component", "node")).drop("node")
    )


def min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node reachable from each of ``0 .. n_nodes - 1`` over the given edges, within one task."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return root


def _label_partition_components(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInArrow(
        _label_components, f"node {node_type}, component {node_type}"
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (edge_batches := list(batches)):
        return
    a, b = pa.Table.from_batches(edge_batches).columns
    nodes = pc.unique(pa.chunked_array(a.chunks + b.chunks)).sort()
    left, right = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in (a, b))
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes.take(min_reachable_nodes(len(nodes), left, right)),
        }
    )
