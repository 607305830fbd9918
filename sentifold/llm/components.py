"""Compute the connected components of a graph from its edge list.

Edges are rewritten iteratively, always within a component and pointing from the larger id to the smaller, until
each component is a star rooted at its smallest id. Each iteration merges the edges within a task and then applies
pointer jumping, which halves the length of long chains. Edges are repartitioned by their larger endpoint after a
map-side merge, so the centre of a large star does not become a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from sentifold.llm.frames import broadcast_or_salted_join, materialize_table

_EDGE_SCHEMA = "node long, parent long"
EDGES_PER_MERGE = 1_000_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node in the same component for each node from 0 to ``n_nodes`` - 1."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    parents = nodes[find_component_roots(*np.split(endpoints, 2), len(nodes))]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_MERGE:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    roles = edges.selectExpr("stack(2, node, true, parent, false) as (node, is_child)")
    degrees = roles.groupBy("node").agg(
        count("*").alias("n_links"), bool_or("is_child").alias("is_child")
    )
    return degrees.filter("is_child and n_links > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, component_id) for each non-root node. A component's smallest node is its root and its id.

    ``pairs`` has two id columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    edges = pairs.toDF("node", "parent")
    while True:
        edges = materialize_table(
            edges.mapInArrow(_merge_edges, _EDGE_SCHEMA)
            .repartition("node")
            .mapInArrow(_merge_edges, _EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component_id")
        grandparents = (
            edges.groupBy("node")
            .agg(F.min("parent").alias("grandparent"))
            .withColumnRenamed("node", "parent")
        )
        joined = broadcast_or_salted_join(
            edges,
            grandparents,
            "parent",
            by="node",
            most_rows=edges.count(),
            how="left",
        )
        edges = joined.select("node", coalesce("grandparent", "parent").alias("parent"))
