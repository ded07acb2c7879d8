"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020), using only the DataFrame API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.llm.frames import materialize
from liftline.runtime import empty_like
from liftline.sources.files import temporary_folder


def _normalize_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*sorted_endpoints).distinct()


def _leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest seeded hash among itself and its neighbours.

    Each seed is used for two steps. A high-degree node merges into its lowest-hash neighbour in the first, and its
    remaining neighbours follow in the second.
    """
    hash_a, hash_b = (F.xxhash64(F.lit(step // 2), endpoint) for endpoint in "ab")
    min_hash_node = F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b"))
    candidate = F.struct(
        F.least(hash_a, hash_b).alias("draw"), min_hash_node.alias("node")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def relabel(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component id. Nodes without a component keep their own id."""
    mapping = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_renamed")
    )
    return (
        rows.join(mapping, node_col, "left")
        .withColumn(node_col, F.coalesce("_renamed", node_col))
        .drop("_renamed")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another in the two-column edge list ``edges``.

    A component's id is one of its nodes and does not depend on edge order or partitioning. Duplicate edges, self-loops
    and edges with a null endpoint are ignored.

    Each step merges every node into its leader, removing a constant fraction of the nodes on average, so even a long
    chain takes O(log n) steps, each on a smaller graph. Adjacency lists are never collected: a high-degree node costs a
    partial aggregation and skewed joins that AQE splits. Intermediate results stay in the shared folder until the end.
    """
    with temporary_folder(edges.sparkSession, "contraction") as folder:
        edges, mappings = edges.toDF("a", "b"), []
        while not (
            edges := materialize(
                _normalize_edges(edges), f"edges-{len(mappings)}", folder
            )
        ).isEmpty():
            mappings.append(
                materialize(
                    _leaders(edges, len(mappings)), f"leaders-{len(mappings)}", folder
                )
            )
            edges = relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        if not mappings:
            return empty_like(edges.toDF("node", "component"))
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = relabel(mapping, "component", components)
        return materialize(components.select("node", "component"), "components")
