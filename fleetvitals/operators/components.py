"""Connected components of a graph given as a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.workspace import IterationStateTable, ship_library, materialize

# Once contraction leaves at most this many cross-batch edges (tens of megabytes), a single task resolves them.
MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges(src, dst)``; a component's id is its minimum node.

    Each batch of edges is first contracted within its task. The remaining cross-batch edges are resolved by
    Spark joins unless they are few enough for one task. Edge order does not affect the result, but co-locating
    related edges leaves fewer cross-batch edges. No task holds more than one batch or ``max_local_edges``
    cross-batch edges, regardless of component size.
    """
    ship_library(edges.sparkSession)
    local_roots = materialize(
        edges.select("src", "dst").mapInPandas(
            _contract_each_batch, _forest_schema(edges)
        ),
        "components",
    )
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("least"))
    cross_batch_edges = local_roots.join(min_roots, "node").select("root", "least")
    root_components = _contract_to_stars(cross_batch_edges, max_local_edges).toDF(
        "least", "component"
    )
    return min_roots.join(root_components, "least", "left").select(
        "node", F.coalesce("component", "least").alias("component")
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left``/``right`` pair in place. ``roots`` maps each item to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _contract_edges(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["src"], edges["dst"]]), sort=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *np.split(codes, 2))
    return pd.DataFrame({"node": nodes, "root": nodes[roots]})


def _contract_each_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return map(_contract_edges, batches)


def _contract_all_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if frames := list(batches):
        yield _contract_edges(pd.concat(frames))


def _forest_schema(edges: DataFrame) -> str:
    node_type = edges.schema["src"].dataType.simpleString()
    return f"node {node_type}, root {node_type}"


def _contract_to_stars(pairs: DataFrame, max_local_edges: int) -> DataFrame:
    """Contract ``pairs`` (larger node first) until every node points directly to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which keep the number of edges from growing.
    """
    edge_table = IterationStateTable("stars")
    min_neighbor_table = IterationStateTable("least-neighbours")

    def with_min_neighbor(edges: DataFrame) -> DataFrame:
        min_neighbors = edges.groupBy("src").agg(
            F.least(F.min("dst"), "src").alias("least")
        )
        return edges.join(min_neighbor_table.write(min_neighbors), "src")

    edges = edge_table.write(_normalize_edges(pairs))
    while edges.count() > max_local_edges:
        if _is_star_forest(edges):
            return edges
        symmetric_edges = with_min_neighbor(edges.union(edges.select("dst", "src")))
        large_star = edge_table.write(
            _normalize_edges(
                symmetric_edges.where(F.col("dst") > F.col("src")).select(
                    "dst", "least"
                )
            )
        )
        edges = edge_table.write(
            _normalize_edges(
                with_min_neighbor(large_star).select(
                    F.explode(F.array("src", "dst")), "least"
                )
            )
        )
    return materialize(
        edges.coalesce(1).mapInPandas(_contract_all_batches, _forest_schema(edges)),
        "stars",
    )


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the graph is a star forest, where a node with an outgoing edge has no other edges."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    node_flags = endpoints.groupBy("node").agg(
        ((F.min("end") == 0) & (F.count("*") > 1)).alias("is_tangled")
    )
    return node_flags.where("is_tangled").isEmpty()
