"""Connected components by randomised contraction.

See Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.joins import lookup_join
from tillvoice.scratch import materialize

MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each node in an undirected, two-column edge list with its ``component``.

    The label is an arbitrary node of the component. Each iteration merges every node into the
    member of its neighbourhood with the smallest hash. The graph is expected to shrink by a
    constant factor per iteration regardless of its shape, so even long chains take O(log n)
    iterations. The final iterations would do very little work, so once at most ``max_local_edges``
    edges remain, they are merged in a single task.
    """
    graph = materialize(edges.toDF("one", "other").dropna(), "edges")
    parent_mappings = []
    while True:
        parents = materialize(
            _choose_parents(graph, seed=len(parent_mappings)), "parents"
        )
        parent_mappings.append(parents)
        graph = materialize(_contract_edges(graph, parents), "edges")
        if (num_edges := graph.count()) <= max_local_edges:
            break
    if num_edges:
        parent_mappings.append(materialize(_merge_in_single_task(graph), "parents"))

    labels = parent_mappings.pop().toDF("node", "component")
    for parents in reversed(parent_mappings):
        joined = lookup_join(
            parents, labels.toDF("parent", "component"), ["parent"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
        labels = materialize(labels, "components")
    return labels


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run in-memory union-find on the ``src``-``dst`` edges and return each node's new root."""
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _choose_parents(graph: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("parent"),
        )
        for endpoint in graph.columns
    ]
    nodes = F.explode(F.array(graph.columns)).alias("node")
    candidates = graph.select(nodes, F.least(*hashed_endpoints).alias("end"))
    return candidates.groupBy("node").agg(F.min("end")["parent"].alias("parent"))


def _contract_edges(graph: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        graph = lookup_join(
            graph, parents.toDF(endpoint, f"{endpoint}_parent"), [endpoint]
        )
    parent_cols = ("one_parent", "other_parent")
    contracted = graph.select(
        F.least(*parent_cols).alias("one"), F.greatest(*parent_cols).alias("other")
    )
    return contracted.filter(F.col("one") != F.col("other")).distinct()


def _merge_in_single_task(graph: DataFrame) -> DataFrame:
    def find_roots(_key: tuple, edges: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            edges["one"].chunks + edges["other"].chunks
        ).dictionary_encode()
        src, dst = endpoints.indices.to_numpy().reshape(2, -1)
        roots = merge_roots(np.arange(len(endpoints.dictionary)), src, dst)
        return pa.table(
            {"node": endpoints.dictionary, "parent": endpoints.dictionary.take(roots)}
        )

    schema = graph.toDF("node", "parent").schema
    return (
        graph.withColumn("tail", F.lit(True))
        .groupBy("tail")
        .applyInArrow(find_roots, schema)
    )
