"""Approximate nearest neighbours by cosine similarity, in time near-linear in the point count.

Points are sorted several times, each time by an independent random-hyperplane LSH code (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", STOC 2002). Similar points are close
together in most sort orders. Each order is split into equal-sized blocks that are searched by
brute force, so large clusters of identical points span several blocks instead of causing skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.vectors import l2_normalize
from tillvoice.operators.ranking import top_per_group, with_offset
from tillvoice.scratch import materialize
from tillvoice.sizing import get_shuffle_partitions

BLOCK_SIZE = 1024
_CODE_BITS = 48
_MIN_SORT_ORDERS = 4


def nearest_by_cosine(
    points: DataFrame, k: int, block_size: int = BLOCK_SIZE, seed: int = 0
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours, or all other points if fewer exist.

    ``points`` has a unique bigint ``id`` and an array ``vector``; zero vectors are excluded. The
    result has ``id``, ``pos``, ``other_id`` and the pair's exact cosine as ``similarity``.
    """
    if block_size < 2 * (k + 1):
        raise ValueError("a block must have room for twice a point and its neighbours")
    unit_vectors = materialize(
        l2_normalize(points.select("id", "vector"), "vector"), "unit-vectors"
    )
    coordinates = unit_vectors.select(F.posexplode("vector").alias("axis", "value"))
    axis_stats = sorted(
        coordinates.groupBy("axis").agg(F.avg("value"), F.count("*")).collect()
    )
    num_points = axis_stats[0][2] if axis_stats else 0
    centroid = np.round([mean for _, mean, _ in axis_stats], 6)

    # Each hyperplane split may separate two neighbours, so more blocks require more sort orders.
    num_blocks = max(1, math.ceil(num_points / block_size))
    num_orders = (
        1 if num_blocks == 1 else _MIN_SORT_ORDERS + math.ceil(math.log2(num_blocks))
    )
    planes = np.random.default_rng(seed).normal(
        size=(len(centroid), num_orders * _CODE_BITS)
    )
    hashed = unit_vectors.select(
        "*",
        F.posexplode(_hyperplane_hashes(centroid, planes)).alias("ordering", "code"),
    )
    indexed = with_offset(hashed, ["ordering", "code", "id"]).rows

    # Equal-sized blocks never span two sort orders, and each is at least half full.
    block_id = F.expr(
        f"CAST(offset AS DECIMAL(20)) * {num_blocks} div {max(num_points, 1)}"
    )
    blocks = indexed.select(block_id.alias("block"), "id", "vector")
    blocks = blocks.repartition(get_shuffle_partitions(points.sparkSession), "block")
    block_neighbours = _search_blocks(blocks, k).repartition("id")
    candidates = block_neighbours.groupBy("id", "other_id").agg(
        F.max("similarity").alias("similarity")
    )
    top_k = top_per_group(candidates, ["id"], [F.desc("similarity"), "other_id"], k)
    return top_k.select("id", "pos", "other_id", "similarity")


def _hyperplane_hashes(centroid: np.ndarray, planes: np.ndarray) -> Column:
    """Hash ``vector`` once per sort order; each bit marks which side of a hyperplane it lies on."""
    bit_values = 1 << np.arange(_CODE_BITS, dtype=np.int64)

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        sign_bits = ((matrix - centroid) @ planes > 0).reshape(
            len(matrix), -1, len(bit_values)
        )
        return pa.array(list(sign_bits @ bit_values), pa.list_(pa.int64()))

    return hash_vectors("vector")


def _search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        matrix = (
            block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, -np.inf)

        # Running argmax k times is cheaper than sorting and breaks ties by the smaller id.
        row_indices = np.arange(len(ids))
        nearest = np.empty((min(k, len(ids) - 1), len(ids)), dtype=np.int64)
        for rank in range(len(nearest)):
            nearest[rank] = cosines.argmax(axis=1)
            cosines[row_indices, nearest[rank]] = -np.inf

        query_idx = np.tile(row_indices, len(nearest))
        neighbour_idx = nearest.ravel()
        similarity = (
            (matrix[query_idx] * matrix[neighbour_idx]).sum(axis=1).clip(-1.0, 1.0)
        )
        return pa.table(
            {
                "id": ids[query_idx],
                "other_id": ids[neighbour_idx],
                "similarity": similarity,
            }
        )

    return blocks.groupBy("block").applyInArrow(
        search_block, "id long, other_id long, similarity double"
    )
