"""Item-to-item recommendations based on co-purchase counts.

To avoid scoring customers against the full catalogue, candidates are limited to the top neighbours
of each purchased product. Any remaining slots are backfilled with best sellers.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.money import is_sale
from tillvoice.functions.tallies import top_k_per_key, sum_by_key
from tillvoice.operators.baskets import Baskets, index_products
from tillvoice.operators.joins import lookup_join
from tillvoice.operators.products import top_copurchased_products
from tillvoice.operators.ranking import top_per_group, with_offset
from tillvoice.scratch import materialize
from tillvoice.sizing import estimate_num_partitions

COMPANIONS = 20

# Pseudo-count added to a product's basket count to damp chance co-occurrences of rare products.
_SHRINKAGE = 10

# Best-seller ranks are generated in pages of this size, so arrays stay bounded for long histories.
_PAGE = 1024

# Maximum number of candidate entries (8 bytes each) to broadcast. Above this, use a shuffle join.
BROADCAST_NOMINATIONS = 16_000_000

# Penalty for an already purchased product, large enough to outweigh any sum of candidate scores.
_OWNED = -(1 << 62)


def recommend(
    purchases: DataFrame, cutoff: date, k: int = 10, num_neighbours: int = COMPANIONS
) -> DataFrame:
    """Recommend the top ``k`` unpurchased products per customer, using sales before ``cutoff``.

    Each product contributes its top ``num_neighbours`` by exact co-purchase count as candidates.
    A candidate's score is the smoothed fraction of a product's baskets that contain it, summed over
    the customer's products. A backfilled best seller scores its negated rank by number of buyers.
    """
    history = purchases.filter(is_sale() & (F.col("invoice_date") < F.lit(cutoff)))
    key_cols = ["customer_id", "stock_code"]
    history = history.dropna(subset=key_cols)
    spark = purchases.sparkSession
    purchased = history.select(key_cols).repartition(
        estimate_num_partitions(spark, history.count()), *key_cols
    )
    purchased = materialize(purchased.distinct(), "owned")
    products, num_products = index_products(purchased.groupBy("stock_code").count())
    neighbours = _generate_candidates(Baskets.of(history), products, num_neighbours)

    num_partitions = estimate_num_partitions(spark, purchased.count())
    if num_products * (num_neighbours + 1) <= BROADCAST_NOMINATIONS:
        joined = purchased.repartition(num_partitions, "customer_id").join(
            F.broadcast(neighbours), "stock_code"
        )
    else:
        joined = lookup_join(
            purchased, neighbours, ["stock_code"], partitions=num_partitions
        )
        joined = joined.repartition(num_partitions, "customer_id")
    joined = joined.drop("stock_code").sortWithinPartitions("customer_id")
    schema = "customer_id long, number int, millionths long"
    scores = materialize(
        joined.mapInArrow(partial(_sum_candidate_scores, k=k), schema), "tallies"
    )

    backfill = _best_seller_candidates(
        products, scores.filter(F.col("millionths") < 0), k
    )
    combined = scores.unionByName(backfill, allowMissingColumns=True)
    num_partitions = estimate_num_partitions(spark, scores.count())
    candidates = combined.repartition(num_partitions, "customer_id").groupBy(
        "customer_id", "number"
    )
    candidates = candidates.agg(
        F.sum("millionths").alias("sum"), F.min("offset").alias("rank")
    )
    eligible = candidates.filter(F.zeroifnull("sum") >= 0)
    eligible = eligible.withColumn(
        "score", F.coalesce(F.col("sum") / 1e6, -1.0 - F.col("rank"))
    )
    top_k = top_per_group(eligible, ["customer_id"], [F.desc("score"), "number"], k)
    top_k = materialize(
        top_k.select("customer_id", "pos", "number", "score"), "suggestions"
    )
    recommendations = lookup_join(
        top_k, products["number", "stock_code"], ["number"], partitions=num_partitions
    )
    return recommendations.select("customer_id", "pos", "stock_code", "score")


def _generate_candidates(
    baskets: Baskets, products: DataFrame, num_neighbours: int
) -> DataFrame:
    """Return each product's neighbour indices (``others``) and their scores (``millionths``)."""
    num_partitions = estimate_num_partitions(
        products.sparkSession, baskets.num_products * num_neighbours
    )
    index_lookup = products.select(F.col("stock_code").alias("other_code"), "number")
    neighbours = materialize(
        top_copurchased_products(baskets, num_neighbours), "companions"
    )
    neighbours = lookup_join(
        neighbours, index_lookup, ["other_code"], partitions=num_partitions
    )
    confidence = F.col("shared") / (F.col("baskets") + _SHRINKAGE)
    # Store scores as integer millionths so that sums do not depend on row order.
    scores = F.collect_list(
        F.struct("number", F.ceil(confidence * 1e6).cast("int").alias("millionths"))
    )
    candidates = neighbours.repartition(num_partitions, "stock_code").groupBy(
        "stock_code"
    )
    candidates = products.join(
        candidates.agg(scores.alias("votes")), "stock_code", "left"
    ).select(
        "stock_code",
        "number",
        F.col("votes.number").alias("others"),
        "votes.millionths",
    )
    return materialize(candidates, "nominations")


def _sum_candidate_scores(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Sum candidate scores over rows sorted by customer, and yield each customer's top ``k``.

    Only the last customer's partial sums are carried over to the next batch.
    """
    last_customer = keys = sums = np.empty(0, np.int64)
    for batch in batches:
        customer_ids = batch["customer_id"].to_numpy()
        neighbours = batch["others"]
        customers = np.union1d(last_customer, customer_ids)
        key_prefixes = np.searchsorted(customers, customer_ids) << 32
        sizes = neighbours.value_lengths().fill_null(0).to_numpy()
        candidate_keys = (
            np.repeat(key_prefixes, sizes) + neighbours.flatten().to_numpy()
        )
        scores = batch["millionths"].flatten().to_numpy()
        keys, sums = sum_by_key(
            np.concatenate(
                [keys, key_prefixes + batch["number"].to_numpy(), candidate_keys]
            ),
            np.concatenate([sums, np.full(len(key_prefixes), _OWNED), scores]),
        )
        carry_start = np.searchsorted(keys, key_prefixes[-1])
        yield _top_k_per_customer(customers, keys[:carry_start], sums[:carry_start], k)
        last_customer = customers[-1:]
        keys = keys[carry_start:] - key_prefixes[-1]
        sums = sums[carry_start:]
    yield _top_k_per_customer(last_customer, keys, sums, k)


def _top_k_per_customer(
    customers: np.ndarray, keys: np.ndarray, sums: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` unpurchased products per customer.

    For customers with fewer than ``k``, also return their purchased products with negative scores.
    """
    candidates = np.stack([keys >> 32, keys & 0xFFFFFFFF, sums])
    is_unpurchased = sums > 0
    top_k = top_k_per_key(candidates.compress(is_unpurchased, axis=1), k)
    needs_backfill = np.bincount(top_k[0], minlength=len(customers)) < k
    customer_idx, product_idx, scores = np.hstack(
        [top_k, candidates[:, needs_backfill[candidates[0]] & ~is_unpurchased]]
    )
    columns = [customers[customer_idx], product_idx.astype(np.int32), scores]
    return pa.record_batch(columns, ["customer_id", "number", "millionths"])


def _best_seller_candidates(
    products: DataFrame, purchased: DataFrame, k: int
) -> DataFrame:
    """Return the top ``n + k`` best sellers for each customer with ``n`` purchased products.

    This leaves ``k`` candidates once purchased products are excluded.
    """
    best_sellers = with_offset(products, [F.desc("count"), "number"]).rows.select(
        "offset", "number"
    )
    max_offsets = purchased.groupBy("customer_id").agg(
        (F.count("*") + k - 1).alias("last")
    )
    pages = max_offsets.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", F.lit(_PAGE)))
    )
    page_offsets = F.sequence("first", F.least(F.col("first") + _PAGE - 1, "last"))
    customer_offsets = pages.select(
        "customer_id", F.explode(page_offsets).alias("offset")
    )
    return lookup_join(customer_offsets, best_sellers, ["offset"])
