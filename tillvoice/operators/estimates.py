"""Estimates from mergeable sketches. Shuffle size scales with task count, not key cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.statistics import sum_or_zero
from tillvoice.functions.text import words
from tillvoice.operators.metrics import filter_known_customers, purchase_totals
from tillvoice.schemas import MONEY_TYPE
from tillvoice.scratch import materialize

# 2^14 registers or retained hashes: a relative standard error of about 0.8%.
_SKETCH_LOG_SIZE = 14

# A double has 15 significant digits, enough to round-trip three-decimal amounts up to this size.
_EXACT_AS_DOUBLE = 10**12

# Each count sketch row has an error of about 0.8% of the geometric mean of the self-join sizes.
_COUNTERS_PER_ROW = 1 << 15
_COUNTER_ROWS = 3


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the exact ``num_lines`` and a HyperLogLog sketch of ``buyers`` for each ``day``."""
    valid_purchases = purchases.dropna(subset=["customer_id", "invoice_date"])
    return valid_purchases.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.count("*").alias("num_lines"),
        F.hll_sketch_agg("customer_id", _SKETCH_LOG_SIZE).alias("buyers"),
    )


def active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by day, by month and overall, using only the daily sketches."""
    rollup_aggs = [
        sum_or_zero("num_lines").alias("num_lines"),
        F.hll_union_agg("buyers").alias("buyers"),
    ]
    daily = daily_sketches.withColumnRenamed("day", "period_start")
    monthly = daily.groupBy(F.trunc("period_start", "month").alias("period_start")).agg(
        *rollup_aggs
    )
    overall = monthly.agg(*rollup_aggs).withColumn(
        "period_start", F.lit(None).cast("date")
    )

    def estimate_buyers(grain: str, sketches: DataFrame) -> DataFrame:
        estimate = F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).alias(
            "est_customers"
        )
        return sketches.select(
            F.lit(grain).alias("grain"), "period_start", "num_lines", estimate
        )

    return (
        estimate_buyers("day", daily)
        .union(estimate_buyers("month", monthly))
        .union(estimate_buyers("all", overall))
    )


def spend_quantiles(
    purchases: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate customer spend percentiles per country.

    Each estimate is an observed spend, with a relative rank error of ``1 / accuracy``.
    """
    customer_spend = purchase_totals(
        filter_known_customers(purchases), "country"
    ).dropna(subset="spend")
    customer_spend = customer_spend.withColumn("rough", F.col("spend").cast("double"))
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = customer_spend.groupBy("country").agg(
        F.count("*").alias("num_customers"),
        F.percentile_approx("rough", probabilities, accuracy).alias("rough"),
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "rough")
    estimates = summaries.select(
        "country", "num_customers", F.explode(percentile_map).alias("pct", "rough")
    )

    # The sketch uses doubles, so join large estimates back to recover the exact decimal spend.
    join_key = F.struct("country", "rough").alias("origin")
    large_spend = customer_spend.filter(F.abs("rough") >= _EXACT_AS_DOUBLE)
    exact_spend = large_spend.groupBy(join_key).agg(F.min("spend").alias("exact"))
    est_spend = F.coalesce("exact", F.col("rough").cast(MONEY_TYPE)).alias("est_spend")
    joined = estimates.select("*", join_key).join(exact_spend, "origin", "left")
    return joined.select("country", "pct", "num_customers", est_spend)


def frequent_words(reviews: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all words with at least ``min_share`` of occurrences, and none below half that share.

    Each group of input partitions is summarised by a frequent-items sketch, and the counts are
    summed. The error per count is below ``min_share / 5`` of the group's word total, even for words
    missing from the sketch, so the cutoff can safely be set midway between the two bounds.
    """
    max_items_tracked = int(20 / min_share)
    summaries = (
        reviews.select(_merge_group(), F.explode(words()).alias("word"))
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k(word, {max_items_tracked}, {max_items_tracked})"
            ).alias("listed"),
            F.count("*").alias("num_words"),
        )
    )
    summaries = materialize(summaries, "word-sketches")
    return (
        summaries.select(F.inline("listed").alias("word", "count"))
        .groupBy("word")
        .agg(F.sum("count").alias("est_count"))
        .withColumn("total_words", summaries.agg(F.sum("num_words")).scalar())
        .filter(F.col("est_count") >= 0.75 * min_share * F.col("total_words"))
    )


def join_size(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate the ``buyers``, ``reviewers``, ``shared`` customers and purchase-review ``pairs``.

    Theta sketches estimate distinct customers and their intersection. The pair count is the inner
    product of two count sketches (Cormode and Garofalakis, "Sketching Streams Through the Net",
    VLDB 2005).
    """
    customer_id = F.col("customer_id")
    is_purchase = F.col("buys")
    ids = purchases.select(customer_id, F.lit(True).alias("buys"))
    ids = filter_known_customers(ids.union(reviews.select("cid", F.lit(False))))
    side_filters = {"buyers": is_purchase, "reviewers": ~is_purchase}

    sketches = (
        ids.select("*", _merge_group())
        .groupBy("merge_group")
        .agg(
            *[
                F.theta_sketch_agg(
                    F.when(condition, customer_id), _SKETCH_LOG_SIZE
                ).alias(side)
                for side, condition in side_filters.items()
            ]
        )
        .agg(
            *[
                F.theta_union_agg(side, _SKETCH_LOG_SIZE).alias(side)
                for side in side_filters
            ]
        )
        .withColumn("shared", F.theta_intersection(*side_filters))
    )
    estimate_cols = [
        F.theta_sketch_estimate(name).alias(name) for name in sketches.columns
    ]
    customer_counts = sketches.unpivot([], estimate_cols, "measure", "estimate")

    hashes = F.array(
        [F.xxhash64(F.lit(row), customer_id) for row in range(_COUNTER_ROWS)]
    )
    sign = F.when(F.col("hash") < 0, -1).otherwise(1)
    inner_products = (
        ids.select(is_purchase, F.posexplode(hashes).alias("row", "hash"))
        .groupBy("row", F.pmod("hash", F.lit(_COUNTERS_PER_ROW)))
        .agg(
            *[
                F.sum(F.when(condition, sign)).alias(side)
                for side, condition in side_filters.items()
            ]
        )
        .groupBy("row")
        .agg(
            F.sum(F.col("buyers").cast("double") * F.col("reviewers")).alias("product")
        )
    )
    median = F.round(F.median(F.coalesce("product", F.lit(0.0)))).cast("long")
    return customer_counts.union(
        inner_products.agg(F.lit("pairs"), F.greatest(median, F.lit(0)))
    )


def _merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so no single task merges every sketch."""
    return (F.spark_partition_id() % 256).alias("merge_group")
