"""Market basket analysis and buyer sentiment per product."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.money import is_sale
from tillvoice.functions.statistics import sum_or_zero
from tillvoice.operators.baskets import Baskets, ordered_pairs
from tillvoice.operators.components import connected_components
from tillvoice.operators.cooccurrence import top_cooccurrences, spanning_links
from tillvoice.operators.joins import lookup_join
from tillvoice.operators.metrics import review_totals
from tillvoice.scratch import materialize
from tillvoice.sizing import estimate_num_partitions, ensure_min_parallelism


def buyer_sentiment(purchases: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """Count each product's distinct buyers and reviewers, with their share of positive reviews."""
    buyers = (
        purchases.filter(is_sale())
        .select("stock_code", "customer_id")
        .dropna()
        .distinct()
    )
    # Materialize because the join may scan this DataFrame twice.
    buyers = materialize(buyers, "buyers")
    return (
        lookup_join(buyers, review_totals(scored_reviews), ["customer_id"], "left")
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("num_buyers"),
            F.count("reviews").alias("num_reviewers"),
            sum_or_zero("reviews").alias("num_reviews"),
            sum_or_zero("positives").alias("num_positive_reviews"),
        )
        .withColumn(
            "positive_share", F.try_divide("num_positive_reviews", "num_reviews")
        )
    )


def top_copurchased_products(baskets: Baskets, k: int) -> DataFrame:
    """Return each product's top ``k`` co-purchases by basket count; smaller codes win ties."""
    schema = "stock_code string, partners array<struct<negated: long, code: string>>"
    candidates = baskets.per_cell(lambda cell: top_cooccurrences(cell, k), schema)
    # Each lane contributes at most k candidates per product.
    num_partitions = estimate_num_partitions(
        candidates.sparkSession, baskets.num_products * baskets.lanes * k
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("partners"))), 1, k)
    merged = candidates.repartition(num_partitions, "stock_code").groupBy("stock_code")
    merged = merged.agg(top_k.alias("partners"))
    top_pairs = merged.select(
        "stock_code", F.posexplode("partners").alias("at", "partner")
    ).select(
        "stock_code",
        F.col("partner.code").alias("other_code"),
        (-F.col("partner.negated")).alias("shared"),
        (F.col("at") + 1).alias("pos"),
    )
    return baskets.with_basket_counts(materialize(top_pairs, "companions"))


def bought_together(baskets: Baskets, k: int = 5) -> DataFrame:
    """Return each product's top co-purchases with their lift (observed / expected basket count)."""
    marginal_product = F.col("baskets").cast("double") * F.col("other_baskets")
    lift = F.col("shared").cast("double") * baskets.count / marginal_product
    return top_copurchased_products(baskets, k).select(
        "stock_code",
        "pos",
        "other_code",
        F.col("shared").alias("num_baskets"),
        lift.alias("lift"),
    )


def product_families(
    baskets: Baskets, min_shared: int = 3, min_percent: int = 5
) -> DataFrame:
    """Group products into connected components, each labelled with its smallest stock code.

    Two products have an edge if they share at least ``min_shared`` baskets and ``min_percent`` of
    each product's baskets. Products in fewer than ``min_shared`` baskets cannot have an edge, so
    they are pruned before pairs are counted.
    """
    threshold = F.greatest(
        F.lit(min_shared), F.expr(f"(baskets * {min_percent:d} + 99) div 100")
    )
    product_thresholds = baskets.products.filter(
        F.col("baskets") >= min_shared
    ).withColumn("need", threshold)
    edges = baskets.per_cell(
        spanning_links, "stock_code string, other_code string", product_thresholds
    )

    members = connected_components(edges)
    members = members.withColumnRenamed("node", "stock_code")
    families = members.groupBy("component").agg(
        F.min("stock_code").alias("family_code"), F.count("*").alias("family_size")
    )
    family_assignments = lookup_join(members, families, ["component"])
    return baskets.products.join(family_assignments, "stock_code", "left").select(
        "stock_code",
        F.coalesce("family_code", "stock_code").alias("family_code"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def frequent_sets(
    baskets: Baskets, min_baskets: int = 10, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Mine all frequent itemsets of two or more products with a level-wise Apriori search.

    Each basket is represented as a frequent ``prefix`` and the ``codes`` that extend it to another
    frequent itemset, and only those are combined (Agrawal and Srikant, "Fast Algorithms for Mining
    Association Rules", VLDB 1994). The array length is bounded by the number of frequent products,
    which is at most the mean basket size divided by ``min_support``. Unlike FP-growth, this never
    collects all baskets of a popular product in one task.
    """
    min_count = max(min_baskets, math.ceil(min_support * baskets.count))
    frequent_items = baskets.products.filter(F.col("baskets") >= min_count).select(
        "stock_code"
    )
    items = baskets.tiles.select(
        "invoice_number", F.explode("codes").alias("stock_code")
    )
    basket_itemsets = lookup_join(
        items, frequent_items, ["stock_code"], "left_semi"
    ).select(
        "invoice_number",
        F.array().cast("array<string>").alias("prefix"),
        F.col("stock_code").alias("other_code"),
    )

    itemset_cols = ["prefix", "other_code"]
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = _generate_candidate_itemsets(basket_itemsets)
        counts = candidates.groupBy(itemset_cols).agg(F.count("*").alias("num_baskets"))
        levels.append(
            materialize(
                counts.filter(F.col("num_baskets") >= min_count), "frequent-sets"
            )
        )
        basket_itemsets = lookup_join(
            candidates, levels[-1].select(itemset_cols), itemset_cols, "left_semi"
        )

    codes = F.array_append("prefix", F.col("other_code"))
    return reduce(DataFrame.union, levels).select(
        F.array_join(codes, "|").alias("stock_codes"),
        F.size(codes).alias("set_size"),
        "num_baskets",
        (F.col("num_baskets") / baskets.count).alias("support"),
    )


def _generate_candidate_itemsets(basket_itemsets: DataFrame) -> DataFrame:
    """Generate each basket's candidate (k+1)-itemsets from its frequent k-itemsets."""
    extensions = basket_itemsets.groupBy("invoice_number", "prefix").agg(
        F.sort_array(F.collect_list("other_code")).alias("codes")
    )
    extensions = materialize(extensions.filter(F.size("codes") > 1), "extensions")
    pairs = ordered_pairs(
        ensure_min_parallelism(extensions), "codes", "invoice_number", "prefix"
    )
    extended_prefix = F.array_append("prefix", F.col("stock_code"))
    return pairs.select("invoice_number", extended_prefix.alias("prefix"), "other_code")
