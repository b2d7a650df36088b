"""Per-customer behaviour metrics from purchases and scored reviews.

The published metrics are totals over every pair of a purchase line and a review by the same
customer. To avoid that join fan-out, each side is pre-aggregated to one row per customer and the
aggregates are multiplied (Yan and Larson, "Eager Aggregation and Lazy Aggregation", VLDB 1995).
The cost is linear in the input size, and even the most active customer shuffles one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.money import line_amount, money_sum
from tillvoice.operators.joins import lookup_join
from tillvoice.schemas import MONEY_TYPE

METRICS = ("amount_spent", "num_positive_reviews", "num_reviews")


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``customer_id``, which excludes guest purchases."""
    return df.filter(F.col("customer_id").isNotNull())


def purchase_totals(purchases: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``lines`` and ``spend`` per customer; spend is null if no line has an amount."""
    return purchases.groupBy("customer_id", *extra_keys).agg(
        F.count("*").alias("lines"), money_sum(line_amount()).alias("spend")
    )


def merge_purchase_totals(subtotals: DataFrame, *extra_keys: str) -> DataFrame:
    """Roll up finer-grained :func:`purchase_totals` rows per ``customer_id``."""
    return subtotals.groupBy("customer_id", *extra_keys).agg(
        F.sum("lines").alias("lines"), money_sum("spend").alias("spend")
    )


def review_totals(scored_reviews: DataFrame) -> DataFrame:
    """Count ``reviews`` and ``positives`` per ``customer_id``."""
    return scored_reviews.groupBy(F.col("cid").alias("customer_id")).agg(
        F.count("*").alias("reviews"), F.count_if("positive_review").alias("positives")
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """Count ``reviews`` per ``customer_id`` without reading the review text."""
    return reviews.groupBy(F.col("cid").alias("customer_id")).agg(
        F.count("*").alias("reviews")
    )


def customer_totals(purchases: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """Return ``lines``, ``spend``, ``reviews`` and ``positives`` for buyers who also review."""
    return purchase_totals(purchases).join(review_totals(scored_reviews), "customer_id")


def pair_metrics(totals: DataFrame, *leading_cols: str) -> DataFrame:
    """Compute metrics over all purchase-review pairs from the :func:`customer_totals` columns."""
    return totals.select(
        *leading_cols,
        "customer_id",
        (F.col("spend") * F.col("reviews")).cast(MONEY_TYPE).alias("amount_spent"),
        (F.col("lines") * F.col("positives")).alias("num_positive_reviews"),
        (F.col("lines") * F.col("reviews")).alias("num_reviews"),
    )


def behaviour_metrics(purchases: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """Compute the published metrics, counting spend once per review and reviews once per line."""
    return pair_metrics(customer_totals(purchases, scored_reviews))


def uninflated_metrics(purchases: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """Compute the metric columns without fan-out, counting each purchase line and review once."""
    totals = customer_totals(purchases, scored_reviews)
    return totals.select("customer_id", "spend", "positives", "reviews").toDF(
        "customer_id", *METRICS
    )


def reviewed_lines(purchases: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """Return the purchase lines included in the metrics, with their customer's review counts."""
    lines = filter_known_customers(purchases).select(
        "invoice_number",
        "stock_code",
        "customer_id",
        line_amount().alias("line_amount"),
    )
    return with_review_counts(lines, scored_reviews, how="inner")


def with_review_counts(
    lines: DataFrame, scored_reviews: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``num_reviews`` and ``num_positive_reviews`` of each line's customer; 0 if none."""
    return lookup_join(
        lines, review_totals(scored_reviews), ["customer_id"], how
    ).select(
        *lines.columns,
        F.zeroifnull("reviews").alias("num_reviews"),
        F.zeroifnull("positives").alias("num_positive_reviews"),
    )


def diff_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserted, updated and deleted customers, with their old and new metrics."""
    before = old.select("customer_id", F.struct(*METRICS).alias("old"))
    after = new.select("customer_id", F.struct(*METRICS).alias("new"))
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    metric_cols = [
        F.col(side)[metric].alias(f"{side}_{metric}")
        for metric in METRICS
        for side in ("old", "new")
    ]
    return (
        before.join(after, "customer_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select("customer_id", change_type.alias("change_type"), *metric_cols)
    )
