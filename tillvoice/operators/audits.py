"""Audits of the purchase-review join: unmatched records and rank inflation from fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.columns import with_empty_groups
from tillvoice.functions.money import money_sum_or_zero
from tillvoice.functions.statistics import sum_or_zero
from tillvoice.operators.metrics import purchase_totals, review_counts
from tillvoice.operators.ranking import with_rank_counts
from tillvoice.schemas import MONEY_TYPE

COVERAGE_CLASSES = ("both", "purchases_only", "reviews_only", "no_id")


def join_coverage(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Total customers, rows and spend by which tables contain the ID, including empty classes."""
    customers = purchase_totals(purchases).join(
        review_counts(reviews), "customer_id", "full"
    )
    coverage = (
        F.when(F.col("customer_id").isNull(), "no_id")
        .when(F.col("reviews").isNull(), "purchases_only")
        .when(F.col("lines").isNull(), "reviews_only")
        .otherwise("both")
    )
    return (
        with_empty_groups(
            customers.withColumn("coverage", coverage), "coverage", COVERAGE_CLASSES
        )
        .groupBy("coverage")
        .agg(
            F.count("customer_id").alias("num_customers"),
            sum_or_zero("lines").alias("purchase_rows"),
            sum_or_zero("reviews").alias("review_rows"),
            money_sum_or_zero("spend").alias("amount"),
            sum_or_zero(F.col("lines") * F.col("reviews")).alias("joined_rows"),
        )
    )


def rank_inflation(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank customers by true spend and by the join-inflated reported spend. Ties share a rank."""
    customers = purchase_totals(purchases).join(review_counts(reviews), "customer_id")
    customer_spend = customers.filter(F.col("spend").isNotNull()).select(
        "customer_id",
        F.col("spend").alias("true_spend"),
        (F.col("spend") * F.col("reviews")).cast(MONEY_TYPE).alias("reported_spend"),
    )
    true_rank = F.col("true_spend_above") + 1
    reported_rank = F.col("reported_spend_above") + 1
    return with_rank_counts(
        customer_spend, ["true_spend", "reported_spend"]
    ).rows.select(
        *customer_spend.columns,
        true_rank.alias("true_rank"),
        reported_rank.alias("reported_rank"),
        (true_rank - reported_rank).alias("places_gained"),
    )
