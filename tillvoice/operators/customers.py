"""Customer analyses that count each purchase and each review once."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.clock import month_start
from tillvoice.functions.money import is_sale, line_amount, money_sum, money_sum_or_zero
from tillvoice.functions.statistics import pearson, sum_or_zero
from tillvoice.operators.metrics import (
    filter_known_customers,
    purchase_totals,
    review_counts,
    review_totals,
)
from tillvoice.operators.ranking import top_per_group, with_offset, with_rank_counts

MEASURES = ("lines", "positives", "reviews", "spend")


def spend_summary(purchases: DataFrame) -> DataFrame:
    """Aggregate spend, lines, invoices and purchase date range by customer; guests form one row."""
    return purchases.groupBy("customer_id").agg(
        money_sum(line_amount()).alias("amount_spent"),
        F.count("*").alias("num_lines"),
        F.count_distinct("invoice_number").alias("num_invoices"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def top_by_country(purchases: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by spend in each country, with their review counts."""
    customer_spend = purchase_totals(filter_known_customers(purchases), "country")
    top_customers = top_per_group(
        customer_spend, ["country"], [F.desc_nulls_last("spend"), "customer_id"], k
    )
    return top_customers.join(review_counts(reviews), "customer_id", "left").select(
        "country",
        "pos",
        "customer_id",
        F.col("spend").alias("amount_spent"),
        F.coalesce("reviews", F.lit(0)).alias("num_reviews"),
    )


def spend_deciles(purchases: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """Aggregate spend and review counts by customer spend decile; decile 1 spends the most."""
    customer_spend = (
        purchase_totals(filter_known_customers(purchases))
        .select("customer_id", "spend")
        .dropna()
    )
    ranked, num_customers = with_offset(
        customer_spend, [F.desc("spend"), "customer_id"]
    )
    return (
        ranked.join(review_totals(scored_reviews), "customer_id", "left")
        .groupBy(_quantile_bucket("offset", num_customers, 10).alias("decile"))
        .agg(
            F.count("*").alias("num_customers"),
            money_sum("spend").alias("total_spend"),
            F.count("reviews").alias("num_reviewers"),
            sum_or_zero("reviews").alias("num_reviews"),
            sum_or_zero("positives").alias("num_positive_reviews"),
        )
    )


def rfm_scores(purchases: DataFrame, run_date: date) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 using purchases before ``run_date``.

    Scores are quintiles based on how many customers rank strictly worse, so ties get equal scores.
    """
    prior_purchases = filter_known_customers(purchases).filter(
        F.col("invoice_date") < F.lit(run_date)
    )
    rfm_values = prior_purchases.groupBy("customer_id").agg(
        F.datediff(F.lit(run_date), F.to_date(F.max("invoice_date"))).alias(
            "recency_days"
        ),
        F.count_distinct("invoice_number").alias("frequency"),
        money_sum_or_zero(line_amount()).alias("monetary"),
    )
    ranked, num_customers = with_rank_counts(
        rfm_values, ["recency_days", "frequency", "monetary"]
    )
    return ranked.select(
        *rfm_values.columns,
        _quantile_bucket("recency_days_above", num_customers, 5).alias("r_score"),
        _quantile_bucket("frequency_below", num_customers, 5).alias("f_score"),
        _quantile_bucket("monetary_below", num_customers, 5).alias("m_score"),
    )


def cohort_retention(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute purchase retention per monthly cohort, separately for reviewers and non-reviewers."""
    sales = filter_known_customers(purchases).filter(
        is_sale() & F.col("invoice_date").isNotNull()
    )
    # The collected set is bounded by the number of calendar months, regardless of the line count.
    active_months = sales.groupBy("customer_id").agg(
        F.collect_set(month_start("invoice_date")).alias("months")
    )
    activity = active_months.join(review_counts(reviews), "customer_id", "left").select(
        F.array_min("months").alias("cohort_month"),
        F.col("reviews").isNotNull().alias("is_reviewer"),
        F.explode("months").alias("month"),
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month", "is_reviewer").orderBy(
        "months_since"
    )
    return (
        activity.groupBy("cohort_month", "is_reviewer", months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def correlation_matrix(totals: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per measure pair, skipping null-spend customers."""
    ranked = with_rank_counts(totals.filter(F.col("spend").isNotNull()), MEASURES).rows
    # Rows below minus rows above is the average rank up to scale and shift, which cancel out.
    ranked = ranked.withColumns(
        {
            f"{name}_rank": F.col(f"{name}_below") - F.col(f"{name}_above")
            for name in MEASURES
        }
    )
    correlations = [
        F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.count("*").alias("num_customers"),
            pearson(a, b).alias("pearson"),
            pearson(f"{a}_rank", f"{b}_rank").alias("spearman"),
        )
        for a, b in combinations(MEASURES, 2)
    ]
    return ranked.agg(F.array(correlations).alias("pairs")).select(F.inline("pairs"))


def _quantile_bucket(rank_col: str, num_rows: int, num_buckets: int) -> Column:
    """Map a 0-based rank to a 1-based quantile bucket, using exact integer arithmetic."""
    return F.expr(f"{num_buckets} * {rank_col} div {max(num_rows, 1)} + 1").cast("int")
