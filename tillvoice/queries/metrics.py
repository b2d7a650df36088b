"""Behaviour metric reports, metric variants and audits of the purchase-review join."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.operators import audits, metrics, reports
from tillvoice.queries import shared_sql as sql
from tillvoice.queries.inputs import Inputs

_WITH_METRICS = f"WITH {sql.PLACEHOLDER_SCORED_CTE}, {sql.behaviour_metrics_cte()}"
_WITH_TOTALS = f"WITH {sql.BUYER_TOTALS_CTE}, {sql.PLACEHOLDER_SCORED_CTE}, {sql.REVIEWER_TOTALS_CTE}"


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by amount spent in the behaviour metrics."""
    return reports.top_customers(
        _build_behaviour_metrics(spark, data_dir), "amount_spent"
    )


TOP_CUSTOMERS_BY_SPEND_SQL = f"""{_WITH_METRICS}
SELECT customer_id, amount_spent FROM metrics ORDER BY 2 DESC NULLS LAST, 1 LIMIT 5"""


def top_customers_by_positive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by positive review count in the behaviour metrics."""
    return reports.top_customers(
        _build_behaviour_metrics(spark, data_dir), "num_positive_reviews"
    )


TOP_CUSTOMERS_BY_POSITIVE_REVIEWS_SQL = f"""{_WITH_METRICS}
SELECT customer_id, num_positive_reviews FROM metrics ORDER BY 2 DESC, 1 LIMIT 5"""


def spend_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between amount spent and review count in the behaviour metrics."""
    return reports.correlation(_build_behaviour_metrics(spark, data_dir))


SPEND_REVIEW_CORRELATION_SQL = f"""{_WITH_METRICS}
SELECT {sql.correlation("amount_spent", "num_reviews")} AS correlation
FROM metrics WHERE amount_spent IS NOT NULL"""


def reviewed_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase lines used in the metrics, with amounts and customer review counts."""
    inputs = Inputs(spark, data_dir)
    return metrics.reviewed_lines(inputs.purchases, inputs.flagged_reviews)


REVIEWED_PURCHASE_LINES_SQL = f"""{_WITH_TOTALS}
SELECT invoice_number, stock_code, customer_id, amount::DECIMAL(19, 3) AS line_amount,
       reviews AS num_reviews, positives AS num_positive_reviews
FROM lines JOIN authors USING (customer_id)"""


def behaviour_metrics_uninflated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics without join fan-out, counting each purchase and review once."""
    inputs = Inputs(spark, data_dir)
    return metrics.uninflated_metrics(inputs.purchases, inputs.flagged_reviews)


BEHAVIOUR_METRICS_UNINFLATED_SQL = f"""{_WITH_TOTALS}
SELECT customer_id, spend AS amount_spent, positives AS num_positive_reviews, reviews AS num_reviews
FROM buyers JOIN authors USING (customer_id)"""


def lexicon_behaviour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics from lexicon sentiment and rank the top five by positive review count."""
    inputs = Inputs(spark, data_dir)
    metrics_df = metrics.behaviour_metrics(inputs.purchases, inputs.lexicon_reviews)
    return reports.with_top_position(metrics_df, "num_positive_reviews")


LEXICON_BEHAVIOUR_METRICS_SQL = f"""
WITH {sql.LEXICON_SCORED_CTE}, {sql.behaviour_metrics_cte()}
SELECT *, CASE WHEN row_number() OVER best <= 5 THEN row_number() OVER best END::INT AS top_pos
FROM metrics WINDOW best AS (ORDER BY num_positive_reviews DESC, customer_id)"""


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the matched and unmatched customers, rows and spend in the metrics join."""
    inputs = Inputs(spark, data_dir)
    return audits.join_coverage(inputs.purchases, inputs.reviews)


JOIN_COVERAGE_AUDIT_SQL = f"""{_WITH_TOTALS},
classified AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'no_id' WHEN reviews IS NULL THEN 'purchases_only'
                   WHEN lines IS NULL THEN 'reviews_only' ELSE 'both' END AS coverage
    FROM buyers FULL JOIN authors USING (customer_id))
SELECT coverage, count(customer_id) AS num_customers,
       coalesce(sum(lines), 0)::BIGINT AS purchase_rows,
       coalesce(sum(reviews), 0)::BIGINT AS review_rows, coalesce(sum(spend), 0) AS amount,
       coalesce(sum(lines * reviews), 0)::BIGINT AS joined_rows
FROM unnest(['both', 'purchases_only', 'reviews_only', 'no_id']) AS classes(coverage)
LEFT JOIN classified USING (coverage) GROUP BY coverage"""


def spend_rank_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by reported and true spend to show the effect of many-to-many join fan-out."""
    inputs = Inputs(spark, data_dir)
    return audits.rank_inflation(inputs.purchases, inputs.reviews)


SPEND_RANK_INFLATION_SQL = f"""{_WITH_TOTALS}
SELECT customer_id, spend AS true_spend, spend * reviews AS reported_spend,
       rank() OVER (ORDER BY spend DESC) AS true_rank,
       rank() OVER (ORDER BY spend * reviews DESC) AS reported_rank,
       true_rank - reported_rank AS places_gained
FROM buyers JOIN authors USING (customer_id) WHERE spend IS NOT NULL"""


def _build_behaviour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.behaviour_metrics(inputs.purchases, inputs.flagged_reviews)
