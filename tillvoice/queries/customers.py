"""Customer and revenue queries that count each purchase and review once, without join fan-out."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.operators import customers, revenue
from tillvoice.operators.metrics import customer_totals
from tillvoice.queries import shared_sql as sql
from tillvoice.queries.inputs import RUN_DATE, Inputs

_WITH_LEXICON_TOTALS = (
    f"WITH {sql.BUYER_TOTALS_CTE}, {sql.LEXICON_SCORED_CTE}, {sql.REVIEWER_TOTALS_CTE}"
)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases per customer, including customers with no reviews."""
    return customers.spend_summary(Inputs(spark, data_dir).purchases)


CUSTOMER_SPEND_SQL = f"""
WITH {sql.PURCHASE_LINES_CTE}
SELECT customer_id, sum(amount) AS amount_spent, count(*) AS num_lines,
       count(DISTINCT invoice_number) AS num_invoices,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM lines GROUP BY customer_id"""


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by spend in each country, with their review counts."""
    inputs = Inputs(spark, data_dir)
    return customers.top_by_country(inputs.purchases, inputs.reviews)


TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""
WITH {sql.PURCHASE_LINES_CTE}
SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY sum(amount) DESC NULLS LAST, customer_id)::INT AS pos,
       customer_id, sum(amount) AS amount_spent,
       (SELECT count(*) FROM movie_review WHERE cid = customer_id) AS num_reviews
FROM lines WHERE customer_id IS NOT NULL GROUP BY country, customer_id QUALIFY pos <= 5"""


def metric_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between customer totals.

    The totals are actual spend and the counts of purchase lines, reviews and positive reviews.
    """
    inputs = Inputs(spark, data_dir)
    return customers.correlation_matrix(
        customer_totals(inputs.purchases, inputs.lexicon_reviews)
    )


METRIC_CORRELATION_MATRIX_SQL = f"""{_WITH_LEXICON_TOTALS},
names AS (SELECT unnest(['lines', 'positives', 'reviews', 'spend']) AS measure),
measured AS (
    SELECT customer_id, unnest(['lines', 'positives', 'reviews', 'spend']) AS measure,
           unnest([lines, positives, reviews, spend]) AS x
    FROM buyers JOIN authors USING (customer_id) WHERE spend IS NOT NULL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY x)
              + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS r
    FROM measured)
SELECT m.measure AS measure_a, n.measure AS measure_b, count(a.x) AS num_customers,
       {sql.correlation("a.x", "b.x")} AS pearson, {sql.correlation("a.r", "b.r")} AS spearman
FROM names m JOIN names n ON m.measure < n.measure
LEFT JOIN ranked a ON a.measure = m.measure
LEFT JOIN ranked b ON b.measure = n.measure AND b.customer_id = a.customer_id
GROUP BY 1, 2"""


def spend_decile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review volume and sentiment across customer spend deciles."""
    inputs = Inputs(spark, data_dir)
    return customers.spend_deciles(inputs.purchases, inputs.lexicon_reviews)


SPEND_DECILE_REVIEWS_SQL = f"""{_WITH_LEXICON_TOTALS},
banded AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY spend DESC, customer_id) - 1)
              // count(*) OVER () + 1 AS decile
    FROM buyers WHERE customer_id IS NOT NULL AND spend IS NOT NULL)
SELECT decile::INT AS decile, count(*) AS num_customers, sum(spend) AS total_spend,
       count(reviews) AS num_reviewers, coalesce(sum(reviews), 0)::BIGINT AS num_reviews,
       coalesce(sum(positives), 0)::BIGINT AS num_positive_reviews
FROM banded LEFT JOIN authors USING (customer_id) GROUP BY 1"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Inputs(spark, data_dir).purchases, RUN_DATE)


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {sql.PURCHASE_LINES_CTE},
rfm AS (
    SELECT customer_id, (DATE '{RUN_DATE}' - max(invoice_date)::DATE)::INT AS recency_days,
           count(DISTINCT invoice_number) AS frequency, coalesce(sum(amount), 0) AS monetary
    FROM lines WHERE customer_id IS NOT NULL AND invoice_date < '{RUN_DATE}' GROUP BY customer_id)
SELECT *,
       (5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () + 1)::INT AS r_score,
       (5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () + 1)::INT AS f_score,
       (5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () + 1)::INT AS m_score
FROM rfm"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention for reviewers and non-reviewers."""
    inputs = Inputs(spark, data_dir)
    return customers.cohort_retention(inputs.purchases, inputs.reviews)


COHORT_RETENTION_SQL = """
WITH activity AS (
    SELECT customer_id, invoice_date,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month,
           EXISTS (FROM movie_review WHERE cid = customer_id) AS is_reviewer
    FROM user_purchase WHERE quantity > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL),
counted AS (
    SELECT cohort_month, is_reviewer,
           date_diff('month', cohort_month, invoice_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM activity GROUP BY ALL)
SELECT later.*, opening.active_customers AS cohort_size,
       later.active_customers / opening.active_customers AS retention
FROM counted later JOIN counted opening USING (cohort_month, is_reviewer)
WHERE opening.months_since = 0"""


def daily_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, returns, buyer counts and rolling seven-day revenue per country."""
    return revenue.daily_revenue(Inputs(spark, data_dir).purchases)


DAILY_COUNTRY_REVENUE_SQL = f"""
WITH {sql.PURCHASE_LINES_CTE},
days AS (
    SELECT country, invoice_date::DATE AS sale_day, coalesce(sum(amount), 0) AS net_amount,
           coalesce(sum(amount) FILTER (quantity < 0), 0) AS returned_amount,
           count(DISTINCT customer_id) AS num_customers
    FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL)
SELECT *, sum(net_amount) OVER last_week AS net_amount_7d FROM days
WINDOW last_week AS (PARTITION BY country ORDER BY sale_day RANGE INTERVAL 6 DAYS PRECEDING)"""


def returns_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return."""
    return revenue.match_returns(Inputs(spark, data_dir).purchases)


RETURNS_MATCHED_SQL = """
SELECT r.invoice_number, r.customer_id, r.stock_code, r.quantity, r.invoice_date,
       s.invoice_number AS bought_invoice, s.invoice_date AS bought_at
FROM (SELECT *, row_number() OVER () AS id FROM user_purchase WHERE quantity < 0) r
LEFT JOIN (FROM user_purchase WHERE quantity > 0) s
    ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
   AND s.invoice_date <= r.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY r.id ORDER BY s.invoice_date DESC, s.invoice_number DESC NULLS LAST) = 1"""
