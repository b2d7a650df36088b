"""ML queries. Most have no exact expected output, so tests evaluate them on held-out data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillvoice.models import clustering, evaluation, sentiment
from tillvoice.models.recommendations import recommend
from tillvoice.models.regression import fit_spend_regression
from tillvoice.models.repeat_purchase import repeat_purchase_scores
from tillvoice.models.topics import customer_topics
from tillvoice.operators.metrics import behaviour_metrics, customer_totals
from tillvoice.operators.sentiment import score_by_lexicon, score_by_presence
from tillvoice.operators.tfidf import COMPARED_WIDTHS
from tillvoice.plans import publish
from tillvoice.queries import shared_sql as sql
from tillvoice.queries.inputs import Inputs
from tillvoice.scratch import scratch_folder
from tillvoice.sources.warehouse import create_scratch_namespace

# The predictive models are trained on data before these cutoffs and evaluated on the rest.
REPEAT_PURCHASE_CUTOFF = date(2022, 10, 1)
RECOMMENDATION_CUTOFF = date(2022, 11, 1)

_PREDICTION_TABLE = "scored_review"


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment model on hand-labelled reviews, then score every review."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    model_dir = scratch_folder(spark, "sentiment-model")
    sentiment.train(inputs.texts, inputs.votes).save(spark, model_dir)
    model = sentiment.SentimentModel.load(spark, model_dir)
    predictions = sentiment.with_data_split(model.score(inputs.texts), inputs.votes)
    namespace.overwrite(
        _PREDICTION_TABLE,
        predictions[
            "review_id",
            "cid",
            "hand_label",
            "data_split",
            "probability",
            "positive_review",
        ],
    )
    return namespace.read(_PREDICTION_TABLE)


def sentiment_width_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the sentiment model to check whether 20 hash buckets are enough."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compare_widths(inputs.texts, inputs.votes, COMPARED_WIDTHS)


def sentiment_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the placeholder rule, lexicon and trained model on held-out labelled reviews."""
    inputs = Inputs(spark, data_dir)
    scorers = {
        "placeholder": score_by_presence,
        "lexicon": partial(score_by_lexicon, lexicon=inputs.table("sentiment_term")),
        "model": sentiment.train(inputs.texts, inputs.votes).score,
    }
    return evaluation.compare_scorers(inputs.texts, inputs.votes, scorers)


def learned_behaviour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the reviews with the trained model's predictions and rebuild the metrics."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    model = sentiment.train(inputs.texts, inputs.votes)
    publish.publish_reviews(inputs.texts, namespace, model.score)
    metrics_df = behaviour_metrics(
        inputs.purchases, namespace.read(publish.REVIEW_TABLE)
    )
    namespace.overwrite(publish.METRICS_TABLE, metrics_df)
    return namespace.read(publish.METRICS_TABLE)


def review_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the reviews into eight clusters by their TF-IDF features."""
    return clustering.cluster_reviews(Inputs(spark, data_dir).texts)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a review topic model and return its top terms and each customer's topic distribution."""
    return customer_topics(Inputs(spark, data_dir).texts)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the buyers into five segments by spend, purchase lines and reviews."""
    inputs = Inputs(spark, data_dir)
    return clustering.segment_customers(inputs.purchases, inputs.reviews)


def spend_review_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of true customer spend on total and positive review counts."""
    inputs = Inputs(spark, data_dir)
    return fit_spend_regression(
        customer_totals(inputs.purchases, inputs.lexicon_reviews)
    )


SPEND_REVIEW_REGRESSION_SQL = f"""
WITH {sql.BUYER_TOTALS_CTE}, {sql.LEXICON_SCORED_CTE}, {sql.REVIEWER_TOTALS_CTE},
moments AS (
    SELECT count(*) AS n, avg(reviews) AS r, avg(positives) AS p, avg(spend) AS s,
           var_pop(reviews) AS rr, var_pop(positives) AS pp, var_pop(spend) AS ss,
           covar_pop(reviews, positives) AS rp, covar_pop(reviews, spend) AS rs,
           covar_pop(positives, spend) AS ps
    FROM buyers JOIN authors USING (customer_id) WHERE spend IS NOT NULL),
solved AS (
    SELECT *, CASE WHEN rr * pp - rp * rp > 1e-12 * rr * pp THEN rr * pp - rp * rp END AS det,
           (rs * pp - ps * rp) / det AS per_review, (ps * rr - rs * rp) / det AS per_positive
    FROM moments)
SELECT n AS num_customers, s - per_review * r - per_positive * p AS intercept, per_review,
       per_positive, (per_review * rs + per_positive * ps) / nullif(ss, 0) AS r_squared
FROM solved"""


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers will buy again from their purchase history and review activity."""
    inputs = Inputs(spark, data_dir)
    return repeat_purchase_scores(
        inputs.purchases, inputs.reviews, REPEAT_PURCHASE_CUTOFF
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on purchase history and recommend ten new products to each customer."""
    return recommend(Inputs(spark, data_dir).purchases, RECOMMENDATION_CUTOFF)
