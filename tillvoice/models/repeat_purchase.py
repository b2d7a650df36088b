"""Repeat-purchase propensity model."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.money import is_return, is_sale, line_amount
from tillvoice.models.holdout import assign_split
from tillvoice.operators.metrics import review_counts
from tillvoice.scratch import materialize

_RECENT_DAYS = 90


def repeat_purchase_scores(
    purchases: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Return the repeat-purchase probability and actual outcome for each buyer before ``cutoff``.

    A logistic regression is fitted on the training split. Purchase features use only rows before
    the cutoff; rows on or after it only determine the label.
    """
    customers = materialize(_customer_features(purchases, reviews, cutoff), "customers")
    probability = _fit_logistic_regression(
        customers.filter(F.col("data_split") == "train")
    ).alias("probability")
    return customers.select("customer_id", "bought_again", "data_split", probability)


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``features``.

    Falls back to the smoothed base rate if either class is missing.
    """
    num_examples, num_positive = training.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if not 0 < num_positive < num_examples:
        return F.lit((num_positive + 1) / (num_examples + 2))
    examples = training.select(
        array_to_vector("features").alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4, maxIter=50).fit(examples)
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(
        F.col("features")[index] * weight for index, weight in weights
    )
    return 1 / (1 + F.exp(-log_odds))


def _customer_features(
    purchases: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    age_days = F.col("age")
    daily_totals = (
        purchases.dropna(subset=["customer_id", "invoice_date"])
        .groupBy(
            "customer_id",
            F.datediff(F.lit(cutoff), F.to_date("invoice_date")).alias("age"),
        )
        .agg(
            F.count_if(is_sale()).alias("sales"),
            F.count_if(is_return()).alias("returns"),
            F.sum(line_amount()).alias("spend"),
        )
    )
    before_cutoff = age_days > 0
    has_sales = F.col("sales") > 0
    feature_aggs = {
        "days_since_last": F.min(F.when(before_cutoff & has_sales, age_days)),
        "days_since_first": F.max(F.when(before_cutoff & has_sales, age_days)),
        "buying_days": F.count_if(before_cutoff & has_sales),
        "recent_buying_days": F.count_if(
            before_cutoff & has_sales & (age_days <= _RECENT_DAYS)
        ),
        **{
            name: F.sum(F.when(before_cutoff, F.col(name)))
            for name in ("sales", "returns", "spend")
        },
    }
    customers = daily_totals.groupBy("customer_id").agg(
        F.bool_or(~before_cutoff & has_sales).alias("bought_again"),
        *[expr.alias(name) for name, expr in feature_aggs.items()],
    )
    features = [
        F.log1p(F.greatest(name, F.lit(0))) for name in [*feature_aggs, "reviews"]
    ]
    return (
        customers.filter(F.col("buying_days") > 0)
        .join(review_counts(reviews), "customer_id", "left")
        .select(
            "customer_id",
            "bought_again",
            assign_split("customer_id").alias("data_split"),
            F.array(features).alias("features"),
        )
    )
