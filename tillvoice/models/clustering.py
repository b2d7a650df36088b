"""K-means clustering of reviews and customers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.text import has_text
from tillvoice.functions.vectors import array_sum, l2_normalize
from tillvoice.operators.metrics import (
    filter_known_customers,
    purchase_totals,
    review_counts,
)
from tillvoice.operators.tfidf import TfIdfModel
from tillvoice.schemas import MONEY_TYPE
from tillvoice.scratch import materialize

_MAX_ITERATIONS = 50
_SEED = 7


def k_means(points: DataFrame, k: int, tolerance: float = 0.01) -> DataFrame:
    """Add a zero-based ``cluster`` for each row's ``point`` array; equal points share a cluster.

    Fitting ends when no centroid moves more than ``tolerance``. ``points`` is read several times.
    """
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(0))
    vectors = points.withColumn("features", array_to_vector("point"))
    # Spark's block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=k, maxIter=_MAX_ITERATIONS, tol=tolerance, seed=_SEED, solver="row"
    )
    model = estimator.fit(vectors.select("features")).setPredictionCol("cluster")
    return model.transform(vectors).drop("features")


def cluster_reviews(reviews: DataFrame, k: int = 8) -> DataFrame:
    """Cluster reviews by L2-normalized TF-IDF features, skipping empty texts and zero vectors."""
    features = TfIdfModel.fit(reviews).transform(reviews.filter(has_text()))
    points = features.select(
        "review_id", "cid", vector_to_array("features").alias("point")
    )
    points = materialize(l2_normalize(points, "point"), "points")
    clustered = k_means(points, k)

    # The fitted centroids lag one iteration behind the final assignment, so recompute them.
    mean = vector_to_array(Summarizer.mean(array_to_vector("point")))
    centroids = clustered.groupBy("cluster").agg(mean.alias("mean"))
    sq_distance = array_sum(
        F.zip_with("point", "mean", lambda x, centre: (x - centre) * (x - centre))
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "review_id",
        "cid",
        F.col("cluster").alias("cluster_id"),
        sq_distance.alias("sq_distance"),
    )


def segment_customers(
    purchases: DataFrame, reviews: DataFrame, k: int = 5
) -> DataFrame:
    """Segment buyers by spend, line count and review count, each log-scaled and standardised."""
    totals = purchase_totals(filter_known_customers(purchases))
    customers = totals.join(review_counts(reviews), "customer_id", "left").select(
        "customer_id",
        F.coalesce("spend", F.lit(0).cast(MONEY_TYPE)).alias("amount_spent"),
        F.col("lines").alias("num_lines"),
        F.coalesce("reviews", F.lit(0)).alias("num_reviews"),
    )
    customers = materialize(customers, "customers")

    log_features = [
        F.log1p(F.greatest(name, F.lit(0))) for name in customers.columns[1:]
    ]
    stats = [
        F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in log_features
    ]
    scaled_features = [
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(
            log_features, customers.agg(*stats).first()
        )
    ]
    clustered = k_means(customers.withColumn("point", F.array(scaled_features)), k)
    return clustered.select(*customers.columns, F.col("cluster").alias("segment"))
