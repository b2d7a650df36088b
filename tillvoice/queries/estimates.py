"""Approximate queries with stated error bounds. The tests compare them with exact results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.operators import estimates
from tillvoice.operators.neighbours import nearest_by_cosine
from tillvoice.operators.tfidf import TfIdfModel, author_profiles
from tillvoice.plans.buyer_sketches import BuyerSketchStore
from tillvoice.queries.inputs import Inputs
from tillvoice.scratch import scratch_folder


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one small sketch per day and estimate distinct buyers by day, month and overall."""
    sketch_store = BuyerSketchStore(spark, scratch_folder(spark, "buyer-sketches"))
    sketch_store.update(Inputs(spark, data_dir).purchases)
    return sketch_store.active_customers()


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer spend quantiles for each country."""
    return estimates.spend_quantiles(Inputs(spark, data_dir).purchases)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent review terms, which dominate the hash buckets."""
    return estimates.frequent_words(Inputs(spark, data_dir).texts)


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap and join cardinality of purchases and reviews."""
    inputs = Inputs(spark, data_dir)
    return estimates.join_size(inputs.purchases, inputs.reviews)


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each reviewer's five approximate nearest neighbours by TF-IDF cosine similarity."""
    texts = Inputs(spark, data_dir).texts
    profiles = author_profiles(texts, TfIdfModel.fit(texts))
    vectors = profiles.select(
        F.col("cid").alias("id"), F.col("profile").alias("vector")
    )
    return nearest_by_cosine(vectors, k=5).toDF("cid", "pos", "other_cid", "similarity")
