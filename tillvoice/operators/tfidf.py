"""Hashed TF-IDF features of review text.

Terms are hashed by Spark ML's ``HashingTF``. SQL's ``hash`` function is not equivalent: it handles
the trailing bytes of a string differently and so assigns different buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions.text import has_text, terms
from tillvoice.functions.vectors import sparse_indices

# Number of hash buckets: narrow for the daily job, wide for work sensitive to hash collisions.
NARROW_WIDTH = 20
WIDE_WIDTH = 1 << 18
COMPARED_WIDTHS = (NARROW_WIDTH, 1024, WIDE_WIDTH)

# Sentinel bucket added to every document, so one aggregation also yields the document count.
DOC_COUNT_BUCKET = -1


def hash_items(
    df: DataFrame, items: Column, width: int, output_col: str, binary: bool = False
) -> DataFrame:
    """Hash a string array into a sparse count vector of ``width`` buckets; empty for null."""
    hashing_tf = HashingTF(
        inputCol="_items", outputCol=output_col, numFeatures=width, binary=binary
    )
    items_df = df.withColumn(
        "_items", F.coalesce(items, F.array().cast("array<string>"))
    )
    return hashing_tf.transform(items_df).drop("_items")


def scale_vector(
    df: DataFrame, vector_col: str, factors: np.ndarray, output_col: str
) -> DataFrame:
    """Add the element-wise product of a sparse vector column and ``factors``."""
    scaler = ElementwiseProduct(inputCol=vector_col, outputCol=output_col)
    return scaler.setScalingVec(Vectors.dense(factors)).transform(df)


def with_term_counts(reviews: DataFrame, width: int = NARROW_WIDTH) -> DataFrame:
    """Add ``term_counts``, the hashed term frequencies of each review."""
    return hash_items(reviews, terms(), width, "term_counts")


def explode_vector(
    df: DataFrame, keep_cols: list[str], vector_col: str, value_col: str
) -> DataFrame:
    """Explode a sparse vector into one row of ``bucket`` and ``value_col`` per active entry."""
    unwrapped_df = df.select(*keep_cols, F.unwrap_udt(vector_col).alias("_parts"))
    entries = F.arrays_zip(F.col("_parts.indices"), F.col("_parts.values"))
    return unwrapped_df.select(*keep_cols, F.inline(entries).alias("bucket", value_col))


def inverse_document_frequency(doc_freq: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency, which is never negative."""
    return np.log((num_docs + 1) / (doc_freq + 1))


@dataclass(frozen=True, eq=False)
class TfIdfModel:
    """Document frequency per bucket over ``num_docs`` documents. Size depends only on the width."""

    doc_freq: np.ndarray
    num_docs: int

    @classmethod
    def fit(cls, reviews: DataFrame, width: int = NARROW_WIDTH) -> TfIdfModel:
        """Fit in one pass over the reviews with text. An empty corpus gives zero weights."""
        tf_df = with_term_counts(reviews.filter(has_text()), width)
        buckets = F.explode(
            F.array_append(sparse_indices("term_counts"), DOC_COUNT_BUCKET)
        )
        counts_table = (
            tf_df.select(buckets.alias("bucket")).groupBy("bucket").count().toArrow()
        )
        counts = np.zeros(width + 1, dtype=np.int64)
        counts[counts_table["bucket"].to_numpy()] = counts_table["count"].to_numpy()
        return cls(counts[:width], int(counts[DOC_COUNT_BUCKET]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TfIdfModel:
        weights_table = spark.read.parquet(path).toArrow().sort_by("bucket")
        return cls(
            weights_table["doc_freq"].to_numpy(), weights_table["num_docs"][0].as_py()
        )

    @property
    def width(self) -> int:
        return len(self.doc_freq)

    @property
    def idf(self) -> np.ndarray:
        return inverse_document_frequency(self.doc_freq, self.num_docs)

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per bucket."""
        columns = {
            "bucket": np.arange(self.width, dtype=np.int32),
            "doc_freq": self.doc_freq,
            "num_docs": np.full(self.width, self.num_docs, dtype=np.int64),
            "idf": self.idf,
        }
        return spark.createDataFrame(pa.table(columns))

    def save(self, spark: SparkSession, path: str) -> None:
        self.weights(spark).write.mode("overwrite").parquet(path)

    def transform(self, reviews: DataFrame) -> DataFrame:
        """Add the TF-IDF vector ``features``; null for reviews without text. Needs no shuffle."""
        tf_df = with_term_counts(reviews, self.width)
        tfidf_df = scale_vector(tf_df, "term_counts", self.idf, "features").drop(
            "term_counts"
        )
        return tfidf_df.withColumn("features", F.when(has_text(), F.col("features")))


def author_profiles(reviews: DataFrame, model: TfIdfModel) -> DataFrame:
    """Compute ``num_texts`` and the mean TF-IDF array ``profile`` per author. For narrow models."""
    documents = reviews.filter(has_text() & F.col("cid").isNotNull())
    tf_df = with_term_counts(documents, model.width)
    dense_df = tf_df.select("cid", vector_to_array("term_counts").alias("counts"))
    # Integer counts sum exactly in any order, so apply the IDF weights after aggregating.
    means = [
        F.avg(F.col("counts")[bucket]) * idf
        for bucket, idf in enumerate(model.idf.tolist())
    ]
    return dense_df.groupBy("cid").agg(
        F.count("*").alias("num_texts"), F.array(means).alias("profile")
    )
