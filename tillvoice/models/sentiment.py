"""Sentiment classifier trained on hand labels: multinomial naive Bayes on hashed TF-IDF features.

Term frequencies are binary, so the IDF and the class weights both derive from one table: the
positive and negative document counts per hash bucket. These integer counts come from a single
aggregation. Training therefore takes one pass and is deterministic across clusters, and
cross-validation builds all its models from that pass by excluding each fold's counts in turn.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions.text import has_text, tokenize_with_negation
from tillvoice.functions.vectors import array_sum, sparse_indices, sparse_values
from tillvoice.models.holdout import assign_split
from tillvoice.operators.sentiment import with_hand_labels
from tillvoice.operators.tfidf import (
    DOC_COUNT_BUCKET,
    WIDE_WIDTH,
    hash_items,
    inverse_document_frequency,
    scale_vector,
)

# Additive smoothing per bucket, split between the classes in proportion to their total term weight.
# This keeps rare buckets close to neutral, so none need to be filtered out.
SMOOTHING = 20.0


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """Document counts per hash bucket and class. Each array's last entry is the class total."""

    positive: np.ndarray
    negative: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, width: int = WIDE_WIDTH) -> SentimentModel:
        """Fit on reviews that have a ``hand_label``. If there are none, every text scores 0.5."""
        hashed = _with_word_buckets(
            labelled.dropna(subset="hand_label"), width, "buckets"
        )
        return cls.from_counts(class_counts(hashed).toArrow(), width)

    @classmethod
    def from_counts(cls, counts: pa.Table, width: int) -> SentimentModel:
        """Build a model from :func:`class_counts` output, summing rows with the same bucket."""
        totals = np.zeros((2, width + 1), dtype=np.int64)
        for class_totals, class_name in zip(totals, ("positive", "negative")):
            np.add.at(
                class_totals, counts["bucket"].to_numpy(), counts[class_name].to_numpy()
            )
        return cls(*totals)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        counts = spark.read.parquet(path).toArrow()
        return cls.from_counts(counts, counts["width"][0].as_py())

    def save(self, spark: SparkSession, path: str) -> None:
        active_buckets = np.append(
            np.flatnonzero((self.positive + self.negative)[:-1]), DOC_COUNT_BUCKET
        )
        columns = {
            "width": np.full(len(active_buckets), self.width),
            "bucket": active_buckets,
            "positive": self.positive[active_buckets],
            "negative": self.negative[active_buckets],
        }
        spark.createDataFrame(pa.table(columns)).write.mode("overwrite").parquet(path)

    @property
    def width(self) -> int:
        return len(self.positive) - 1

    @property
    def class_sizes(self) -> tuple[int, int]:
        """The positive and negative training document counts."""
        return int(self.positive[DOC_COUNT_BUCKET]), int(
            self.negative[DOC_COUNT_BUCKET]
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``probability`` (null without text) and ``positive_review``. Supports streaming."""
        hashed = _with_word_buckets(reviews, self.width, "_buckets")
        raw_scores = self.with_log_odds(hashed, "_buckets", "_log_odds")
        probability = F.when(has_text(), 1 / (1 + F.exp(-F.col("_log_odds"))))
        is_positive = F.coalesce(F.col("probability") > 0.5, F.lit(False))
        scored = raw_scores.select(*reviews.columns, probability.alias("probability"))
        return scored.withColumn("positive_review", is_positive)

    def with_log_odds(
        self, df: DataFrame, buckets_col: str, output_col: str
    ) -> DataFrame:
        """Add the positive-class log-odds, computed from the sparse vectors in ``buckets_col``."""
        num_positive, num_negative = self.class_sizes
        prior = float(np.log((num_positive + 1) / (num_negative + 1)))
        weighted = scale_vector(df, buckets_col, self._bucket_weights(), "_weighed")
        log_odds = array_sum(sparse_values("_weighed")) + prior
        return weighted.select(*df.columns, log_odds.alias(output_col))

    def _bucket_weights(self) -> np.ndarray:
        """Return each bucket's contribution to the log-odds of a document that contains it."""
        weights = np.zeros(self.width)
        doc_freq = (self.positive + self.negative)[:-1]
        active_buckets = np.flatnonzero(doc_freq)
        idf = inverse_document_frequency(
            doc_freq[active_buckets], sum(self.class_sizes)
        )
        if not idf.any():
            return weights
        # Normalise the mean term weight to one to avoid extreme probabilities.
        scaled_idf = idf / np.average(idf, weights=doc_freq[active_buckets])
        pos_tfidf = self.positive[active_buckets] * scaled_idf
        neg_tfidf = self.negative[active_buckets] * scaled_idf
        pos_fraction = (pos_tfidf.sum() + 1) / (pos_tfidf.sum() + neg_tfidf.sum() + 2)
        likelihood_ratio = (pos_tfidf / pos_fraction + SMOOTHING) / (
            neg_tfidf / (1 - pos_fraction) + SMOOTHING
        )
        weights[active_buckets] = scaled_idf * np.log(likelihood_ratio)
        return weights


def with_data_split(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``hand_label`` and ``data_split``: ``train``, ``holdout`` or ``unlabelled``."""
    split = F.when(F.col("hand_label").isNull(), "unlabelled").otherwise(
        assign_split("review_id")
    )
    return with_hand_labels(reviews, votes).withColumn("data_split", split)


def train(
    reviews: DataFrame, votes: DataFrame, width: int = WIDE_WIDTH
) -> SentimentModel:
    """Fit on the training split only, so that holdout labels do not leak into the model."""
    training = with_data_split(reviews, votes).filter(F.col("data_split") == "train")
    return SentimentModel.fit(training, width)


def class_counts(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``positive`` and ``negative`` documents per group and ``bucket``.

    The hash width bounds the number of output rows per group.
    """
    label = F.col("hand_label")
    bucket = F.explode(
        F.array_append(sparse_indices("buckets"), DOC_COUNT_BUCKET)
    ).alias("bucket")
    return (
        examples.select(*group_cols, label, bucket)
        .groupBy(*group_cols, "bucket")
        .agg(F.count_if(label).alias("positive"), F.count_if(~label).alias("negative"))
    )


def _with_word_buckets(reviews: DataFrame, width: int, output_col: str) -> DataFrame:
    return hash_items(reviews, tokenize_with_negation(), width, output_col, binary=True)
