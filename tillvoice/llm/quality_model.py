"""Quality classifier using regularised quadratic discriminant analysis (QDA) on text statistics.

See Friedman, "Regularized discriminant analysis", JASA 1989. High-quality text clusters tightly in
feature space, while low-quality text deviates in many directions. The classes are not linearly
separable, so each needs its own covariance matrix.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import map_batches, apply_text_udf, sanitize_text
from tillvoice.llm.logistic import sigmoid
from tillvoice.llm.measurements import measure
from tillvoice.llm.selection import join_by_id

# Each entry is (numerator, denominator, smoothing). The smoothing term is added to the denominator
# so that a single unusual word does not make a short text an outlier.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 20),
    ("n_digits", "word_chars", 200),
    ("n_garbled", "word_chars", 20),
    ("n_punctuation", "word_chars", 50),
    ("n_capitals", "n_letters", 20),
    ("n_stutters", "n_words", 5),
    ("n_repeat_words", "n_words", 5),
    ("top_word_count", "n_words", 20),
    ("n_letterless_words", "n_words", 5),
    ("n_dup_lines", "n_lines", 2),
)
_NUM_FEATURES = len(_RATIO_FEATURES) + 2


class QualityModel(NamedTuple):
    """Class-conditional Gaussians for labels 0 and 1.

    ``whitening`` holds the inverse Cholesky factors of the covariances, and ``offsets`` holds the
    log priors minus half the log determinants. Both are precomputed when the model is fitted.
    """

    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        negative_score, positive_score = (
            offset - 0.5 * np.square((features - mean) @ whitening.T).sum(axis=1)
            for mean, whitening, offset in zip(self.means, self.whitening, self.offsets)
        )
        return positive_score - negative_score


def train_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the diagonal matrix of overall variances by ``shrinkage``. Tasks compute partial moments, and
    only the totals are collected to the driver. Documents are not deduplicated. If either class has
    no examples, the model always predicts the smoothed prior of label 1 (0.5 with no labels).
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    examples = join_by_id(texts, valid_labels, "inner").select("text", "label")
    partial_moments = map_batches(
        examples, _compute_partial_moments, "cell long, total double"
    )
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for flat_idx, total in (
        partial_moments.groupBy("cell").agg(F.sum("total")).collect()
    ):
        moments.flat[flat_idx] = total
    return fit_discriminant(moments, pooling, shrinkage)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Predict the probability of label 1 from the full text alone. Null is scored as empty text."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.log_odds(extract_quality_features(texts))))

    return apply_text_udf(score_batch, "double", text)


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text.

    Uses square roots of ratios and logs of sizes, which are closer to Gaussian than raw counts.
    """
    counts = measure(texts)
    counts["n_letterless_words"] = counts["n_words"] - counts["n_letter_words"]
    sqrt_ratios = [
        np.sqrt(counts[num] / (counts[denom] + smoothing))
        for num, denom, smoothing in _RATIO_FEATURES
    ]
    mean_word_length = (counts["word_chars"] + 50) / (counts["n_words"] + 10)
    return np.column_stack(
        [*sqrt_ratios, np.log(mean_word_length), np.log(counts["n_words"] + 20)]
    )


def fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit a regularised QDA model from per-class moments.

    ``moments[label]`` is the sum of the outer products of that class's rows ``[1, *features]``.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        zeros = np.zeros_like(moments[:, 1:, 1:])
        return QualityModel(zeros[:, 0], zeros, np.log(priors))

    means, covariances = map(np.array, zip(*map(_mean_and_covariance, moments)))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    # Add an epsilon so that a feature with zero variance in training cannot dominate the score.
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-4
    blended_covs = (1 - pooling) * covariances + pooling * pooled_cov
    factors = np.linalg.cholesky(
        (1 - shrinkage) * blended_covs + shrinkage * np.diag(variances)
    )
    half_log_determinants = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QualityModel(
        means, np.linalg.inv(factors), np.log(priors) - half_log_determinants
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), extract_quality_features(batch["text"])]
        )
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})
