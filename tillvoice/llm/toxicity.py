"""A toxicity classifier trained by weak supervision.

Labeling functions based on lexicons and regexes vote on every document. A label model estimates
their accuracies and dependencies from those votes. Its posteriors are then used to train a linear
classifier, which also has word features and so can generalise beyond the labeling functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import apply_text_udf, sanitize_text
from tillvoice.llm.label_model import LabelModel, fit_label_model
from tillvoice.llm.lexicon_mining import mine_lexicons
from tillvoice.llm.logistic import Features, LinearModel, fit_logistic, sigmoid
from tillvoice.llm.ragged import changes, to_list_array, segment_ids, unpack_list_array
from tillvoice.llm.selection import sample_by_hash, join_by_id
from tillvoice.llm.toxicity_voters import (
    BUILT_IN_LEXICONS,
    Lexicon,
    apply_labeling_functions,
    split_lowercase_words,
    labeling_function_names,
)
from tillvoice.operators.joins import lookup_join
from tillvoice.scratch import materialize

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 10_000
MAX_MINED_TERMS = 50_000

_NUM_BUCKETS = 1 << 15


class ToxicityModel(NamedTuple):
    lexicons: tuple[Lexicon, ...]
    label_model: LabelModel
    classifier: LinearModel


class LabelingFunctionSummary(NamedTuple):
    """The label model's estimates for one labeling function."""

    voter: str
    accuracy: float
    recall: float
    false_alarm_rate: float
    depends_on: str | None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Sequence[Lexicon] = BUILT_IN_LEXICONS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_mined_terms: int = MAX_MINED_TERMS,
) -> ToxicityModel:
    """Train on document text. ``labels`` (``doc_id``, ``label``) may be partial or empty.

    Labels are used to mine additional lexicons and stabilise the label model, and they override the
    posterior of labelled documents. Word counts cover all labelled documents and vote counts cover
    all documents. Only the classifier is fitted on a sample, of at most ``max_training_rows``. Null
    labels are ignored and duplicate documents are counted once per occurrence. If ``docs`` is
    empty, the model scores every text 0.5.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    labels = materialize(labels.filter(F.col("label").isin(0, 1)), "labels")
    lexicons = (*lexicons, *mine_lexicons(texts, labels, max_mined_terms))
    label_model = _fit_label_model(texts, labels, lexicons)
    sampled_ids = sample_by_hash(
        texts.select("doc_id"), max_training_rows, "doc_id"
    ).distinct()
    examples = join_by_id(texts, sampled_ids.join(labels, "doc_id", "left"), "inner")
    classifier = _fit_classifier(examples, lexicons, label_model)
    pa.default_memory_pool().release_unused()
    return ToxicityModel(lexicons, label_model, classifier)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null is treated as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(model.classifier.log_odds(_extract_features(texts, model.lexicons)))
        )

    return apply_text_udf(score_batch, "double", text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score("text", model) < threshold)


def summarise_labeling_functions(model: ToxicityModel) -> list[LabelingFunctionSummary]:
    names = labeling_function_names(model.lexicons)
    label_model = model.label_model
    false_positive_rates, recalls = label_model.rates.tolist()
    parents = [names[parent] if parent >= 0 else None for parent in label_model.parents]
    accuracies = label_model.accuracies.tolist()
    return list(
        map(
            LabelingFunctionSummary,
            names,
            accuracies,
            recalls,
            false_positive_rates,
            parents,
        )
    )


def _extract_features(texts: pa.Array, lexicons: Sequence[Lexicon]) -> Features:
    """Build features from the labeling function votes and a binary hashed bag of words."""
    words = split_lowercase_words(texts)
    buckets = (words.hashes() % np.uint64(_NUM_BUCKETS)).astype(np.int64)
    flat_indices = np.sort(segment_ids(words.bounds) * _NUM_BUCKETS + buckets)
    flat_indices = flat_indices[changes(flat_indices)]
    bounds = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * _NUM_BUCKETS)
    return Features(
        apply_labeling_functions(texts, words, lexicons).astype(float),
        flat_indices % _NUM_BUCKETS,
        bounds,
    )


def _fit_label_model(
    texts: DataFrame, labels: DataFrame, lexicons: Sequence[Lexicon]
) -> LabelModel:
    """Fit the label model, collecting only one count per (votes, label) group to the driver."""

    def compute_votes(batch: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            apply_labeling_functions(batch, split_lowercase_words(batch), lexicons)
        )

    votes = texts.select(
        "doc_id", apply_text_udf(compute_votes, "array<boolean>", "text").alias("votes")
    )
    labelled = lookup_join(materialize(votes, "votes"), labels, ["doc_id"], "left")
    vote_counts = labelled.groupBy("votes", "label").count()
    table = (
        vote_counts.withColumn("order", F.xxhash64("votes", "label"))
        .toArrow()
        .sort_by("order")
    )
    return fit_label_model(
        _extract_votes(table, lexicons),
        table["count"].to_numpy(),
        _extract_labels(table),
    )


def _fit_classifier(
    examples: DataFrame, lexicons: Sequence[Lexicon], label_model: LabelModel
) -> LinearModel:
    def compute_features(batch: pa.Array) -> pa.Array:
        votes, buckets, bounds = _extract_features(batch, lexicons)
        columns = [
            _matrix_to_list_array(votes > 0),
            to_list_array(buckets.astype(np.int16), bounds),
        ]
        return pa.StructArray.from_arrays(columns, ["votes", "buckets"])

    features_col = apply_text_udf(
        compute_features, "votes array<boolean>, buckets array<short>", "text"
    )
    train_df = examples.select("doc_id", "label", features_col.alias("found"))
    # Deduplicate by doc_id so that duplicate ids cannot inflate the sample.
    train_df = train_df.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.max("found").alias("found")
    )
    table = train_df.select("doc_id", "label", "found.*").toArrow().sort_by("doc_id")
    votes = _extract_votes(table, lexicons)
    labels = _extract_labels(table)
    targets = np.where(np.isnan(labels), label_model.posterior(votes), labels)
    return fit_logistic(
        Features(votes.astype(float), *unpack_list_array(table["buckets"])),
        targets,
        _NUM_BUCKETS,
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _extract_votes(table: pa.Table, lexicons: Sequence[Lexicon]) -> np.ndarray:
    return unpack_list_array(table["votes"])[0].reshape(
        -1, len(labeling_function_names(lexicons))
    )


def _extract_labels(table: pa.Table) -> np.ndarray:
    return table["label"].cast(pa.float64()).fill_null(np.nan).to_numpy()
