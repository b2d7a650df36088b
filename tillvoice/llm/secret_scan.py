"""Secret detection: regexes find candidates and a character-level network scores them."""

from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import sanitize_text
from tillvoice.llm.char_network import CharNetwork, Excerpt, train_network
from tillvoice.llm.logistic import Features, LinearModel, fit_logistic, sigmoid
from tillvoice.llm.secret_candidates import (
    BASE_KINDS,
    OPEN_KINDS,
    TRIGGER_PATTERN,
    find_secret_candidates,
)
from tillvoice.llm.selection import sample_by_hash
from tillvoice.llm.spans import Scanner, Span, find_spans, sort_spans, redact_spans

MIN_RECALL = 0.98
MAX_TRAINING_ROWS = 20_000


class SecretModel(NamedTuple):
    """A character-level network with its probability calibration and per-kind thresholds."""

    network: CharNetwork
    calibration: LinearModel
    thresholds: dict[str, float]

    def probabilities(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        features = Features.only_dense(self.network.log_odds(excerpts)[:, None])
        return sigmoid(self.calibration.log_odds(features))


def train_secret_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> SecretModel:
    """Train on labelled findings: ``kind``, ``before``, ``value``, ``after`` and ``is_secret``.

    At most ``max_training_rows`` are used: 75% to train the network, and 25% to calibrate it
    (Platt, 1999) and set the per-kind thresholds. Each open kind's threshold is 0.5, lowered if
    needed to reach ``min_recall`` for that kind. Null strings are treated as empty, rows are
    deduplicated and unlabelled rows are dropped. Both classes must be present.
    """
    string_cols = [
        sanitize_text(name).alias(name) for name in ("kind", *Excerpt._fields)
    ]
    labelled = (
        findings.select(*string_cols, F.col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    rows = sample_by_hash(labelled, max_training_rows, *labelled.columns).collect()
    labels = np.array([row.is_secret for row in rows], bool)
    if labels.all() or not labels.any():
        raise ValueError(
            "training needs findings that are secrets and findings that are not"
        )
    excerpts = [Excerpt(row.before, row.value, row.after) for row in rows]
    holdout_size = len(rows) // 4
    network = train_network(excerpts[holdout_size:], labels[holdout_size:])

    excerpts = excerpts[:holdout_size]
    labels = labels[:holdout_size]
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    calibration = fit_logistic(
        Features.only_dense(network.log_odds(excerpts)[:, None]), targets
    )
    model = SecretModel(network, calibration, dict.fromkeys(BASE_KINDS, 0.0))
    scores = model.probabilities(excerpts)
    kinds = np.array([row.kind for row in rows[:holdout_size]], str)
    for kind in OPEN_KINDS:
        model.thresholds[kind] = find_recall_threshold(
            scores[labels & (kinds == kind)], min_recall
        )
    return model


def find_recall_threshold(secret_scores: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that achieves ``min_recall``."""
    max_false_negatives = int((1 - min_recall) * len(secret_scores) + 1e-9)
    return float(np.sort(secret_scores)[max_false_negatives:].min(initial=0.5))


def find_secret_spans(text: Column | str, model: SecretModel) -> Column:
    """Return an array of spans (``kind``, ``start``, ``end``, ``score``) sorted by start, then kind.

    Every candidate in the full text is scored. Base kinds are always reported, other kinds only
    if they reach their threshold. Rows are scanned independently, and a null or empty text has
    no spans.
    """
    return find_spans(text, build_secret_scanner(model))


def redact_secrets(text: Column | str, model: SecretModel) -> Column:
    """Replace each detected secret with ``[SECRET]``. Nulls are preserved."""
    return redact_spans(text, build_secret_scanner(model), "[SECRET]")


def build_secret_scanner(model: SecretModel) -> Scanner:
    def search(texts: list[str]) -> list[list[Span]]:
        candidates_per_text = [find_secret_candidates(text) for text in texts]
        excerpts = [
            candidate.excerpt
            for candidates in candidates_per_text
            for candidate in candidates
        ]
        scores = iter(model.probabilities(excerpts).tolist())
        spans_per_text = []
        for candidates in candidates_per_text:
            scored = zip(candidates, islice(scores, len(candidates)))
            spans = [
                Span(kind, start, end, score) for (kind, start, end, _), score in scored
            ]
            accepted = (
                span for span in spans if span.score >= model.thresholds[span.kind]
            )
            spans_per_text.append(sort_spans(accepted, BASE_KINDS + OPEN_KINDS))
        return spans_per_text

    return Scanner(TRIGGER_PATTERN, search)
