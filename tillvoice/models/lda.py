"""Latent Dirichlet allocation by variational Bayes, over documents given as sets of word IDs.

See Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet Allocation", NIPS 2010.
Initialization, priors and updates follow Spark ML's online optimizer, which processes one document
at a time. Here each task processes blocks of similar-length documents, and Spark sums the
sufficient statistics across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each iteration reads the full corpus, so updates need almost no damping.
_STEPS = 25
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.01

# A document has converged once the mean change in its weights is within tolerance. The tolerance
# scales with length because float32 cannot resolve it in documents with many hundreds of words.
_TOLERANCE, _TOLERANCE_PER_WORD = 1e-3, 2e-6
_UPDATES_PER_CHECK = 8

_WORDS_PER_GROUP = 2_000_000
_WORDS_PER_BLOCK = 24_000

# The product of two smaller factors would underflow in float32.
_MIN_LOG = -40


@dataclass(frozen=True)
class TopicModel:
    """Dirichlet parameters: the topic-word matrix ``topics`` and the document-topic ``prior``."""

    topics: np.ndarray
    prior: np.ndarray

    @classmethod
    def fit(
        cls, texts: DataFrame, vocab_size: int, num_topics: int, seed: int
    ) -> TopicModel:
        """Fit the model on the ``words`` column, which is read once per iteration."""
        initial_topics = _init_topics(texts.sparkSession, vocab_size, num_topics, seed)
        model = cls(initial_topics, np.full(num_topics, 1 / num_topics))
        texts = texts.select("words").filter(F.size("words") > 0)
        for step in range(1, _STEPS + 1):
            partial_stats = texts.mapInArrow(model._evidence, "slot long, value double")
            totals = (
                partial_stats.groupBy("slot")
                .agg(F.sum("value").alias("value"))
                .toArrow()
            )
            learning_rate = (_LEARNING_OFFSET + step) ** -_LEARNING_DECAY
            model = model._updated(
                totals.sort_by("slot")["value"].to_numpy(), learning_rate
            )
        return model

    def mixes(self, texts: DataFrame) -> DataFrame:
        """Replace ``words`` with the topic distribution ``mix``; empty documents get the prior."""

        def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                weights = self._text_weights(*_flatten_word_ids(table)).astype(
                    np.float64
                )
                proportions = (weights / weights.sum(axis=0)).T.ravel()
                bounds = np.arange(0, len(proportions) + 1, len(weights), np.int32)
                mix = pa.ListArray.from_arrays(bounds, proportions)
                yield from table.append_column("mix", mix).drop_columns(
                    "words"
                ).to_batches()

        result = texts.withColumn("mix", F.lit(None).cast("array<double>")).drop(
            "words"
        )
        return texts.mapInArrow(infer, result.schema)

    def _word_factors(self) -> np.ndarray:
        elog_beta = _dirichlet_expectation(self.topics.T).T
        return np.ascontiguousarray(
            _clipped_exp(elog_beta - elog_beta.max(axis=0)), np.float32
        )

    def _text_weights(self, word_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Infer topic weights, one column per document.

        Unconverged documents are regrouped into blocks after each convergence check.
        """
        factors = self._word_factors()
        prior = self.prior.astype(np.float32)[:, None]
        weights = np.ones((len(prior), len(lengths)), np.float32)
        starts = np.cumsum(lengths) - lengths
        mean_change = np.zeros(len(lengths))
        tolerance = np.maximum(_TOLERANCE, _TOLERANCE_PER_WORD * lengths)
        unconverged = np.argsort(lengths, kind="stable")
        while len(unconverged):
            for block in _split_into_blocks(unconverged, lengths[unconverged]):
                positions = np.arange(lengths[block[-1]])[:, None]
                mask = (positions < lengths[block]).astype(np.float32)
                word_factors = factors.take(
                    word_ids.take(starts[block] + positions, mode="clip"), axis=1
                )
                gamma = weights.take(block, axis=1)
                for _ in range(_UPDATES_PER_CHECK):
                    prev_gamma = gamma
                    doc_factors = _clipped_exp(_digamma(gamma))
                    scale = mask / np.einsum("kwt,kt->wt", word_factors, doc_factors)
                    gamma = prior + doc_factors * np.einsum(
                        "kwt,wt->kt", word_factors, scale
                    )
                weights[:, block], mean_change[block] = gamma, np.abs(
                    gamma - prev_gamma
                ).mean(axis=0)
            unconverged = unconverged[mean_change[unconverged] > tolerance[unconverged]]
        return weights

    def _evidence(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-topic sufficient statistics: word counts, log-proportion sum and doc count."""
        factors = self._word_factors()
        totals = np.zeros((len(factors), factors.shape[1] + 2))
        for word_ids, lengths in map(_flatten_word_ids, _coalesce_batches(batches)):
            elog_theta = _dirichlet_expectation(self._text_weights(word_ids, lengths))
            phi = factors.take(word_ids, axis=1)
            phi *= np.repeat(_clipped_exp(elog_theta), lengths, axis=1)
            phi /= phi.sum(axis=0)
            totals[:, :-2] += [
                np.bincount(word_ids, phi_k, factors.shape[1]) for phi_k in phi
            ]
            totals[:, -2] += elog_theta.sum(axis=1, dtype=np.float64)
            totals[:, -1] += len(lengths)
        yield pa.record_batch({"slot": np.arange(totals.size), "value": totals.ravel()})

    def _updated(
        self, sufficient_stats: np.ndarray, learning_rate: float
    ) -> TopicModel:
        """Update the topics from their expected counts, and the prior by one Newton step."""
        totals = sufficient_stats.reshape(len(self.prior), -1)
        topics = (1 - learning_rate) * self.topics + learning_rate * (
            totals[:, :-2] + 1 / len(self.prior)
        )
        gradient = totals[:, -2] / totals[:, -1] - _dirichlet_expectation(self.prior)
        curvature = _trigamma(self.prior)
        shift = (gradient / curvature).sum() / (
            (1 / curvature).sum() - 1 / _trigamma(self.prior.sum())
        )
        prior = self.prior + learning_rate * (gradient - shift) / curvature
        return TopicModel(topics, prior if (prior > 0).all() else self.prior)


def _init_topics(
    spark: SparkSession, vocab_size: int, num_topics: int, seed: int
) -> np.ndarray:
    """Return Spark ML's random initial topic weights for this seed."""
    all_ones = array_to_vector(F.array_repeat(F.lit(1.0), vocab_size))
    dummy_doc = spark.range(1, numPartitions=1).select(all_ones.alias("features"))
    return (
        LDA(k=num_topics, seed=seed, maxIter=0)
        .fit(dummy_doc)
        .topicsMatrix()
        .toArray()
        .T
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Concatenate batches so that the few slowly converging documents still fill a block."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(batch["words"].flatten())
        if size >= _WORDS_PER_GROUP:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _flatten_word_ids(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    word_lists = texts["words"].combine_chunks()
    return (
        word_lists.flatten().to_numpy().astype(np.intp),
        word_lists.value_lengths().to_numpy(),
    )


def _split_into_blocks(texts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Split documents of ascending length into blocks that fit the CPU cache once padded."""
    end = len(texts)
    while end:
        max_length = int(lengths[end - 1])
        start = max(end - 1 - _WORDS_PER_BLOCK // (max_length + 1), 0)
        yield texts[start:end]
        end = start


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(alpha), with one distribution per column."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=0))


def _clipped_exp(log_values: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(log_values, _MIN_LOG))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to five decimals with three recurrence steps and an asymptotic series."""
    shifted = x + 2.5
    return (
        np.log(shifted + 1 / (24 * shifted + 3.7 / shifted))
        - 1 / x
        - 1 / (x + 1)
        - 1 / (x + 2)
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    return (
        sum((x + i) ** -2 for i in range(6))
        + 1 / shifted
        + shifted**-2 / 2
        + shifted**-3 / 6
    )
