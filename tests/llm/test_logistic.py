"""Test that logistic regression processes rows in batches without changing the result."""

import tracemalloc

import numpy as np

from tillvoice.llm import logistic
from tillvoice.llm.logistic import Features, fit_logistic
from tillvoice.llm.ragged import bounds_from_lengths

BUCKETS = 1000


def generate_examples(count: int) -> tuple[Features, np.ndarray]:
    rng = np.random.default_rng(0)
    bounds = bounds_from_lengths(rng.choice([0, 1, 400, 900], count))
    buckets = rng.integers(BUCKETS, size=bounds[-1], dtype=np.int16)
    return Features(rng.random((count, 2)), buckets, bounds), rng.random(count)


def test_fit_peak_memory_is_below_input_size():
    features, targets = generate_examples(8000)
    tracemalloc.start()
    try:
        fit_logistic(features, targets, BUCKETS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < features.buckets.nbytes


def test_weights_are_independent_of_batch_size(monkeypatch):
    features, targets = generate_examples(100)
    expected = fit_logistic(features, targets, BUCKETS)
    monkeypatch.setattr(logistic, "_BUCKETS_AT_ONCE", 500)
    assert all(map(np.array_equal, expected, fit_logistic(features, targets, BUCKETS)))
