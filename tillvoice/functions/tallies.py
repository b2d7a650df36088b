"""NumPy helpers for aggregating and ranking integers within a task."""

import numpy as np


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values per key. Keys must be non-negative."""
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(
        values[order], group_starts, dtype=np.int64
    )


def top_k_per_key(candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` candidates per key. Each array column is a ``(key, item, value)`` triple.

    Results are sorted by key, then by descending value, with ties broken by the smaller item.
    """
    keys, items, values = candidates
    unique_values, ranks = np.unique(-values, return_inverse=True)
    order = np.argsort(
        (keys * len(unique_values) + ranks) * (items.max(initial=0) + 1) + items
    )
    keys = keys[order]
    is_top_k = np.ones(len(keys), bool)
    is_top_k[k:] = keys[k:] != keys[:-k]
    return candidates[:, order[is_top_k]]
