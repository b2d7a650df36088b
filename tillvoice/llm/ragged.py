"""Utilities for ragged arrays, stored as a flat values array plus segment offsets (bounds)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return offsets such that segment ``i`` spans ``bounds[i]:bounds[i + 1]`` of the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = bounds_from_lengths(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(bounds_from_lengths(values)[bounds])


def segment_max(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment, or 0 for an empty segment."""
    maxima = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = np.diff(bounds) > 0
    maxima[is_nonempty] = np.maximum.reduceat(values, bounds[:-1][is_nonempty])
    return maxima


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from their predecessor. The first is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``.

    An element that exceeds the limit gets its own slice.
    """
    bounds = bounds_from_lengths(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def unpack_list_array(
    list_array: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and segment offsets of an Arrow list array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values, bounds_from_lengths(list_array.value_lengths().to_numpy())
