"""Shingle sets and their blocking keys. Any two similar sets share at least one key."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tillvoice.llm.ragged import (
    bounds_from_lengths,
    changes,
    segment_ids,
    ranges,
    segment_sum,
)
from tillvoice.llm.words import (
    WHITE_SPACE,
    combine_hashes,
    hash_strings,
    split_words_flat,
    valid_ngram_mask,
    hash_ngrams,
)


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text, in ascending order."""

    shingles: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> dict[str, np.ndarray]:
        """Return a 128-bit hash of each set, split into ``high`` and ``low`` halves."""
        digests = (
            xxh3_128_digest(self.shingles[start:end])
            for start, end in pairwise(self.bounds)
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
        return {"high": high, "low": low}


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build each text's set of hashed word n-grams, lowercasing ASCII letters only.

    A non-empty text with fewer than ``shingle_size`` words becomes a single shingle.
    """
    words, word_bounds = split_words_flat(texts, WHITE_SPACE, lower=True)
    hashes = hash_strings(words)
    word_counts = np.diff(word_bounds)
    shingles = hash_ngrams(hashes, shingle_size)
    is_valid = valid_ngram_mask(word_bounds, shingle_size)
    for length in range(1, shingle_size):
        starts = word_bounds[:-1][word_counts == length]
        shingles[starts] = combine_hashes(
            hashes[starts + offset] for offset in range(length)
        )
        is_valid[starts] = True

    shingles = shingles[is_valid]
    bounds = bounds_from_lengths(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    is_first = changes(shingles)
    is_first[bounds[:-1][word_counts > 0]] = True
    return ShingleSets(
        shingles[is_first], bounds_from_lengths(segment_sum(is_first, bounds))
    )


def generate_bucket_keys(
    sets: ShingleSets, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket keys and their set indices, used to prune sets that have no near-duplicate.

    The hash range is partitioned into buckets, and each key hashes all of a set's shingles in one
    bucket. Two sets that differ in ``d`` shingles differ in at most ``d`` buckets, so they match on
    one of their ``d + 1`` largest. A set with ``keys_needed`` unshared keys therefore has no
    near-duplicate. See Deng et al., "An efficient partition based method for exact set similarity
    joins", VLDB 2015.
    """
    sizes = sets.sizes
    min_bits, max_bits = _compute_bucket_bits(sizes, threshold)
    for extra_bits in range(int(np.max(max_bits - min_bits, initial=0)) + 1):
        rows = np.flatnonzero((min_bits + extra_bits <= max_bits) & (sizes > 0))
        bits = (min_bits[rows] + extra_bits).astype(np.uint64)
        shingles = sets.shingles[ranges(sets.bounds[rows], sizes[rows])]
        bounds = bounds_from_lengths(sizes[rows])
        is_bucket_start = changes(
            shingles >> np.repeat(np.uint64(64) - bits, sizes[rows])
        )
        is_bucket_start[bounds[:-1]] = True
        starts = np.flatnonzero(is_bucket_start)
        bucket_sizes = np.diff(starts, append=len(shingles))

        bucket_bounds = np.searchsorted(starts, bounds)
        set_ids = segment_ids(bucket_bounds)
        largest_first = np.argsort((set_ids << 32) - bucket_sizes, kind="stable")
        num_keys = np.minimum(
            np.diff(bucket_bounds),
            _max_symmetric_difference(sizes[rows], threshold) + 1,
        )
        buckets = largest_first[ranges(bucket_bounds[:-1], num_keys)]
        bucket_sums = np.add.reduceat(shingles, starts)[buckets]
        yield combine_hashes([bucket_sums, bits[set_ids[buckets]]]).view(
            np.int64
        ), rows[set_ids[buckets]]


def keys_needed(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the number of unshared bucket keys each set needs to rule out any near-duplicate."""
    min_bits, max_bits = _compute_bucket_bits(sizes, threshold)
    return (max_bits - min_bits + 1) * (_max_symmetric_difference(sizes, threshold) + 1)


def _max_symmetric_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum size of the symmetric difference between a set and a near-duplicate."""
    return sizes * threshold.denominator // threshold.numerator - sizes


def _compute_bucket_bits(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum number of hash prefix bits used to bucket each set.

    A pair is matched using the larger set's buckets, so each set is also bucketed at the
    granularity of any larger set it could match.
    """

    def bits_for_size(size: np.ndarray) -> np.ndarray:
        return np.ceil(
            np.log2(1.5 * (_max_symmetric_difference(size, threshold) + 1))
        ).astype(np.int64)

    return bits_for_size(sizes), bits_for_size(
        sizes + _max_symmetric_difference(sizes, threshold)
    )
