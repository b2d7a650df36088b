"""Best-two-fit bin packing on a histogram of lengths.

See Friesen and Langston, "Analysis of a compound bin packing algorithm", SIAM Journal on Discrete
Mathematics, 1991. Pieces of equal length are interchangeable, so each packing pattern is reused
while enough pieces remain. Running time depends on the bin capacity, not on the corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """``repeats`` identical bins, each with ``pieces[length]`` pieces of each length."""

    pieces: Counter
    repeats: int


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that cover exactly ``histogram[length]`` pieces of each length."""
    unpacked = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece's length must be from 1 to {capacity}")
        unpacked[length] = count

    while unpacked.any():
        available = unpacked.copy()
        pieces = _fill_greedily(available, capacity)
        while _swap_smallest_for_two(pieces, available, capacity):
            pass
        repeats = min(
            int(unpacked[length]) // count for length, count in pieces.items()
        )
        unpacked -= (unpacked - available) * repeats
        yield PackingPattern(pieces, repeats)


def _fill_greedily(available: np.ndarray, free_space: int) -> Counter:
    """Fill a bin by repeatedly taking the longest piece that fits from ``available``."""
    pieces = Counter()
    while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
        length = int(candidate_lengths[-1])
        pieces[length] = min(int(available[length]), free_space // length)
        available[length] -= pieces[length]
        free_space -= length * pieces[length]
    return pieces


def _swap_smallest_for_two(
    pieces: Counter, available: np.ndarray, capacity: int
) -> bool:
    """Replace the bin's smallest piece with two available pieces if that leaves less free space."""
    smallest = min(pieces)
    free_space = capacity - sum(length * count for length, count in pieces.items())
    pair = _find_best_fit_pair(available, free_space + smallest) if free_space else ()
    if sum(pair) <= smallest:
        return False
    pieces -= Counter([smallest])
    pieces.update(pair)
    available[smallest] += 1
    np.subtract.at(available, list(pair), 1)
    return True


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two piece lengths that best fill ``free_space``, or ``()`` if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for gaps that nothing else fills.
    """
    lengths = np.flatnonzero(available[:free_space])
    max_partner_lengths = lengths - (available[lengths] < 2)
    partner_idx = (
        np.searchsorted(
            lengths, np.minimum(free_space - lengths, max_partner_lengths), "right"
        )
        - 1
    )
    longer = lengths[partner_idx >= 0]
    shorter = lengths[partner_idx[partner_idx >= 0]]
    if not len(longer):
        return ()
    best_idx = np.argmax(longer + shorter)
    return int(longer[best_idx]), int(shorter[best_idx])
