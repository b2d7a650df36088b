"""A trie of ordered sets for batched Jaccard similarity search."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillvoice.llm.ragged import bounds_from_lengths, segment_ids

# Maximum number of cells in the element-by-probe membership matrix.
_MAX_MEMBERSHIP_CELLS = 16 << 20


class OrderedSets(NamedTuple):
    """Sets encoded as paths of ascending element ranks, along with their sizes.

    A path may omit elements that are unique to its set. These count only towards the size.
    """

    paths: list[np.ndarray]
    sizes: np.ndarray


class Node(NamedTuple):
    """A trie node with the path segment shared by the sets in its subtree and bounds for pruning."""

    label: np.ndarray
    ending: list[int]
    children: list["Node"]
    longest_rest: int
    smallest_size: int


def build_tree(sets: OrderedSets) -> Node:
    """Build a compressed trie from one or more sets, merging single-child chains into one node."""
    order = sorted(
        range(len(sets.paths)), key=lambda i: sets.paths[i].astype(">u4").tobytes()
    )
    paths = [sets.paths[i] for i in order]
    sizes = sets.sizes[order]
    lengths = np.array([len(path) for path in paths])
    prefix_lengths = np.array(
        [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
    )

    roots = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, lo, hi, parent_depth = stack.pop()
        split_depths = prefix_lengths[lo : hi - 1]
        depth = int(split_depths.min(initial=lengths[lo]))
        max_suffix_length = int(lengths[lo:hi].max()) - depth
        min_size = int(sizes[lo:hi].min())
        node = Node(paths[lo][parent_depth:depth], [], [], max_suffix_length, min_size)
        siblings.append(node)
        for start, stop in pairwise(
            [lo, *(lo + 1 + np.flatnonzero(split_depths == depth)), hi]
        ):
            if lengths[start] == depth:
                node.ending.append(order[start])
            else:
                stack.append((node.children, start, stop, depth))
    return roots[0]


def search_tree(
    root: Node,
    stored_sizes: np.ndarray,
    probes: OrderedSets,
    num_ranks: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (stored set index, probe indices) for matches with similarity >= ``threshold``."""
    batch_size = max(1, _MAX_MEMBERSHIP_CELLS // max(num_ranks, 1))
    for start in range(0, len(probes.paths), batch_size):
        batch = OrderedSets(
            probes.paths[start : start + batch_size],
            probes.sizes[start : start + batch_size],
        )
        for stored_idx, matches in _traverse(
            root, stored_sizes, batch, num_ranks, threshold
        ):
            yield stored_idx, start + matches


def _traverse(
    root: Node,
    stored_sizes: np.ndarray,
    probes: OrderedSets,
    num_ranks: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the trie with all probes at once, reusing each node's overlap across its subtree."""
    bounds = bounds_from_lengths([len(path) for path in probes.paths])
    ranks = np.concatenate(probes.paths)
    probe_ids = segment_ids(bounds)
    membership = np.zeros((num_ranks, len(probes.paths)), bool)
    membership[ranks, probe_ids] = True
    probe_rank_keys = probe_ids * num_ranks + ranks
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        return (
            overlap * denominator >= (probes.sizes[active] + size - overlap) * numerator
        )

    all_probes = np.arange(len(probes.paths))
    stack = [(root, all_probes, np.zeros_like(all_probes))]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.label):
            overlap = (
                overlap + membership[node.label].sum(axis=0, dtype=np.int32)[active]
            )
            search_keys = active * num_ranks + node.label[-1]
            suffix_lengths = bounds[active + 1] - np.searchsorted(
                probe_rank_keys, search_keys, "right"
            )
            # Prune probes that would miss the smallest set even if the shorter suffix fully matched.
            max_overlap = overlap + np.minimum(suffix_lengths, node.longest_rest)
            is_candidate = meets_threshold(max_overlap, active, node.smallest_size)
            active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active):
            for stored_idx in node.ending:
                matches = active[
                    meets_threshold(overlap, active, stored_sizes[stored_idx])
                ]
                if len(matches):
                    yield stored_idx, matches
            stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
