"""Co-occurrence counting within one cell of the block-partitioned product matrix (see ``baskets``).

Products that appear in the same bulk baskets have identical bulk co-occurrence counts. These are
computed once per group of such products, and only ordinary baskets are expanded into pairs.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillvoice.functions.tallies import top_k_per_key, sum_by_key
from tillvoice.operators.components import merge_roots

PACKED_PAIRS = (
    "low long, high long, left array<int>, right array<int>, times array<int>"
)

_PAIR_BATCH_SIZE = 2_000_000


class _AdjacencyLists(NamedTuple):
    """Adjacency lists in CSR format: list ``i`` is ``items[bounds[i]:bounds[i + 1]]``."""

    items: np.ndarray
    bounds: np.ndarray

    def gather(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenation of the lists at ``indices``, and their lengths."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        shifts = np.repeat(self.bounds[indices + 1] - np.cumsum(sizes), sizes)
        return self.items[shifts + np.arange(len(shifts))], sizes


class _CooccurrenceCounts(NamedTuple):
    """Co-occurrence counts for ``members``, a group of products in the same bulk baskets.

    Each member shares ``in_bulk[p]`` bulk baskets with product ``p`` on the opposite side of the
    cell. The pairs (``one``, ``other``) co-occur in ordinary baskets, and ``shared`` holds their
    total counts across ordinary and bulk baskets.
    """

    members: np.ndarray
    in_bulk: np.ndarray
    one: np.ndarray
    other: np.ndarray
    shared: np.ndarray


class _Cell:
    """One cell's input: a row per product, rows of packed pairs, and a row per bulk basket side.

    Products are reindexed locally, in ``codes`` order.
    """

    def __init__(self, rows: pa.Table):
        products = rows.filter(rows["number"].is_valid()).sort_by("number")
        self.codes = products["stock_code"].combine_chunks()
        self.needs = products["need"].to_numpy()
        self._numbers = products["number"].combine_chunks()
        self._bulk = rows.filter(rows["is_bulk"]).sort_by("invoice_number")
        self._ordinary = rows.filter(pc.invert(rows["is_bulk"]))
        self._on_diagonal = rows["on_diagonal"][0].as_py()

    def counts(self) -> Iterator[_CooccurrenceCounts]:
        product_idx = np.arange(len(self.codes) + 1)
        src, dst, pair_counts = self._ordinary_pairs()
        pairs_by_product = _AdjacencyLists(
            np.arange(len(src)), np.searchsorted(src, product_idx)
        )
        num_pairs = np.diff(pairs_by_product.bounds)

        sides, opposite_idx = self._bulk_sides()
        order = np.argsort(sides.items, kind="stable")
        opposite_sides = np.repeat(opposite_idx, np.diff(sides.bounds))[order]
        offsets = np.searchsorted(sides.items[order], product_idx).tolist()
        members_by_signature = {}
        for member, (start, end) in enumerate(pairwise(offsets)):
            members_by_signature.setdefault(
                opposite_sides[start:end].tobytes(), []
            ).append(member)

        for signature, members in members_by_signature.items():
            bulk_neighbours = sides.gather(
                np.frombuffer(signature, opposite_sides.dtype)
            )[0]
            bulk_counts = np.bincount(bulk_neighbours, minlength=len(self.codes))
            for chunk in _batch_by_pair_count(np.array(members), num_pairs[members]):
                idx = pairs_by_product.gather(chunk)[0]
                yield _CooccurrenceCounts(
                    chunk,
                    bulk_counts,
                    src[idx],
                    dst[idx],
                    pair_counts[idx] + bulk_counts[dst[idx]],
                )

    def _lists(self, column: pa.ChunkedArray) -> _AdjacencyLists:
        lists = column.combine_chunks()
        items = pc.index_in(lists.flatten(), self._numbers).to_numpy().astype(np.int64)
        return _AdjacencyLists(
            items, np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        )

    def _ordinary_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct pairs in both directions, with ordinary basket counts."""
        left, right = (
            self._lists(self._ordinary[side]).items for side in ("left", "right")
        )
        partial_counts = self._ordinary["times"].combine_chunks().flatten().to_numpy()
        keys = np.append(left * len(self.codes) + right, right * len(self.codes) + left)
        keys, pair_counts = sum_by_key(keys, np.tile(partial_counts, 2))
        return *np.divmod(keys, len(self.codes)), pair_counts

    def _bulk_sides(self) -> tuple[_AdjacencyLists, np.ndarray]:
        """Return the products on each side of the bulk baskets, and each opposite side's index."""
        left, right = (self._lists(self._bulk[side]) for side in ("left", "right"))
        if self._on_diagonal:
            return left, np.arange(len(self._bulk))
        invoices = self._bulk["invoice_number"].combine_chunks().dictionary_encode()
        num_baskets = len(invoices.dictionary)
        starts = np.searchsorted(
            invoices.indices.to_numpy(), np.arange(num_baskets + 1)
        )
        offsets = np.append(
            left.bounds[starts[:-1]], right.bounds[starts] + len(left.items)
        )
        sides = _AdjacencyLists(np.append(left.items, right.items), offsets)
        return sides, np.roll(np.arange(2 * num_baskets), num_baskets)


def packed_pairs(
    batches: Iterator[pa.RecordBatch], lanes: int
) -> Iterator[pa.RecordBatch]:
    """Count the product pairs in the baskets' ``numbers``, yielding batches with a row per cell.

    The parallel arrays ``left``, ``right`` and ``times`` hold the pairs and their counts.
    """
    for batch in batches:
        product_idx = batch["numbers"].flatten().to_numpy().astype(np.int64)
        sizes = batch["numbers"].value_lengths().to_numpy()
        positions = np.arange(len(product_idx))
        num_pairs = np.repeat(np.cumsum(sizes), sizes) - positions - 1
        # Encode each pair as a mixed-radix key: its two lanes, then its two ranks within them.
        rank, lane = np.divmod(product_idx, lanes)
        radix = rank.max(initial=0) + 1
        left_key = (lane * lanes * radix + rank) * radix
        right_key = lane * radix**2 + rank
        for chunk in _batch_by_pair_count(
            positions[num_pairs > 0], num_pairs[num_pairs > 0]
        ):
            src = np.repeat(chunk, num_pairs[chunk])
            shifts = np.repeat(
                chunk + 1 + num_pairs[chunk] - np.cumsum(num_pairs[chunk]),
                num_pairs[chunk],
            )
            dst = shifts + np.arange(len(src))
            keys = np.minimum(
                left_key[src] + right_key[dst], left_key[dst] + right_key[src]
            )
            keys, counts = np.unique(keys, return_counts=True)
            cell_keys, rank_keys = np.divmod(keys, radix**2)
            starts = np.flatnonzero(np.diff(cell_keys, prepend=-1))
            offsets = np.append(starts, len(keys)).astype(np.int32)
            low, high = np.divmod(cell_keys[starts], lanes)
            left, right = (
                side_rank * lanes + np.repeat(side_lane, np.diff(offsets))
                for side_rank, side_lane in zip(
                    np.divmod(rank_keys, radix), (low, high)
                )
            )
            lists = [
                pa.ListArray.from_arrays(offsets, np.int32(x))
                for x in (left, right, counts)
            ]
            yield pa.record_batch(
                [low, high, *lists], ["low", "high", "left", "right", "times"]
            )


def top_cooccurrences(rows: pa.Table, k: int) -> pa.Table:
    """Return each product's top ``k`` ``partners`` in the cell by co-occurrence count.

    Ties resolve to the smaller code. Counts are ``negated`` so that the top partner sorts first.
    """
    cell, results = _Cell(rows), []
    for members, bulk_counts, src, dst, pair_counts in cell.counts():
        # Only the top k bulk-only neighbours can qualify. Take k + 1 to allow for a self-pair.
        bulk_neighbours = np.flatnonzero(bulk_counts)
        top_bulk = bulk_neighbours
        if len(bulk_neighbours) > k + 1:
            top_bulk = bulk_neighbours[
                np.argpartition(
                    bulk_neighbours - bulk_counts[bulk_neighbours] * len(bulk_counts), k
                )[: k + 1]
            ]
        is_bulk_only = np.ones((len(members), len(top_bulk)), bool)
        pair_idx, top_idx = np.nonzero(dst[:, None] == top_bulk)
        is_bulk_only[np.searchsorted(members, src[pair_idx]), top_idx] = False
        member_idx, top_idx = np.nonzero(is_bulk_only)

        bulk_only_pairs = (
            members[member_idx],
            top_bulk[top_idx],
            bulk_counts[top_bulk[top_idx]],
        )
        candidates = np.hstack([(src, dst, pair_counts), bulk_only_pairs])
        results.append(top_k_per_key(candidates[:, candidates[0] != candidates[1]], k))
    src, dst, pair_counts = np.hstack(results)
    starts = np.flatnonzero(np.diff(src, prepend=-1))
    partners = pa.StructArray.from_arrays(
        [-pair_counts, cell.codes.take(dst)], ["negated", "code"]
    )
    lists = pa.ListArray.from_arrays(
        np.append(starts, len(src)).astype(np.int32), partners
    )
    return pa.table({"stock_code": cell.codes.take(src[starts]), "partners": lists})


def spanning_links(rows: pa.Table) -> pa.Table:
    """Return a reduced edge list that preserves the cell's connected components.

    Two products are linked if their co-occurrence count meets the ``need`` threshold of both.
    """
    cell = _Cell(rows)
    thresholds = cell.needs
    roots = np.arange(len(cell.codes))
    for members, bulk_counts, src, dst, pair_counts in cell.counts():
        is_edge = pair_counts >= np.maximum(thresholds[src], thresholds[dst])
        roots = merge_roots(roots, src[is_edge], dst[is_edge])
        # The member with the lowest threshold links to every neighbour of any member, and the
        # neighbour with the highest count links to every linked member, so they form one component.
        neighbours = np.flatnonzero(
            bulk_counts >= np.maximum(thresholds, thresholds[members].min())
        )
        if len(neighbours):
            connected = np.append(
                neighbours,
                members[thresholds[members] <= bulk_counts[neighbours].max()],
            )
            roots = merge_roots(
                roots, connected, np.full_like(connected, neighbours[0])
            )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    endpoints = [cell.codes.take(non_roots), cell.codes.take(roots[non_roots])]
    return pa.table(endpoints, ["stock_code", "other_code"])


def _batch_by_pair_count(
    members: np.ndarray, num_pairs: np.ndarray
) -> list[np.ndarray]:
    """Split ``members`` into consecutive batches with a bounded total number of pairs."""
    batch_ids = np.cumsum(num_pairs) // _PAIR_BATCH_SIZE
    return np.split(members, np.flatnonzero(np.diff(batch_ids)) + 1)
