"""A prefix-filter index over sliding windows of benchmark items.

A window is a set of shingles, each with its offset in the window. It is contained in a text span
of equal length if enough shingles match at the same offsets. If ``m`` of ``n`` shingles are
required, any ``n - m + 1`` of them include one that must match, so only that many of the rarest
are indexed. See Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
cleaning", ICDE 2006, and for the positional filter Xiao et al., WWW 2008.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillvoice.llm.ragged import (
    bounds_from_lengths,
    changes,
    to_list_array,
    segment_ids,
    ranges,
    runs,
)
from tillvoice.llm.words import (
    NOT_ALPHANUMERIC,
    combine_hashes,
    valid_ngram_mask,
    split_words,
)

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 200_000
# Sentinel codes for out-of-vocabulary words and for the padding at the end of a short window.
_UNKNOWN, _PADDING = -1, -2


class EncodedTexts(NamedTuple):
    """Texts dictionary-encoded with the benchmark's vocabulary."""

    codes: np.ndarray
    bounds: np.ndarray

    def find(self, width: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and key indices of ``width``-word shingles found in sorted ``keys``."""
        is_valid = valid_ngram_mask(self.bounds, width)
        for offset in range(width):
            is_known = self.codes[offset:] != _UNKNOWN
            is_valid[: len(is_known)] &= is_known
        positions = np.flatnonzero(is_valid)
        hashes = combine_hashes(
            self.codes[positions + offset] for offset in range(width)
        )
        key_indices = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        is_match = keys[key_indices] == hashes
        return positions[is_match], key_indices[is_match]


class Windows(NamedTuple):
    """Distinct windows as rows of word codes, with the items that contain each window."""

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return (self.words != _PADDING).sum(axis=1)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        code_map = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        return EncodedTexts(code_map[words.codes], words.bounds)

    def shingles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each shingle width with its window indices, shingle hashes and non-padding mask."""
        lengths = self.lengths
        widths = np.minimum(lengths, _SHINGLE_WORDS)
        for width in np.unique(widths).tolist():
            window_ids = np.flatnonzero(widths == width)
            num_shingles = self.words.shape[1] - width + 1
            hashes = combine_hashes(
                self.words[window_ids, i : i + num_shingles] for i in range(width)
            )
            yield width, window_ids, hashes, np.arange(num_shingles) <= lengths[
                window_ids, None
            ] - width


class Postings(NamedTuple):
    """Inverted index from sorted prefix shingle hashes (``keys``) to their windows and offsets."""

    width: int
    keys: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


class WindowIndex(NamedTuple):
    windows: Windows
    lengths: np.ndarray
    needed: np.ndarray
    postings: list[Postings]

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words``, match positions ``hit_words`` and sorted ``item_ids``."""
        encoded = self.windows.encode(texts)
        is_hit = np.zeros(len(encoded.codes), bool)
        num_items = max(len(self.windows.item_ids), 1)
        text_item_keys = np.zeros(0, np.int64)
        for postings in self.postings:
            for candidates in self._candidates(encoded, postings):
                text, start, window = self._verified(
                    encoded, postings.width, *candidates
                )
                is_hit[ranges(start, self.lengths[window])] = True
                for matched_text, item in self._items_of(text, window):
                    text_item_keys = np.union1d(
                        text_item_keys, matched_text * num_items + item
                    )

        hits = np.flatnonzero(is_hit)
        hit_bounds = np.searchsorted(hits, encoded.bounds)
        matched_text, item = np.divmod(text_item_keys, num_items)
        item_bounds = np.searchsorted(matched_text, np.arange(len(texts) + 1))
        columns = {
            "n_words": pa.array(np.diff(encoded.bounds)),
            "hit_words": to_list_array(
                hits - encoded.bounds[segment_ids(hit_bounds)], hit_bounds
            ),
            "item_ids": to_list_array(self.windows.item_ids.take(item), item_bounds),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _candidates(self, encoded: EncodedTexts, postings: Postings) -> Iterator[tuple]:
        """Probe the prefix index in bounded batches and apply the length and positional filters."""
        positions, keys = encoded.find(postings.width, postings.keys)
        texts = np.searchsorted(encoded.bounds, positions, "right") - 1
        fan_out = postings.bounds[keys + 1] - postings.bounds[keys]
        for batch in runs(fan_out, _CANDIDATE_BATCH_SIZE):
            posting = ranges(postings.bounds[keys[batch]], fan_out[batch])
            text = np.repeat(texts[batch], fan_out[batch])
            window = postings.windows[posting]
            start = (
                np.repeat(positions[batch], fan_out[batch]) - postings.offsets[posting]
            )
            # Once aligned on the shingle, the window must lie entirely within the text.
            max_offset = (
                encoded.bounds[text + 1] - encoded.bounds[text] - self.lengths[window]
            )
            offset = start - encoded.bounds[text]
            in_bounds = (max_offset >= 0) & (offset >= 0) & (offset <= max_offset)
            yield text[in_bounds], start[in_bounds], window[in_bounds]

    def _verified(
        self,
        encoded: EncodedTexts,
        width: int,
        text: np.ndarray,
        start: np.ndarray,
        window: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify candidates by comparing words, so hash collisions cannot cause false positives."""
        positions = start[:, None] + np.arange(self.windows.words.shape[1])
        word_matches = (
            encoded.codes.take(positions, mode="clip") == self.windows.words[window]
        )
        shingle_matches = np.lib.stride_tricks.sliding_window_view(
            word_matches, width, axis=1
        ).all(axis=2)
        is_contained = shingle_matches.sum(axis=1) >= self.needed[window]
        return text[is_contained], start[is_contained], window[is_contained]

    def _items_of(self, text: np.ndarray, window: np.ndarray) -> Iterator[tuple]:
        text, window = np.divmod(
            np.unique(text * len(self.lengths) + window), len(self.lengths)
        )
        starts = self.windows.item_bounds[window]
        counts = self.windows.item_bounds[window + 1] - starts
        for batch in runs(counts, _CANDIDATE_BATCH_SIZE):
            items = self.windows.items[ranges(starts[batch], counts[batch])]
            yield np.repeat(text[batch], counts[batch]), items


def build_item_windows(
    item_ids: pa.Array, texts: pa.Array, window_words: int
) -> Windows:
    """Build sliding windows of ``window_words`` words; a shorter item forms a single window."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    lengths = np.minimum(words.counts, window_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    row = segment_ids(bounds_from_lengths(counts))
    starts = ranges(words.bounds[:-1], counts)
    matrix = np.full((len(starts), window_words), _PADDING, np.int32)
    for offset in range(window_words):
        in_bounds = offset < lengths[row]
        matrix[in_bounds, offset] = words.codes[starts[in_bounds] + offset]
    row_bytes = matrix.view(f"V{matrix.itemsize * window_words}").ravel()
    _, unique_rows, window = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )

    unique_ids = item_ids.drop_null().unique().sort()
    item = pc.index_in(item_ids, unique_ids).fill_null(-1).to_numpy()[row]
    num_items = max(len(unique_ids), 1)
    window, item = np.divmod(
        np.unique((window * num_items + item)[item >= 0]), num_items
    )
    item_bounds = np.searchsorted(window, np.arange(len(unique_rows) + 1))
    return Windows(words.vocabulary, matrix[unique_rows], unique_ids, item, item_bounds)


def distinct_shingles(windows: Windows) -> dict[int, np.ndarray]:
    """Return the sorted distinct shingle hashes for each width."""
    return {
        width: np.unique(hashes[is_valid])
        for width, _, hashes, is_valid in windows.shingles()
    }


def build_index(
    windows: Windows, frequencies: dict[int, np.ndarray], min_containment: float
) -> WindowIndex:
    """Index windows by their rarest shingles; ``frequencies`` aligns with ``distinct_shingles``."""
    min_overlap = np.zeros(len(windows.words), np.int32)
    postings = []
    for width, window_ids, hashes, is_valid in windows.shingles():
        shingle_freqs = np.full(hashes.shape, np.inf)
        shingle_freqs[is_valid] = frequencies[width][
            np.unique(hashes[is_valid], return_inverse=True)[1]
        ]
        sizes = is_valid.sum(axis=1)
        min_overlap[window_ids] = np.maximum(np.ceil(min_containment * sizes - 1e-9), 1)
        prefix_lengths = sizes - min_overlap[window_ids] + 1

        row = segment_ids(bounds_from_lengths(prefix_lengths))
        offsets = np.argsort(shingle_freqs, axis=1, kind="stable")[
            row, ranges(0, prefix_lengths)
        ]
        order = np.argsort(hashes[row, offsets])
        row, offsets = row[order], offsets[order]
        keys = hashes[row, offsets]
        key_starts = np.flatnonzero(changes(keys))
        bounds = np.append(key_starts, len(keys))
        postings.append(
            Postings(width, keys[key_starts], bounds, window_ids[row], offsets)
        )
    return WindowIndex(windows, windows.lengths, min_overlap, postings)
