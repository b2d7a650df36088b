"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillvoice.llm.batches import bytes_isin, to_string_array, to_utf8_buffer
from tillvoice.llm.ragged import bounds_from_lengths, ranges

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = np.array(
    [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)], np.uint64
)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Unlike codes, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, separators: bytes, lower: bool = False) -> Words:
    """Split texts into non-empty words on ASCII ``separators``; ``lower`` lowercases only A-Z."""
    words, bounds = split_words_flat(texts, separators, lower)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_words_flat(
    texts: pa.Array, separators: bytes, lower: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split like :func:`split_words`, returning a flat word array and per-text offsets."""
    data, text_bounds = to_utf8_buffer(texts)
    is_word_byte = ~bytes_isin(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    word_bytes = data.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    return to_string_array(word_bytes, bounds_from_lengths(lengths)), np.searchsorted(
        starts, text_bounds
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each non-empty string to 64 bits by summing the hashes of its 8-byte blocks."""
    data, bounds = to_utf8_buffer(strings)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = ends - starts
        blocks = uint64_view[starts] & _BYTE_MASKS[np.minimum(remaining, 8)]
        blocks += remaining.view(np.uint64) * _HASH_MULTIPLIER
        for shift, multiplier in _MIX_STEPS:
            blocks ^= blocks >> shift
            blocks *= multiplier
        return blocks

    hashes = hash_blocks(bounds[:-1], bounds[1:])
    long_rows = np.flatnonzero(np.diff(bounds) > 8)
    num_extra_blocks = (bounds[long_rows + 1] - bounds[long_rows] - 1) // 8
    block_rows = np.repeat(long_rows, num_extra_blocks)
    starts = bounds[block_rows] + 8 * ranges(1, num_extra_blocks)
    np.add.at(hashes, block_rows, hash_blocks(starts, bounds[block_rows + 1]))
    return hashes


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine the columns into one 64-bit hash per row, sensitive to column order and count."""
    combined = _HASH_MULTIPLIER
    for column in columns:
        combined = (column.astype(np.uint64, copy=False) ^ combined) * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` values starting at each position, zero-padding the end."""
    padded = np.concatenate(
        [values.astype(np.uint64, copy=False), np.zeros(width, np.uint64)]
    )
    return combine_hashes(
        padded[offset : offset + len(values)] for offset in range(width)
    )


def valid_ngram_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of start positions whose n-gram of ``width`` words stays within one text."""
    mask = np.ones(bounds[-1], bool)
    for offset in range(1, width):
        mask[bounds[bounds >= offset] - offset] = False
    return mask
