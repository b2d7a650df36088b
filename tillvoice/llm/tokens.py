"""Token counts and token ids for full texts.

Texts are split at boundaries that no token can cross, and the fragments are tokenized in batches
of similar byte size. This keeps tokenizer memory usage low regardless of text length, and repeated
fragments, which include most words, are encoded only once.
"""

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillvoice.llm.batches import (
    bytes_isin,
    slice_by_bytes,
    apply_text_udf,
    to_python_strings,
    to_string_array,
    to_utf8_buffer,
)
from tillvoice.llm.ragged import segment_sum, unpack_list_array
from tillvoice.llm.vocabularies import Vocabulary

_ENCODE_BATCH_BYTES = 64 << 10
_MAX_CACHE_BYTES = 12 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_LETTERS = bytes(byte for byte in _VISIBLE_ASCII if chr(byte).isalpha())
_PUNCTUATION = b".,:;!?\n"
# The second-to-last UTF-8 byte of all non-ASCII whitespace and of the SentencePiece word marker.
_UNICODE_SPACE_BYTES = b"\xc2\x80\x81\x96\x9a\xa0"

_PROBE_TEXTS = [
    "It's the  end, isn't it?\n\nYes:\tno; 3.14 e.g. U.S. a.b,c!  \r\n x ",
    "  Été à Köln. ΟΔΟΣ 日本語 です 😀 a\u0301 \u0301b\u00a0 c\u3000 ▁ d\n",
    ". and, so",
]


class FragmentEncoder:
    """Encodes texts fragment by fragment, with the same result as encoding them whole.

    A text is split before a space that follows a visible character (if ``at_spaces`` is set), and
    before any of ``marks`` that follows a letter. For tokenizers that treat the start of a text
    specially, later fragments are prefixed with ``anchor``, whose tokens are then dropped.
    """

    def __init__(
        self, vocabulary: Vocabulary, at_spaces: bool, marks: bytes, anchor: str
    ):
        self.vocabulary = vocabulary
        self.at_spaces = at_spaces
        self.marks = marks
        self.anchor = anchor
        self._anchor_tokens = vocabulary.lengths([anchor])[0]
        self._known_lengths = _Memory(pa.int64())
        self._known_ids = _Memory(_TOKEN_IDS_TYPE)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        fragments, bounds = self.split(texts)
        lengths = self._encode(fragments, bounds, self._lengths, self._known_lengths)
        return segment_sum(lengths.to_numpy(), bounds)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        fragments, bounds = self.split(texts)
        ids, id_bounds = unpack_list_array(
            self._encode(fragments, bounds, self._ids, self._known_ids)
        )
        return ids, id_bounds[bounds]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the non-empty fragments of all texts and the offsets delimiting each text."""
        data, text_bounds = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            bytes_isin(data, _LETTERS)[:-1] & bytes_isin(data, self.marks)[1:]
        )
        if self.at_spaces:
            byte_values = np.frombuffer(data, np.uint8)
            is_visible = bytes_isin(data, _VISIBLE_ASCII).copy()
            is_visible[1:] |= (byte_values[1:] >= 0x80) & ~bytes_isin(
                data, _UNICODE_SPACE_BYTES
            )[:-1]
            is_boundary[1:-1] |= is_visible[:-1] & (byte_values[1:] == ord(" "))
        is_boundary[text_bounds] = True
        fragment_bounds = np.flatnonzero(is_boundary)
        return to_string_array(data, fragment_bounds), np.searchsorted(
            fragment_bounds, text_bounds
        )

    def _encode(
        self,
        fragments: pa.Array,
        bounds: np.ndarray,
        encode: Callable,
        cache: "_Memory",
    ) -> pa.Array:
        """Apply ``encode`` to every fragment, reusing cached results."""

        def encode_anchored(batch: list[str]) -> pa.Array:
            return encode(
                [self.anchor + fragment for fragment in batch], self._anchor_tokens
            )

        dict_array = fragments.dictionary_encode()
        results = [cache.recall(dict_array.dictionary, encode_anchored)]
        indices = np.array(dict_array.indices)
        if self.anchor:
            text_starts = bounds[:-1][np.diff(bounds) > 0]
            indices[text_starts] = len(dict_array.dictionary) + np.arange(
                len(text_starts)
            )
            results += [
                encode(batch, 0)
                for batch in _batch_fragments(fragments.take(text_starts))
            ]
        return pa.concat_arrays(results).take(indices)

    def _lengths(self, batch: list[str], skip_tokens: int) -> pa.Array:
        return pa.array(
            np.array(self.vocabulary.lengths(batch), np.int64) - skip_tokens
        )

    def _ids(self, batch: list[str], skip_tokens: int) -> pa.Array:
        return pa.array(
            [ids[skip_tokens:] for ids in self.vocabulary.ids(batch)], _TOKEN_IDS_TYPE
        )


class _Memory:
    """Per-task cache of fragment results, cleared when its keys exceed ``_MAX_CACHE_BYTES``."""

    def __init__(self, result_type: pa.DataType):
        self._fragments = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def recall(
        self, distinct_fragments: pa.Array, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        if self._fragments.nbytes > _MAX_CACHE_BYTES:
            self._fragments, self._results = self._fragments[:0], self._results[:0]
        input_indices = (
            pc.index_in(self._fragments, distinct_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = distinct_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(len(misses))
        self._fragments = pa.concat_arrays([self._fragments, misses])
        self._results = pa.concat_arrays(
            [self._results, *map(compute, _batch_fragments(misses))]
        )
        return self._results.take(cache_indices)


def _batch_fragments(fragments: pa.Array) -> Iterator[list[str]]:
    return (
        to_python_strings(fragments[batch])
        for batch in slice_by_bytes(fragments, _ENCODE_BATCH_BYTES)
    )


def build_fragment_encoder(vocabulary: Vocabulary) -> FragmentEncoder:
    """Build the encoder with the finest splitting that leaves the tokenization unchanged.

    Each splitting strategy is validated on edge-case texts and on every vocabulary token it would
    split. If none passes, texts are encoded whole.
    """
    token_strings = pa.array(vocabulary.spellings())
    for marks, anchor in product((_PUNCTUATION, b""), ("", "a")):
        encoder = FragmentEncoder(vocabulary, True, marks, anchor)
        split_tokens = token_strings.filter(
            np.diff(encoder.split(token_strings)[1]) > 1
        )
        probes = _PROBE_TEXTS + to_python_strings(split_tokens)
        ids, bounds = encoder.ids(pa.array(probes))
        if [
            text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])
        ] == vocabulary.ids(probes):
            return encoder
    return FragmentEncoder(vocabulary, False, b"", "")


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text, excluding BOS and EOS tokens; 0 if null or empty.

    The tokenizer returns only lengths, and no shuffle is needed. Rows are counted independently,
    without deduplication. Special token literals follow the tokenizer library's default handling.
    """
    encoder = build_fragment_encoder(vocabulary)
    return apply_text_udf(lambda texts: pa.array(encoder.lengths(texts)), "long", text)
