"""Character, word and line statistics used to assess text quality.

Words are split on ASCII whitespace and lines on line feeds. Both are compared by exact match, and
blank lines are ignored. Characters are counted as Unicode code points.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillvoice.llm.batches import contains, apply_text_udf, to_utf8_buffer
from tillvoice.llm.ragged import (
    bounds_from_lengths,
    changes,
    segment_max,
    segment_ids,
    segment_sum,
)
from tillvoice.llm.words import WHITE_SPACE, Words, split_words

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines equal to an earlier one",
    "n_repeat_words": "words within a run of three that occurs more than once",
    "n_letters": "letters and their accents",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_punctuation": "punctuation marks",
    "n_garbled": "control, private-use and replacement characters",
    "n_distinct_words": "different words",
    "n_letter_words": "words with a letter",
    "n_stutters": "words equal to the one before",
    "top_word_count": "occurrences of the commonest word",
    "longest_word": "characters of the longest word",
    "n_lines": "lines",
    "dup_line_chars": "characters of the lines that equal an earlier one",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

_SPACE, _SYMBOL, _CAPITAL, _OTHER_LETTER, _DIGIT, _PUNCTUATION, _GARBLED, _REST = range(
    8
)
_BY_CATEGORY = {"Lu": _CAPITAL, "Cc": _GARBLED, "Co": _GARBLED}
_BY_MAJOR_CATEGORY = {
    "L": _OTHER_LETTER,
    "M": _OTHER_LETTER,
    "N": _DIGIT,
    "P": _PUNCTUATION,
}


def measure_text(text: Column | str) -> Column:
    """Return a struct of all ``MEASUREMENTS`` for the full text. Null or empty text yields zeros."""

    def measure_batch(texts: pa.Array) -> pa.Array:
        counts = measure(texts)
        return pa.StructArray.from_arrays(list(counts.values()), list(counts))

    return apply_text_udf(
        measure_batch, ", ".join(f"{name} long" for name in MEASUREMENTS), text
    )


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = _count_characters(texts) | _count_words(texts) | _count_lines(texts)
    return {name: counts[name].astype(np.int64) for name in MEASUREMENTS}


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points = np.frombuffer(
        to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    char_classes = np.zeros(0x110000, np.uint8)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    char_classes[distinct_points] = [
        _classify_character(chr(point)) for point in distinct_points
    ]

    num_classes = _REST + 1
    bin_ids = (
        segment_ids(bounds_from_lengths(pc.utf8_length(texts).to_numpy())) * num_classes
        + char_classes[code_points]
    )
    counts = (
        np.bincount(bin_ids, minlength=len(texts) * num_classes)
        .reshape(-1, num_classes)
        .T
    )
    return {
        "word_chars": counts.sum(axis=0) - counts[_SPACE],
        "n_symbols": counts[_SYMBOL],
        "n_letters": counts[_CAPITAL] + counts[_OTHER_LETTER],
        "n_capitals": counts[_CAPITAL],
        "n_digits": counts[_DIGIT],
        "n_punctuation": counts[_PUNCTUATION],
        "n_garbled": counts[_GARBLED],
    }


def _classify_character(character: str) -> int:
    if character in WHITE_SPACE.decode():
        return _SPACE
    if character in "#*$%&|<>":
        return _SYMBOL
    if character == "\N{REPLACEMENT CHARACTER}":
        return _GARBLED
    category = unicodedata.category(character)
    return _BY_CATEGORY.get(category, _BY_MAJOR_CATEGORY.get(category[0], _REST))


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts, WHITE_SPACE)
    word_codes = _encode_words_per_text(words)
    # Codes are never shared between texts, so a trigram that spans texts cannot be a duplicate.
    bigram_codes = _number(word_codes[:-1] * len(word_codes) + word_codes[1:])
    trigram_codes = _number(bigram_codes[:-1] * len(word_codes) + word_codes[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    in_repeated_trigram = np.zeros(len(word_codes), bool)
    for offset in range(3):
        in_repeated_trigram[repeat_starts + offset] = True

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    return {
        "n_words": words.counts,
        "n_repeat_words": segment_sum(in_repeated_trigram, words.bounds),
        "n_distinct_words": segment_sum(_is_first_occurrence(word_codes), words.bounds),
        "n_letter_words": segment_sum(
            contains(words.vocabulary, r"\pL")[words.codes], words.bounds
        ),
        "n_stutters": segment_sum(~changes(word_codes), words.bounds),
        "top_word_count": segment_max(
            np.bincount(word_codes)[word_codes], words.bounds
        ),
        "longest_word": segment_max(lengths[words.codes], words.bounds),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = split_words(texts, b"\n")

    def match_lines(pattern: str) -> np.ndarray:
        return contains(lines.vocabulary, pattern)[lines.codes]

    has_word = match_lines(r"[^\x20\x09-\x0D]")
    is_duplicate = has_word & ~_is_first_occurrence(_encode_words_per_text(lines))
    lengths = pc.utf8_length(lines.vocabulary).to_numpy()[lines.codes]
    return {
        "n_lines": segment_sum(has_word, lines.bounds),
        "n_dup_lines": segment_sum(is_duplicate, lines.bounds),
        "dup_line_chars": segment_sum(lengths * is_duplicate, lines.bounds),
        "n_bullet_lines": segment_sum(match_lines(r"^\s*[-*•‣▪◦]\s"), lines.bounds),
        "n_ellipsis_lines": segment_sum(match_lines(r"(\.\.\.|…)\s*$"), lines.bounds),
    }


def _encode_words_per_text(words: Words) -> np.ndarray:
    """Assign an integer code to each distinct (text, word) pair."""
    return _number(segment_ids(words.bounds) * len(words.vocabulary) + words.codes)


def _number(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode the values, assigning codes in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return changes(np.maximum.accumulate(codes))
