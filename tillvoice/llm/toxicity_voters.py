"""Lexicon and regex labeling functions that produce noisy toxicity labels."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillvoice.llm.batches import contains
from tillvoice.llm.words import NOT_ALPHANUMERIC, Words, split_words

# Common abusive terms in English, German, French and Spanish, one language per paragraph.
_INSULTS = """
    clown creep cretin dimwit dumbass fool halfwit idiot idiots imbecile jerk loser losers moron
    morons scum scumbag

    abschaum depp dummkopf trottel versager vollidiot

    abruti connard connasse crétin imbécile ordure

    escoria gilipollas idiota imbécil payaso pendejo
"""
_CONTEMPT = """
    brainless despicable disgusting dumb filthy garbage pathetic repulsive stupid trash vile
    worthless

    dämlich ekelhaft erbärmlich wertlos widerlich

    débile dégoûtant minable pitoyable stupide

    asqueroso basura estúpida estúpido patético
"""
_PROFANITY = """
    asshole bastard bitch bullshit fuck fucker fucking motherfucker shit wanker

    arschloch scheiße wichser

    enculé merde putain salope

    cabrón joder mierda puta
"""

# RE2 patterns, matched against the raw text.
PATTERNS = {
    "threat": r"(?i)\b(i|we)('ll| will| am going to| are going to) (kill|hurt|beat|destroy) you\b",
    "death_wish": r"(?i)\b(kill yourself|drop dead|hope you die|go to hell)\b",
    "dismissal": r"(?i)\b(shut up|get lost|nobody likes you|halt die klappe|ta gueule|cállate)",
    "name_calling": r"(?i)\byou('re| are) (such an?|nothing but|an? (total|complete|absolute))\b",
    "masked_swearing": r"(?i)\b(f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d1[o0]t|m0r[o0]n)",
    "shouting": r"([A-Z]{2,},? ){2}[A-Z]{2,}!",
}

# Non-ASCII spaces, quotes, dashes and other punctuation that would otherwise be part of a word.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Lexicon(NamedTuple):
    """A lowercase term list: ``words`` match exactly and ``stems`` match as prefixes."""

    name: str
    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()

    def covers(self, vocabulary: pa.Array) -> np.ndarray:
        is_match = pc.is_in(vocabulary, pa.array(self.words, vocabulary.type))
        stems = pa.array(self.stems, vocabulary.type)
        for length in set(map(len, self.stems)):
            is_match = pc.or_(
                is_match,
                pc.is_in(pc.utf8_slice_codeunits(vocabulary, 0, length), stems),
            )
        return is_match.to_numpy(zero_copy_only=False)


BUILT_IN_LEXICONS = (
    Lexicon("insults", tuple(_INSULTS.split())),
    Lexicon("contempt", tuple(_CONTEMPT.split())),
    Lexicon("profanity", tuple(_PROFANITY.split())),
)


class _VoteThreshold(NamedTuple):
    """Minimums a text must reach for a labeling function to vote toxic.

    ``different`` is the number of distinct matched terms, ``hits`` the total number of matches and
    ``share`` the fraction of words that match.
    """

    different: int = 1
    hits: int = 1
    share: float = 0.0


_PER_LEXICON_THRESHOLDS = {"one": _VoteThreshold(), "two": _VoteThreshold(different=2)}
_COMBINED_LEXICON_THRESHOLDS = _PER_LEXICON_THRESHOLDS | {
    "three": _VoteThreshold(different=3),
    "repeated": _VoteThreshold(different=2, hits=3),
    "dense": _VoteThreshold(different=2, share=0.01),
}


def labeling_function_names(lexicons: Sequence[Lexicon]) -> list[str]:
    """Return the column names of the vote matrix from ``apply_labeling_functions``."""
    names = [f"terms_{level}" for level in _COMBINED_LEXICON_THRESHOLDS]
    names += [
        f"{lexicon.name}_{level}"
        for lexicon in lexicons
        for level in _PER_LEXICON_THRESHOLDS
    ]
    return names + list(PATTERNS)


def split_lowercase_words(texts: pa.Array) -> Words:
    cleaned = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    return split_words(pc.utf8_lower(cleaned), NOT_ALPHANUMERIC)


def apply_labeling_functions(
    texts: pa.Array, words: Words, lexicons: Sequence[Lexicon]
) -> np.ndarray:
    """Return a vote matrix of shape (texts, labeling functions): true for toxic, false to abstain."""

    def compute_votes(
        is_term: np.ndarray, thresholds: dict[str, _VoteThreshold]
    ) -> list[np.ndarray]:
        hit_indices = np.flatnonzero(is_term[words.codes])
        rows = np.searchsorted(words.bounds, hit_indices, "right") - 1
        vocab_size = max(len(is_term), 1)
        hits = np.bincount(rows, minlength=len(texts))
        row_term_keys = np.unique(rows * vocab_size + words.codes[hit_indices])
        distinct_terms = np.bincount(row_term_keys // vocab_size, minlength=len(texts))
        return [
            (distinct_terms >= threshold.different)
            & (hits >= np.maximum(threshold.hits, threshold.share * words.counts))
            for threshold in thresholds.values()
        ]

    in_any_lexicon = np.zeros(len(words.vocabulary), bool)
    columns = []
    for lexicon in lexicons:
        is_term = lexicon.covers(words.vocabulary)
        in_any_lexicon |= is_term
        columns += compute_votes(is_term, _PER_LEXICON_THRESHOLDS)
    columns += [contains(texts, pattern) for pattern in PATTERNS.values()]
    return np.column_stack(
        compute_votes(in_any_lexicon, _COMBINED_LEXICON_THRESHOLDS) + columns
    )
