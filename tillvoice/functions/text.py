"""Tokenization of review text.

The project uses three levels of tokenization, each a subset of the previous one:

* *tokens*: lowercased text split on each whitespace character, including empty strings;
* *terms*: tokens without stop words, used for feature hashing;
* *words*: non-empty terms, used for display.

Tokens and terms match the output of Spark ML's ``Tokenizer`` and ``StopWordsRemover``. Unlike
those stages, these expressions accept missing text and return null for it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillvoice.functions.stop_words import STOP_WORDS

TEXT_COLUMN = "review_str"

_WHITE_SPACE_CONTROLS = r"[\t\n\x0B\f\r]"
_MARKUP = r"</?[a-z]++ ?/?>"
_NEGATION = r"(?i)(?:\b(?:not|no|never)|n't)\s+"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_']+"


def has_text(text: Column | str = TEXT_COLUMN) -> Column:
    """Return true unless the text is null or empty, which CSV cannot distinguish. Never null."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def tokens(text: Column | str = TEXT_COLUMN) -> Column:
    """Lowercase and split on each ASCII whitespace character, dropping trailing empty tokens."""
    normalized = F.regexp_replace(F.lower(text), _WHITE_SPACE_CONTROLS, " ")
    return F.when(F.rlike(text, F.lit(r"\S")), F.split(F.rtrim(normalized), " ")).when(
        has_text(text), F.array().cast("array<string>")
    )


def terms(text: Column | str = TEXT_COLUMN) -> Column:
    """Return the tokens in their original order, excluding stop words."""
    return _remove_items(tokens(text), STOP_WORDS)


def words(text: Column | str = TEXT_COLUMN) -> Column:
    """Return the tokens in their original order, excluding stop words and empty strings."""
    return _remove_items(tokens(text), ["", *STOP_WORDS])


def tokenize_words(text: Column | str = TEXT_COLUMN) -> Column:
    """Extract alphanumeric words for the ML models, removing markup and stop words."""
    plain_text = F.regexp_replace(F.lower(text), _MARKUP, " ")
    return _remove_items(
        F.regexp_extract_all(plain_text, F.lit(_WORD_PATTERN), 0), STOP_WORDS
    )


def tokenize_with_negation(text: Column | str = TEXT_COLUMN) -> Column:
    """Like :func:`tokenize_words`, but join each negation to the next word, as in ``not_good``."""
    return tokenize_words(F.regexp_replace(text, _NEGATION, " not_"))


def _remove_items(items: Column, excluded: list[str]) -> Column:
    return F.filter(items, lambda item: ~item.isin(excluded))
