"""Extract the main text of a web page as its maximum-scoring contiguous token sequence.

See Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation", WWW 2009. Each word is scored by the probability that its token kind is content, and
each tag by the corresponding log probability. Words therefore raise the score and tags lower it,
with a small penalty for tags common inside an article and a large one for tags around it.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import (
    map_batches,
    apply_text_udf,
    to_python_strings,
    sanitize_text,
)
from tillvoice.llm.html_tokens import BLOCKS, LINK_TEXT, TEXT, Token, tokenize_html

# Token location: inside or outside the highest-priority content element, or anywhere if the page
# has no such element.
_INSIDE = "inside"
_OUTSIDE = "outside"
_ANYWHERE = "anywhere"

# Tags that are common in body text.
_PROSE_TAGS = frozenset(
    """abbr b blockquote br cite code em h1 h2 h3 h4 h5 h6 i mark p pre q s small span strong sub
    sup u""".split()
)
# List and table tags. Menus also use them, but can be distinguished by their links.
_LIST_AND_TABLE_TAGS = frozenset(
    "caption dd dl dt li ol table tbody td tfoot th thead tr ul".split()
)
# All other tag names share one weight, which limits the model to a few hundred weights.
_OTHER = "#other"
_KNOWN_NAMES = BLOCKS | _PROSE_TAGS | {TEXT, LINK_TEXT, "a", "img", _OTHER}

_COUNTS_SCHEMA = pa.schema(
    {
        "place": pa.string(),
        "is_furniture": pa.bool_(),
        "name": pa.string(),
        "in_content": pa.bool_(),
        "tokens": pa.int64(),
    }
)


class TokenKind(NamedTuple):
    place: str
    is_furniture: bool
    name: str


Weights = dict[TokenKind, float]


def train_weights(pages: DataFrame, region: tuple[str, str] | None = None) -> Weights:
    """Learn a weight for each token kind from all labelled pages in the ``html`` column.

    ``region`` names the two columns holding the start and end offsets of a page's content. If it is
    omitted or an offset is null, an article or main element serves as the label, and pages without
    one are skipped. Unseen token kinds keep their prior weight, so empty input returns the priors.
    """
    start, end = [F.col(name) for name in region] if region else [F.lit(None)] * 2
    labelled_pages = pages.select(
        sanitize_text("html"), start.cast("long"), end.cast("long")
    )
    partial_counts = map_batches(
        labelled_pages.toDF("text", "start", "end"),
        _count_tokens,
        "place string, is_furniture boolean, name string, in_content boolean, tokens long",
    )
    total_counts = Counter()
    content_counts = Counter()
    for row in (
        partial_counts.groupBy(_COUNTS_SCHEMA.names[:-1])
        .agg(F.sum("tokens").alias("tokens"))
        .collect()
    ):
        for location in {row.place, _ANYWHERE}:
            total_counts[location, row.is_furniture, row.name] += row.tokens
            content_counts[location, row.is_furniture, row.name] += (
                row.tokens * row.in_content
            )
    return weights_from_counts(total_counts, content_counts)


def weights_from_counts(total_counts: Counter, content_counts: Counter) -> Weights:
    weights = {}
    for location in (_INSIDE, _OUTSIDE, _ANYWHERE):
        for is_boilerplate in (False, True):
            for name in _KNOWN_NAMES:
                kind = TokenKind(location, is_boilerplate, name)
                probability = (content_counts[kind] + 10 * _content_prior(kind)) / (
                    total_counts[kind] + 10
                )
                weights[kind] = (
                    probability if name in (TEXT, LINK_TEXT) else math.log(probability)
                )
    return weights


def extract_main_text(html: Column | str, weights: Weights) -> Column:
    """Extract the text of the page's highest-scoring region, excluding any boilerplate within it.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Ties go to the first region. Rows are processed independently,
    and a page that is null, empty or entirely boilerplate produces an empty string.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, weights) for page in to_python_strings(pages)],
            pa.string(),
        )

    return apply_text_udf(extract_batch, "string", html)


def extract_page_text(html: str, weights: Weights) -> str:
    tokens = tokenize_html(html)
    scores = (
        weights[kind] * _token_size(token)
        for token, kind in zip(tokens, _classify_tokens(tokens))
    )
    blocks = [[]]
    for token in tokens[find_max_subarray(scores)]:
        if token.name in BLOCKS:
            blocks.append([])
        elif not token.is_furniture:
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the largest positive sum, using Kadane's algorithm."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = running_sum
    return best_slice


def _content_prior(kind: TokenKind) -> float:
    """Return the prior probability that a token of this kind is content."""
    if kind.place == _INSIDE:
        return 0.99
    if kind.place == _OUTSIDE or kind.is_furniture:
        return 0.01
    if kind.name == TEXT or kind.name in _PROSE_TAGS:
        return 0.8
    if kind.name in _LIST_AND_TABLE_TAGS:
        return 0.7
    return 0.3 if kind.name in (LINK_TEXT, "a", "img") else 0.05


def _token_size(token: Token) -> int:
    return token.n_words if token.name in (TEXT, LINK_TEXT) else 1


def _get_priority_text_tokens(tokens: list[Token]) -> list[Token]:
    """Return the text tokens inside the page's highest-priority content elements.

    An element containing only links is a teaser for another page, so its priority is ignored.
    """
    text_tokens = [
        token
        for token in tokens
        if token.n_words and token.claim and not token.is_furniture
    ]
    max_priority = max(
        (token.claim for token in text_tokens if token.name == TEXT), default=0
    )
    return [token for token in text_tokens if token.claim == max_priority]


def _classify_tokens(tokens: list[Token]) -> Iterator[tuple[str, bool, str]]:
    priority_tokens = _get_priority_text_tokens(tokens)
    max_priority = priority_tokens[0].claim if priority_tokens else 0
    for token in tokens:
        location = (
            _ANYWHERE
            if not max_priority
            else _INSIDE if token.claim >= max_priority else _OUTSIDE
        )
        yield location, token.is_furniture, (
            token.name if token.name in _KNOWN_NAMES else _OTHER
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        regions = zip(batch["start"].to_pylist(), batch["end"].to_pylist())
        for html, (start, end) in zip(to_python_strings(batch["text"]), regions):
            tokens = tokenize_html(html)
            if start is None or end is None:
                if not (priority_tokens := _get_priority_text_tokens(tokens)):
                    continue
                start = priority_tokens[0].start
                end = priority_tokens[-1].start + 1
            for token, kind in zip(tokens, _classify_tokens(tokens)):
                counts[*kind, start <= token.start < end] += _token_size(token)
    rows = [
        dict(zip(_COUNTS_SCHEMA.names, (*key, token_count)))
        for key, token_count in counts.items()
    ]
    yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)
