"""Helpers for finding, formatting and redacting text spans."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillvoice.llm.batches import contains, apply_text_udf, to_python_strings

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A scored match. Offsets are zero-based code point positions, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Scanner(NamedTuple):
    """A span search function, with an RE2 prefilter that matches every text containing a span.

    Most texts do not match ``trigger`` and are never converted to Python strings.
    """

    trigger: str
    search: Callable[[list[str]], list[list[Span]]]


def find_spans(text: Column | str, scanner: Scanner) -> Column:
    """Return an array of the spans in each text, empty if there are none."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        trigger_mask = contains(texts, scanner.trigger)
        results = iter(scanner.search(to_python_strings(texts.filter(trigger_mask))))
        return pa.array(
            [next(results) if matched else [] for matched in trigger_mask],
            _ARROW_SPANS_TYPE,
        )

    return apply_text_udf(scan_batch, _SPANS_TYPE, text)


def redact_spans(text: Column | str, scanner: Scanner, placeholder: str) -> Column:
    """Replace each span with ``placeholder``, which may contain ``{kind}``. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        trigger_mask = contains(texts, scanner.trigger)
        originals = to_python_strings(texts.filter(trigger_mask))
        redacted = [
            _replace_spans(original, spans, placeholder) if spans else None
            for original, spans in zip(originals, scanner.search(originals))
        ]
        indices = pa.array(np.cumsum(trigger_mask) - 1, mask=~trigger_mask)
        return pc.take(pa.array(redacted, pa.string()), indices)

    # The UDF returns null for unchanged texts, so only redacted texts are sent back to the JVM.
    return F.coalesce(apply_text_udf(redact_batch, "string", text), text)


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the order of ``kinds``."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def span_mask(length: int, spans: Iterable[Span]) -> np.ndarray:
    """Return a boolean mask of the text positions covered by any span."""
    mask = np.zeros(length, bool)
    for span in spans:
        mask[span.start : span.end] = True
    return mask


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _replace_spans(text: str, spans: list[Span], placeholder: str) -> str:
    """Replace spans with ``placeholder``. Overlapping spans are merged and use the first kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [
                text[cursor : span.start],
                placeholder.format(kind=span.kind.upper()),
            ]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
