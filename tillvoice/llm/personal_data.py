"""PII detection using regex matching, checksum validation and context-based scoring."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import regex
from pyspark.sql import Column

from tillvoice.llm.checksums import (
    IBAN_LENGTHS,
    is_card,
    is_french_social_security,
    is_iban,
    is_international_phone,
    is_ipv4,
    is_ipv6,
    is_spanish_identity,
    is_us_social_security,
)
from tillvoice.llm.spans import (
    Scanner,
    Span,
    span_mask,
    find_spans,
    sort_spans,
    redact_spans,
)

MIN_SCORE = 0.5

_CHARS_BEFORE, _CHARS_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.3
_WORD = regex.compile(r"\p{L}+")
# Context words that indicate a non-personal identifier, such as an order or serial number.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part serial sku tracking version".split()
)


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII.

    A ``pattern`` match that passes the ``confirm`` validator gets the initial ``score``, which is
    boosted if a ``context`` word appears nearby. Spans of a ``base`` kind are reported regardless
    of score. Every match must contain a match for ``trigger``, a cheap RE2-compatible prefilter.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    base: bool = False


def _build_iban_pattern() -> str:
    """Build the IBAN regex, allowing spaces only where a known country length bounds the match."""
    country_patterns = [
        f"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for country, length in IBAN_LENGTHS.items()
    ]
    return (
        rf"\b(?:{'|'.join(country_patterns)}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}})\b"
    )


# The lookbehinds in the first two patterns do not affect the results. They stop the regex engine
# from retrying at every character of a long run, which would take quadratic time.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))"
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=bool,
        score=0.85,
        context="contact contacto correo courriel email kontakt mail mailto write",
        base=True,
    ),
    Recognizer(
        kind="ip",
        trigger=r"[0-9]\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=is_ipv4,
        score=0.6,
        context="address adresse client dirección host ip login server",
        base=True,
    ),
    Recognizer(
        kind="card",
        trigger="[0-9][ -]?[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirm=is_card,
        score=0.65,
        context="amex card carte credit cvv karte kreditkarte mastercard tarjeta visa",
        base=True,
    ),
    Recognizer(
        kind="phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=is_international_phone,
        score=0.65,
        context="call fax mobile móvil phone tel telefon teléfono téléphone",
        base=True,
    ),
    Recognizer(
        kind="iban",
        trigger="[A-Z]{2}[0-9]{2}",
        pattern=_build_iban_pattern(),
        confirm=is_iban,
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
    ),
    # A card number next to an expiry date or another number is too long for the "card" recognizer.
    Recognizer(
        kind="grouped_card",
        trigger="[0-9]{4}",
        pattern=r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        confirm=is_card,
        score=0.5,
        context="card carte credit cvv karte kreditkarte mastercard tarjeta visa",
    ),
    Recognizer(
        kind="us_ssn",
        trigger="[0-9]-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=is_us_social_security,
        score=0.5,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="fr_nir",
        trigger="[0-9]{3}",
        pattern=r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        confirm=is_french_social_security,
        score=0.55,
        context="insee nir sécurité sociale vitale",
    ),
    Recognizer(
        kind="es_dni",
        trigger="[0-9]{8}",
        pattern=r"\b[0-9]{8}-?[A-Z]\b",
        confirm=is_spanish_identity,
        score=0.55,
        context="dni documento identidad nif",
    ),
    Recognizer(
        kind="ipv6",
        trigger=":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=is_ipv6,
        score=0.6,
        context="address adresse client dirección host ip ipv login server",
    ),
    Recognizer(
        kind="local_phone",
        trigger="[0-9]{2}",
        pattern=r"(?<![\w+.-])"
        r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})\b",
        confirm=bool,
        score=0.3,
        context="call fax mobile móvil phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        kind="birth_date",
        trigger="[0-9]{4}",
        pattern=r"\b(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
        r"|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2})\b",
        confirm=bool,
        score=0.2,
        context="birth birthday born dob geboren geburtsdatum nacimiento naissance née",
    ),
)

BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def find_pii_spans(
    text: Column | str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return an array of PII spans, each with ``kind``, ``start``, ``end`` and ``score``.

    Spans are sorted by start, then by recognizer. Matches of each kind are leftmost and
    non-overlapping, and a match that fails validation is not retried in a shorter form. Non-base
    spans must score at least ``min_score`` and must not be fully covered by spans from earlier
    recognizers. Rows are scanned independently, and null or empty text yields no spans.
    """
    return find_spans(text, build_pii_scanner(min_score, recognizers))


def redact_pii(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    return redact_spans(text, build_pii_scanner(min_score), "[{kind}]")


def build_pii_scanner(
    min_score: float = MIN_SCORE, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> Scanner:
    kinds = [recognizer.kind for recognizer in recognizers]
    compiled = [
        (r, regex.compile(r.trigger), regex.compile(r.pattern)) for r in recognizers
    ]

    def scan_text(text: str) -> list[Span]:
        spans = []
        for recognizer, trigger, pattern in compiled:
            matches = pattern.finditer(text) if trigger.search(text) else ()
            valid_ranges = (
                match.span() for match in matches if recognizer.confirm(match[0])
            )
            candidates = [
                _score_span(text, recognizer, start, end) for start, end in valid_ranges
            ]
            if candidates and not recognizer.base:
                covered = span_mask(len(text), spans)
                new_spans = (
                    span
                    for span in candidates
                    if not covered[span.start : span.end].all()
                )
                candidates = [span for span in new_spans if span.score >= min_score]
            spans += candidates
        return sort_spans(spans, kinds)

    trigger = "|".join(recognizer.trigger for recognizer in recognizers)
    return Scanner(trigger, lambda texts: [scan_text(text) for text in texts])


def _score_span(text: str, recognizer: Recognizer, start: int, end: int) -> Span:
    context = f"{text[max(0, start - _CHARS_BEFORE) : start]} {text[end : end + _CHARS_AFTER]}"
    context_words = set(_WORD.findall(context.lower()))
    score = recognizer.score
    score += 0 if context_words.isdisjoint(recognizer.context.split()) else _SUPPORT
    score -= 0 if context_words.isdisjoint(_NON_PII_CONTEXT_WORDS) else _DOUBT
    return Span(recognizer.kind, start, end, round(min(max(score, 0.0), 1.0), 2))
