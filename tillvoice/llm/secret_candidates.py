"""Regex-based detection of candidate secrets in text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from tillvoice.llm.char_network import CHARS_AFTER, CHARS_BEFORE, Excerpt


class _Rule(NamedTuple):
    """A match is a candidate if its ``value`` group has at least ``min_length`` characters."""

    pattern: re.Pattern
    min_length: int


def _compile_rule(pattern: str, min_length: int) -> _Rule:
    return _Rule(re.compile(pattern, re.ASCII), min_length)


# Base rule matches are always reported, regardless of the model score. The span of an assignment
# includes its keyword.
_BASE_RULES = {
    "assign": _compile_rule(
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": _compile_rule(r"(?P<value>AKIA[A-Z0-9]+)", 18),
    "hex": _compile_rule(r"(?P<value>[0-9a-f]{16,})", 16),
}
# Open rule matches are reported only if the model accepts them: a password in a URL, the value of
# any setting, or a long unbroken string containing a digit or a case change.
_OPEN_RULES = {
    "url_password": _compile_rule(r"://[^\s:/@]++:(?P<value>[^\s/@]++)@", 4),
    "setting": _compile_rule(
        r"""[:=](?<=[\w"' ].)(?!//) *+["']?(?P<value>[!#-&*+\--:=?-Z^_a-z~]++)""", 8
    ),
    "opaque": _compile_rule(
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))"
        r"(?P<value>[\w+/-]++(?:\.[\w+/-]{8,}+)*+={0,2})",
        20,
    ),
}

BASE_KINDS = tuple(_BASE_RULES)
OPEN_KINDS = tuple(_OPEN_RULES)

# RE2 prefilter that matches every text containing a candidate.
TRIGGER_PATTERN = "[0-9:=]|[a-z][A-Z]|[a-f]{16}|AKIA"


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    excerpt: Excerpt


def find_secret_candidates(text: str) -> list[Candidate]:
    """Return all base rule matches, plus open rule matches not fully covered by earlier candidates.

    If several open rules match at the same offset, only the first (most specific) is used.
    """
    open_by_start = {}
    for candidate in _match_rules(text, _OPEN_RULES, span_group="value"):
        open_by_start.setdefault(candidate.start, candidate)

    candidates, covered = [], bytearray(len(text))
    for candidate in (
        *_match_rules(text, _BASE_RULES, span_group=0),
        *open_by_start.values(),
    ):
        kind, start, end, _ = candidate
        if kind in BASE_KINDS or covered.find(0, start, end) >= 0:
            candidates.append(candidate)
            covered[start:end] = b"\1" * (end - start)
    return candidates


def _match_rules(
    text: str, rules: dict[str, _Rule], span_group: int | str
) -> Iterator[Candidate]:
    for kind, rule in rules.items():
        for match in rule.pattern.finditer(text):
            start, end = match.span("value")
            if end - start >= rule.min_length:
                before = text[max(0, start - CHARS_BEFORE) : start]
                excerpt = Excerpt(before, match["value"], text[end : end + CHARS_AFTER])
                yield Candidate(kind, *match.span(span_group), excerpt)
