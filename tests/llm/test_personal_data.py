"""Test PII detection against reference regexes and validators. All personal data is synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import collect_tuples
from tillvoice.llm.personal_data import (
    BASE_KINDS,
    build_pii_scanner,
    find_pii_spans,
    redact_pii,
)
from tillvoice.llm.spans import format_spans

SCANNER = build_pii_scanner()
TEXT_FRAGMENTS = [
    *"@.-+_ ()0a😀\n",
    "1.2",
    "255",
    "256",
    "b.c",
    "4111111111111111",
    "+49 30",
    "12345",
]


def find_reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in value if digit in "0123456789"]

    def is_luhn_valid(digits: list[int]) -> bool:
        weighted = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return sum(n - 9 * (n > 9) for n in weighted) % 10 == 0

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda v: max(map(int, v.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda v: 14 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda v: 10 <= len(extract_digits(v)) <= 15,
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end]) for span in SCANNER.search([text])[0]
    ]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_reference_patterns(text):
    (spans,) = SCANNER.search([text])
    assert [
        span[:3] for span in spans if span.kind in BASE_KINDS
    ] == find_reference_base_spans(text)
    assert re.search(SCANNER.trigger, text) or not spans


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("999.1.2.3.4 and 1.2.3.4.5", [("ip", "1.2.3.4")]),
        ("4111 1111 1111 1112", []),
        ("4111 1111 1111 1111 12 27", [("grouped_card", "4111 1111 1111 1111")]),
        (
            "to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to GB83 WEST 1234 5698 7654 32", []),
        ("12345678Z, not 12345678A", [("es_dni", "12345678Z")]),
        ("2 69 05 49 588 157 80", [("fr_nir", "2 69 05 49 588 157 80")]),
        ("078-05-1120, not 666-05-1120", [("us_ssn", "078-05-1120")]),
        ("part 078-05-1120", []),
        ("2001:db8::8a2e:370 at 12:30:45", [("ipv6", "2001:db8::8a2e:370")]),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("about (202) 555-0143", []),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("born 1980-02-03", [("birth_date", "1980-02-03")]),
        ("built 1980-02-03", []),
    ],
)
def test_matches_are_filtered_by_validators_and_context(text, expected):
    assert find_pii(text) == expected


def test_context_adjusts_base_span_score_without_dropping_span():
    spans_per_text = SCANNER.search(
        ["version 10.2.3.4", "at 10.2.3.4", "server 10.2.3.4"]
    )
    assert [span.score for (span,) in spans_per_text] == [0.3, 0.6, 0.95]


def test_long_repetitive_input_takes_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1", "1 ", "a.", "1:"):
        find_pii("@ 1.2 " + fragment * 100_000)
    assert find_pii("0" * 9000 + "1.2.3.4")[0][0] == "ip"
    assert time.process_time() - start_time < 20


def test_span_offsets_use_code_points_and_cover_long_text(spark):
    docs = documents(spark, ["😀é a@b.org +4111111111111111", LONG_TEXT + " 10.0.0.1"])
    end = len(LONG_TEXT) + 9
    assert collect_tuples(
        docs.select(find_pii_spans("text").alias("s")).select(format_spans("s"))
    ) == [
        ("email:3:10,card:12:28",),
        (f"ip:{end - 8}:{end}",),
    ]


def test_redaction_merges_overlapping_spans(spark):
    docs = documents(spark, ["nothing 12", "é me@10.0.0.1, 10.0.0.2.", None])
    redacted = collect_tuples(docs.select(redact_pii("text")))
    assert redacted == [("nothing 12",), ("é [EMAIL], [IP].",), (None,)]


def test_handles_edge_case_rows(odd_docs, no_docs):
    columns = "doc_id", find_pii_spans("text"), redact_pii("text")
    assert collect_tuples(odd_docs.select(*columns)) == [
        (doc_id, [], text) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert no_docs.select(*columns).isEmpty()
