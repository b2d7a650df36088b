"""Test the prefix-filtered join against a brute-force match of every window at every position."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, REPEATED_TEXT, documents
from tests.support import collect_multiset, create_df, collect_tuples
from tillvoice.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tillvoice.llm.window_index import (
    build_index,
    distinct_shingles,
    build_item_windows,
)

TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "A,", "b ", "É ", "é_", "7", " "]), max_size=14
).map("".join)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(
    text: str | None, items: list[tuple], window_size: int, containment: float = 1.0
) -> tuple:
    doc_words = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        length = min(window_size, len(item_words))
        width = min(3, length)
        shingle_offsets = range(length - width + 1)
        for item_start in range(len(item_words) - length + 1 if length else 0):
            for doc_start in range(len(doc_words) - length + 1):
                match_count = sum(
                    item_words[item_start + i : item_start + i + width]
                    == doc_words[doc_start + i : doc_start + i + width]
                    for i in shingle_offsets
                )
                if match_count >= math.ceil(containment * len(shingle_offsets)):
                    matched_positions.update(range(doc_start, doc_start + length))
                    matched_ids.update([] if item_id is None else [str(item_id)])
    return len(doc_words), sorted(matched_positions), sorted(matched_ids)


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", items)


@settings(max_examples=300)
@given(
    st.lists(TEXT_STRATEGY, min_size=1, max_size=6),
    st.lists(st.tuples(st.sampled_from(["9", "10", None]), TEXT_STRATEGY), max_size=4),
    st.sampled_from([1, 2, 4, 6]),
    st.sampled_from([1.0, 0.5]),
)
def test_index_matches_brute_force_for_any_shingle_order(
    texts, items, window_size, containment
):
    item_ids, item_texts = (
        pa.array([item[i] for item in items], pa.string()) for i in (0, 1)
    )
    windows = build_item_windows(item_ids, item_texts, window_size)
    frequencies = {
        width: keys % 5 for width, keys in distinct_shingles(windows).items()
    }
    actual = (
        build_index(windows, frequencies, containment)
        .search(pa.array(texts))
        .to_pylist()
    )
    expected = [
        brute_force_overlap(text, items, window_size, containment) for text in texts
    ]
    assert [tuple(row.values()) for row in actual] == expected


def test_window_is_indexed_only_by_rarest_shingle():
    windows = build_item_windows(
        pa.array(["1"]), pa.array(["one of the blue whales"]), 10
    )
    keys = distinct_shingles(windows)[3]
    key_indices = windows.encode(pa.array(["one of the blue", "one of the"])).find(
        3, keys
    )[1]
    (postings,) = build_index(
        windows, {3: np.bincount(key_indices, minlength=3)}, 1.0
    ).postings
    assert postings.offsets.tolist() == [2]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 100], ids=["one block", "several blocks"]
)
def test_join_matches_brute_force(spark, block_bytes):
    rng = random.Random(0)

    def generate_text(max_words: int) -> str:
        return " ".join(rng.choices("abC", k=rng.randint(0, max_words)))

    items = [(i % 11, generate_text(12)) for i in range(14)] + [
        (None, "x y"),
        (3, None),
        (4, "?!"),
    ]
    texts = [generate_text(40) for _ in range(80)] + ["X-Y", None]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), create_benchmark_df(spark, items), 6, 1, block_bytes
    )
    expected = [(doc_id, *brute_force_overlap(text, items, 6)) for doc_id, text in rows]
    assert Counter(map(repr, collect_tuples(overlap_df))) == Counter(
        map(repr, expected)
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    benchmark_df = create_benchmark_df(
        spark, [(1, REPEATED_TEXT), (2, LONG_TEXT[-200:])]
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    expected = [
        row for row in EDGE_CASE_ROWS if row[1] not in (REPEATED_TEXT, LONG_TEXT)
    ]
    assert collect_multiset(clean_df["doc_id", "text"]) == Counter(expected)
    assert drop_contaminated(odd_docs, create_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert compute_benchmark_overlap(no_docs, benchmark_df).isEmpty()
