"""Test that sequences are densely packed, have no gaps and round-trip to their source documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.llm.test_tokens import whole_text_encoder
from tests.support import collect_multiset, collect_tuples
from tillvoice.llm.best_two_fit import best_two_fit
from tillvoice.llm.packing import (
    assemble_sequences,
    pack_pieces,
    build_packing_manifest,
    tokenize_and_chunk,
)
from tillvoice.llm.vocabularies import load_vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"


def pack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, bin_count in plan
        for _ in range(bin_count)
    ]


def count_gapless_sequences(packed_df, capacity: int) -> int:
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity and sorted(token_counts) == list(
        range(len(token_counts))
    )
    return len(token_counts)


def test_swapping_smallest_chunk_for_pair_uses_fewer_bins_than_greedy():
    assert pack_bins([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@given(st.lists(st.integers(1, 30), max_size=80))
def test_every_chunk_is_packed_exactly_once(lengths):
    bins = pack_bins(lengths, 30)
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert all(0 < sum(chunk_lengths) <= 30 for chunk_lengths in bins)


def test_plan_for_trillion_chunks_is_compact_and_near_optimal():
    histogram = {
        length: int(2e9 * math.exp(-length / 500)) for length in range(1, 2049)
    }
    plan = list(best_two_fit(histogram, 2048))
    min_bins = sum(length * count for length, count in histogram.items()) / 2048
    assert (
        len(plan) < 3 * 2048
        and sum(bin_count for _, bin_count in plan) < 1.0001 * min_bins
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    texts = [prose(rng, rng.choice([10, 10, 20, 90])) for _ in range(60)] + [
        " a" * 63,
        " a" * 64,
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), load_vocabulary(VOCABULARY_FILE), end_id=0, capacity=64
    )
    packed_df = pack_pieces(chunks_df, 64)
    count_gapless_sequences(packed_df, 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        token_ids = np.frombuffer(sequence.token_ids, "<u4")
        tokens_by_doc[row.doc_id] += token_ids[
            row.offset : row.offset + row.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: whole_text_encoder(VOCABULARY_FILE)(text) + [0]
        for doc_id, text in enumerate(texts)
    }


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, either_plan):
    length = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50 + 1)
    chunks_df = (
        spark.range(6000)
        .select("id", F.lit(0), length)
        .toDF("doc_id", "piece", "length")
    )
    packed_df = pack_pieces(
        chunks_df.withColumns({"rank": F.lit("x"), "offset": F.lit(-1)}), 100
    )
    total_tokens = chunks_df.agg(F.sum("length")).first()[0]
    assert count_gapless_sequences(packed_df, 100) <= 1.01 * total_tokens / 100
    assert collect_multiset(packed_df.drop("rank")) == collect_multiset(
        pack_pieces(chunks_df.repartition(3), 100)
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    manifest_df = build_packing_manifest(
        odd_docs, load_vocabulary(VOCABULARY_FILE), end_id=0
    )
    count_gapless_sequences(manifest_df, 2048)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = np.array(
            whole_text_encoder(VOCABULARY_FILE)(text or "") + [0], "<u4"
        )
        chunks = np.split(
            token_ids, range((len(token_ids) - 1) % 2048 + 1, len(token_ids), 2048)
        )
        expected.update(
            (doc_id, i, len(chunk), zlib.crc32(chunk.tobytes()))
            for i, chunk in enumerate(chunks)
        )
    assert (
        collect_multiset(manifest_df["doc_id", "piece", "length", "ids_crc32"])
        == expected
    )
    assert build_packing_manifest(
        no_docs, load_vocabulary(VOCABULARY_FILE), end_id=0
    ).isEmpty()


@pytest.mark.parametrize("length", [0, 11, "NULL"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, int({length}) AS length"), 10
        )
