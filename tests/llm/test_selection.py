"""Tests for training label selection, hash sampling and joins by ID."""

import zlib

import pytest

from tests.llm.corpus import documents
from tests.support import collect_multiset, create_df, collect_tuples
from tillvoice.llm.selection import sample_by_hash, join_by_id, get_training_labels


def test_training_excludes_held_out_null_and_conflicting_labels(spark):
    training_ids = [
        doc_id for doc_id in range(30) if zlib.crc32(str(doc_id).encode()) % 5
    ]
    rows = [(doc_id, 1) for doc_id in range(30)] * 2 + [
        (training_ids[0], 0),
        (training_ids[1], None),
        (None, 1),
    ]
    labels_df = get_training_labels(
        create_df(spark, "doc_id long, toxic int", rows), "toxic"
    )
    assert sorted(collect_tuples(labels_df)) == [
        (doc_id, 1) for doc_id in training_ids[1:]
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_multiset(sample_by_hash(spark.range(0, 5000, 1, n), 100, "id"))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 100
    assert sample_by_hash(spark.range(30), 100, "id").count() == 30


@pytest.mark.parametrize("broadcast_ids", [0, 10], ids=["shuffled", "broadcast"])
def test_shuffle_and_broadcast_joins_are_null_safe(spark, either_plan, broadcast_ids):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    labels_df = create_df(spark, "doc_id long, label int", [(1, 7), (None, 8)])
    joined_df = join_by_id(docs_df, labels_df, "inner", broadcast_ids)
    assert collect_multiset(joined_df) == {(1, "a", 7): 1, (None, "c", 8): 1}
    assert collect_tuples(
        join_by_id(docs_df, labels_df, "left_anti", broadcast_ids)
    ) == [(2, "b")]
