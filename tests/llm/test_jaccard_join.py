"""Test the prefix-tree join's links and connected components against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import LARGE_INPUT_SETTINGS, collect_multiset, create_df, settings
from tillvoice.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tillvoice.llm.prefix_tree import OrderedSets, build_tree, search_tree
from tillvoice.llm.shingle_sets import (
    keys_needed,
    generate_bucket_keys,
    build_shingle_sets,
)
from tillvoice.llm.trie_forest import TrieForest

THRESHOLDS = [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_components(
    texts: list[str], width: int, threshold: Fraction
) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    component_ids, link_counts = list(range(len(sets))), Counter()
    for left, right in combinations(range(len(sets)), 2):
        if meets_jaccard_threshold(sets[left], sets[right], threshold):
            link_counts.update((left, right))
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (i, len(sets[i]), component_ids[i], link_counts[i]) for i in range(len(sets))
    ]


def generate_near_duplicate_corpus(seed: int) -> list[str]:
    """Generate near-duplicate clusters and chains with shared passages, many near the threshold."""
    rng = random.Random(seed)
    shared_passage = words(rng, 30)
    texts = ["", "ab", "AB", "ab  ab", "É", "é"]
    for _ in range(25):
        cluster = [
            words(rng, rng.choice([2, 8, 40, 90])) + shared_passage * rng.randint(0, 1)
        ]
        for _ in range(rng.choice([0, 1, 3, 30])):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 2)):
                position = rng.randint(0, len(variant))
                variant[position : position + rng.randint(0, 3)] = words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@given(SETS_STRATEGY, SETS_STRATEGY, st.sampled_from(THRESHOLDS))
def test_tree_search_matches_brute_force(indexed_sets, probes, threshold):
    def to_ordered_sets(sets: list[set]) -> OrderedSets:
        return OrderedSets(
            [np.array(sorted(s)) for s in sets], np.array(list(map(len, sets)))
        )

    tree = build_tree(to_ordered_sets(indexed_sets))
    matches = search_tree(
        tree,
        to_ordered_sets(indexed_sets).sizes,
        to_ordered_sets(probes),
        10,
        threshold,
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, left in enumerate(indexed_sets)
        for probe_id, right in enumerate(probes)
        if meets_jaccard_threshold(left, right, threshold)
    ]


def test_sets_share_common_prefix_nodes():
    paths = [np.array(path) for path in ([1, 2, 3, 4], [1, 2, 5], [1, 2])]
    root = build_tree(OrderedSets(paths, np.array([4, 3, 2])))
    assert (root.label.tolist(), root.ending, root.longest_rest) == ([1, 2], [2], 2)
    assert sorted(child.label.tolist() for child in root.children) == [[3, 4], [5]]


@pytest.mark.parametrize("threshold", THRESHOLDS)
@pytest.mark.parametrize("seed", range(3))
def test_prefilter_never_prunes_linked_sets(seed, threshold):
    texts = generate_near_duplicate_corpus(seed)
    sets = build_shingle_sets(pa.array(texts), 3)
    keys, set_indices = map(np.concatenate, zip(*generate_bucket_keys(sets, threshold)))
    key_counts = Counter(keys)
    unique_keys_per_set = np.bincount(
        set_indices, [key_counts[key] == 1 for key in keys], len(texts)
    )
    is_pruned = unique_keys_per_set == keys_needed(sets.sizes, threshold)
    _, sizes, _, link_counts = np.array(brute_force_components(texts, 3, threshold)).T
    assert (sets.sizes == sizes).all() and not link_counts[is_pruned].any()
    assert is_pruned.any() or threshold < 0.5


@pytest.mark.parametrize(
    ("width", "threshold", "trie_shingles", "changed"),
    [(3, "0.9", 100_000, {}), (5, "0.8", 600, LARGE_INPUT_SETTINGS)],
    ids=["whole groups", "groups over many tries"],
)
def test_components_match_brute_force(spark, width, threshold, trie_shingles, changed):
    texts = generate_near_duplicate_corpus(width)
    expected = Counter(
        row[:3] for row in brute_force_components(texts, width, Fraction(threshold))
    )
    with settings(spark, changed):
        docs = documents(spark, texts)
        components_df = find_jaccard_components(
            docs, width, float(threshold), trie_shingles=trie_shingles
        )
        assert collect_multiset(components_df) == expected


def test_link_counts_match_brute_force_and_threshold_is_inclusive(spark):
    texts = generate_near_duplicate_corpus(7) + [
        " ".join("abcdefghijk"[:count]) for count in (8, 10, 11)
    ]
    expected = brute_force_components(texts, 1, Fraction(4, 5))
    assert [row[3] for row in expected[-3:]] == [1, 2, 1]
    components_df = find_jaccard_components(
        documents(spark, texts), 1, 0.8, count_links=True, trie_shingles=600
    )
    assert collect_multiset(components_df) == Counter(expected)


def test_large_near_duplicate_cluster_needs_few_trie_visits(spark):
    rng, num_sets = random.Random(0), 3000
    rows = [(i, 1, [*rng.sample(range(60), 59), 1000 + i]) for i in range(num_sets)]
    sets_df = create_df(spark, "set_id long, copies long, shingles array<long>", rows)
    forest = TrieForest(sets_df, Fraction(4, 5), trie_shingles=20_000)
    assert forest.likely_visits().count() <= 2 * num_sets
    assert forest.visits_between(
        sets_df.select("set_id", F.lit(0).alias("label"))
    ).isEmpty()


def test_large_input_plan_is_single_join_of_materialized_tables(spark, capsys):
    texts = ["a b c d e", "A b c d e", "a b c d e f", "x y", "x y", "z", ""]
    with settings(spark, LARGE_INPUT_SETTINGS):
        components_df = find_jaccard_components(documents(spark, texts), 1, 0.8)
        components_df.explain()
        plan = capsys.readouterr().out
        assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)
        assert collect_multiset(components_df) == Counter(
            row[:3] for row in brute_force_components(texts, 1, Fraction(4, 5))
        )


def test_handles_edge_case_rows(spark, odd_docs):
    duplicates_df = with_conflicting_columns(
        documents(spark, [(6, "ONE"), (7, LONG_TEXT + " more")])
    )
    deduplicated_df = drop_near_duplicates(odd_docs.union(duplicates_df))
    assert deduplicated_df.columns == odd_docs.columns
    expected = {*EDGE_CASE_ROWS, (7, LONG_TEXT + " more")} - {(2**63 - 1, LONG_TEXT)}
    assert collect_multiset(deduplicated_df["doc_id", "text"]) == Counter(expected)


def test_handles_empty_input(no_docs):
    assert find_jaccard_components(no_docs).isEmpty()
