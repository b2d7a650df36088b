"""Tests that basket analyses match brute force regardless of basket and product partitioning."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    line,
    create_purchases_df,
    collect_tuples,
    get_max_stage_tasks,
)
from tillvoice import sizing
from tillvoice.operators import products
from tillvoice.operators.baskets import Baskets
from tillvoice.operators.cooccurrence import packed_pairs


def generate_baskets() -> list[set[str]]:
    rng = random.Random(7)
    codes = [f"p{number:03}" for number in range(160)]
    small_baskets = [set(rng.sample(codes[:30], rng.randint(1, 4))) for _ in range(120)]
    bulk_baskets = [set(rng.sample(codes, rng.randint(15, 45))) for _ in range(7)]
    return small_baskets + bulk_baskets


BASKETS = generate_baskets()
ITEM_COUNTS = Counter(code for basket in BASKETS for code in basket)
PAIR_COUNTS = Counter(pair for basket in BASKETS for pair in permutations(basket, 2))


@pytest.fixture(
    scope="module",
    params=[(512, 10**6), (512, 50), (6, 10**6), (2, 60)],
    ids=[
        "all ordinary",
        "ordinary in many cells",
        "some bulk",
        "much bulk in many cells",
    ],
)
def baskets(request, spark):
    lines = [
        line(invoice=str(n), code=code)
        for n, codes in enumerate(BASKETS)
        for code in codes
    ]
    ignored_lines = [
        line(invoice=None),
        line(code=None, invoice="x"),
        line(quantity=-1, invoice="y"),
    ]
    return Baskets.of(
        create_purchases_df(spark, lines + lines[:50] + ignored_lines), *request.param
    )


def test_bought_together_matches_brute_force(baskets, either_plan):
    expected = []
    for code in ITEM_COUNTS:
        ranked = sorted(
            (-count, right)
            for (left, right), count in PAIR_COUNTS.items()
            if left == code
        )
        for rank, (neg_count, other_code) in enumerate(ranked[:5], start=1):
            lift = (
                -neg_count
                * len(BASKETS)
                / (ITEM_COUNTS[code] * ITEM_COUNTS[other_code])
            )
            expected.append((code, rank, other_code, -neg_count, lift))
    assert_same_rows(collect_tuples(products.bought_together(baskets)), expected)


@pytest.mark.parametrize(("min_shared", "min_percent"), [(3, 5), (2, 70)])
def test_product_families_match_brute_force(baskets, min_shared, min_percent):
    components = {code: {code} for code in ITEM_COUNTS}
    for (left, right), count in PAIR_COUNTS.items():
        if count >= min_shared and 100 * count >= min_percent * max(
            ITEM_COUNTS[left], ITEM_COUNTS[right]
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    expected = [
        (code, min(members), len(members)) for code, members in components.items()
    ]
    assert_same_rows(
        collect_tuples(products.product_families(baskets, min_shared, min_percent)),
        expected,
    )


def test_frequent_itemsets_match_brute_force(baskets):
    pruned_baskets = [
        sorted(code for code in basket if ITEM_COUNTS[code] >= 3) for basket in BASKETS
    ]
    itemsets = {
        itemset
        for basket_triple in combinations(pruned_baskets, 3)
        for shared_items in [sorted(set.intersection(*map(set, basket_triple)))]
        for size in range(2, len(shared_items) + 1)
        for itemset in combinations(shared_items, size)
    }
    counts = {
        itemset: sum(basket >= set(itemset) for basket in BASKETS)
        for itemset in itemsets
    }
    expected = [
        ("|".join(itemset), len(itemset), n, n / len(BASKETS))
        for itemset, n in counts.items()
    ]
    assert max(map(len, itemsets)) >= 4
    result_df = products.frequent_sets(
        baskets, min_baskets=2, min_support=Fraction(2, 100)
    )
    assert_same_rows(collect_tuples(result_df), expected)


def test_bulk_baskets_avoid_materializing_billions_of_pairs(spark):
    purchases_df = spark.range(2_000_000).select(
        (F.col("id") % 40).cast("string").alias("invoice_number"),
        F.format_string("%06d", F.floor(F.col("id") / 40)).alias("stock_code"),
        F.lit(1).alias("quantity"),
    )
    baskets = Baskets.of(purchases_df)
    copurchases_df = products.bought_together(baskets, k=2).filter(
        "stock_code IN ('000001', '049999')"
    )
    assert sorted(collect_tuples(copurchases_df)) == [
        ("000001", 1, "000000", 40, 1.0),
        ("000001", 2, "000002", 40, 1.0),
        ("049999", 1, "000000", 40, 1.0),
        ("049999", 2, "000001", 40, 1.0),
    ]
    families_df = products.product_families(baskets).drop("stock_code").distinct()
    assert collect_tuples(families_df) == [("000000", 50_000)]


def test_partially_overlapping_large_baskets(spark):
    membership = np.random.default_rng(0).random((30, 10_000)) < 0.3
    invoices, codes = np.nonzero(membership)
    purchases_df = spark.createDataFrame(
        pa.table({"invoice": invoices, "code": codes})
    ).selectExpr(
        "string(invoice) AS invoice_number",
        "lpad(code, 5, '0') AS stock_code",
        "1 AS quantity",
    )
    baskets = Baskets.of(purchases_df)
    copurchases_df = products.top_copurchased_products(baskets, 3)
    actual_df = copurchases_df.selectExpr("int(stock_code)", "pos", "int(other_code)")

    expected, connected_products = [], set()
    incidence = membership.astype(np.float32)
    for product in np.flatnonzero(membership.any(axis=0)).tolist():
        pair_counts = incidence[membership[:, product]].sum(axis=0)
        pair_counts[product] = 0
        connected_products.update([product] * int(pair_counts.max() >= 12))
        for rank in (1, 2, 3):
            expected.append((product, rank, int(pair_counts.argmax())))
            pair_counts[pair_counts.argmax()] = 0
    assert sorted(collect_tuples(actual_df)) == expected
    families_df = products.product_families(baskets, min_shared=12).filter(
        "family_size > 1"
    )
    assert {int(row.stock_code) for row in families_df.collect()} == connected_products


def test_pairs_are_preaggregated_into_one_row_per_cell():
    encoded_baskets = [[int(code[1:]) for code in basket] for basket in BASKETS]
    (packed_batch,) = packed_pairs(
        iter([pa.record_batch({"numbers": encoded_baskets})]), lanes=3
    )
    assert len(packed_batch) == 6
    actual = []
    for cell in packed_batch.to_pylist():
        for left, right, count in zip(cell["left"], cell["right"], cell["times"]):
            assert (left % 3, right % 3) == (cell["low"], cell["high"])
            actual += [
                (pair, count) for pair in permutations([f"p{left:03}", f"p{right:03}"])
            ]
    assert sorted(actual) == sorted(PAIR_COUNTS.items())


def test_grouping_parallelism_scales_with_line_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    lines = [line(invoice=str(n // 4), code=str(n % 50)) for n in range(400)]
    assert (
        get_max_stage_tasks(
            spark, lambda: Baskets.of(create_purchases_df(spark, lines))
        )
        >= 40
    )


def test_top_k_merge_parallelism_scales_with_candidate_count(spark, monkeypatch):
    lines = [line(invoice=str(n // 10), code=str(n)) for n in range(100)]
    baskets = Baskets.of(create_purchases_df(spark, lines))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10 * baskets.lanes)
    assert (
        get_max_stage_tasks(
            spark, lambda: products.top_copurchased_products(baskets, 5)
        )
        >= 50
    )
