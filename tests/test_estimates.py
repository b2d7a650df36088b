"""Tests that approximate queries match exact results within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    line,
    create_purchases_df,
    run_duckdb_query,
    collect_tuples,
)
from tillvoice.operators import estimates as operators
from tillvoice.operators.neighbours import nearest_by_cosine
from tillvoice.queries import estimates, shared_sql
from tillvoice.queries.text import CUSTOMER_TEXT_PROFILE_SQL


def test_approx_active_customers(spark, any_dir):
    exact_rows = run_duckdb_query(
        any_dir,
        """
        WITH dated AS (
            SELECT invoice_date::DATE AS day, customer_id FROM user_purchase
            WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL)
        SELECT 'day', day, count(*), count(DISTINCT customer_id) FROM dated GROUP BY 2
        UNION ALL
        SELECT 'month', date_trunc('month', day)::DATE, count(*), count(DISTINCT customer_id)
        FROM dated GROUP BY 2
        UNION ALL
        SELECT 'all', NULL, count(*), count(DISTINCT customer_id) FROM dated""",
    )
    rows = collect_tuples(estimates.approx_active_customers(spark, any_dir))
    estimated_counts = {row[:3]: row[3] for row in rows}
    assert len(rows) == len(exact_rows)
    for *period_key, exact_count in exact_rows:
        assert estimated_counts[tuple(period_key)] == pytest.approx(
            exact_count, rel=0.05, abs=2
        )


def test_spend_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    exact_rows = run_duckdb_query(
        any_dir,
        f"""
        WITH {shared_sql.PURCHASE_LINES_CTE}
        SELECT country, list(spend ORDER BY spend)
        FROM (SELECT country, customer_id, sum(amount) AS spend FROM lines GROUP BY ALL)
        WHERE customer_id IS NOT NULL AND spend IS NOT NULL GROUP BY country""",
    )
    rows = collect_tuples(estimates.approx_spend_quantiles(spark, any_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 6 * len(exact_rows)
    for country, percentile, count, estimate in rows:
        spends = dict(exact_rows)[country]
        ranks = [
            rank for rank, spend in enumerate(spends, start=1) if spend == estimate
        ]
        assert count == len(spends)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.01 * count + 1
        )


def test_spend_quantiles_are_exact_beyond_double_precision(spark):
    large_purchase = line(quantity=2**31 - 1, price="99999.999")
    rows = operators.spend_quantiles(
        create_purchases_df(spark, [large_purchase])
    ).collect()
    assert {row.est_spend for row in rows} == {
        large_purchase["quantity"] * large_purchase["unit_price"]
    }


def assert_frequent_words(rows: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    reported_words = {word for word, _, _ in rows}
    assert len(reported_words) == len(rows)
    assert reported_words >= {
        word for word, count in exact_counts.items() if count >= 0.002 * total
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert exact_counts[word] >= 0.001 * total
        assert abs(estimate - exact_counts[word]) <= 0.0005 * total


def test_approx_frequent_terms(spark, any_dir, either_plan):
    statement = (
        f"WITH {shared_sql.tokens()} SELECT term, count(*) FROM terms GROUP BY term"
    )
    exact_counts = {
        word: count for word, count in run_duckdb_query(any_dir, statement) if word
    }
    assert_frequent_words(
        collect_tuples(estimates.approx_frequent_terms(spark, any_dir)), exact_counts
    )


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    rank = F.floor(F.exp(F.rand(seed=1) * 16))
    reviews = spark.range(600_000, numPartitions=2).select(
        rank.cast("string").alias("review_str")
    )
    exact_counts = dict(collect_tuples(reviews.groupBy("review_str").count()))
    assert len(exact_counts) > 100_000
    assert_frequent_words(
        collect_tuples(operators.frequent_words(reviews)), exact_counts
    )


def assert_join_size(
    rows: list[tuple], line_counts: dict[int, int], review_counts: dict[int, int]
) -> None:
    exact_join_size = sum(
        count * review_counts.get(customer_id, 0)
        for customer_id, count in line_counts.items()
    )
    error_scale = np.linalg.norm([*line_counts.values()]) * np.linalg.norm(
        [*review_counts.values()]
    )
    num_shared_keys = len(line_counts.keys() & review_counts)
    assert len(rows) == 4
    assert dict(rows) == {
        "buyers": pytest.approx(len(line_counts), rel=0.05),
        "reviewers": pytest.approx(len(review_counts), rel=0.05),
        "shared": pytest.approx(
            num_shared_keys, abs=0.05 * (len(line_counts) + len(review_counts))
        ),
        "pairs": pytest.approx(exact_join_size, abs=0.05 * error_scale),
    }


def test_approx_join_size(spark, any_dir, either_plan):
    statement = "SELECT {key}, count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY 1"
    exact_counts = [
        dict(run_duckdb_query(any_dir, statement.format(key=join_key, table=table)))
        for table, join_key in [
            ("user_purchase", "customer_id"),
            ("movie_review", "cid"),
        ]
    ]
    assert_join_size(
        collect_tuples(estimates.approx_join_size(spark, any_dir)), *exact_counts
    )


def test_join_size_with_more_customers_than_sketch_counters(spark):
    purchases = spark.range(600_000).select(
        (F.col("id") % 300_000).alias("customer_id")
    )
    reviews = spark.range(200_000, 450_000).toDF("cid")
    assert_join_size(
        collect_tuples(operators.join_size(purchases, reviews)),
        dict.fromkeys(range(300_000), 2),
        dict.fromkeys(range(200_000, 450_000), 1),
    )


def test_approx_similar_customers(spark, any_dir):
    profiles = defaultdict(lambda: np.zeros(20))
    for customer_id, bucket, _, weight in run_duckdb_query(
        any_dir, CUSTOMER_TEXT_PROFILE_SQL
    ):
        profiles[customer_id][bucket] = weight
    assert_near_neighbours(
        collect_tuples(estimates.approx_similar_customers(spark, any_dir)), profiles
    )


@pytest.mark.parametrize("count", [1, 2, 6, 257, 4000])
def test_nearest_neighbours_across_blocks_with_duplicate_vectors(spark, count):
    vectors = np.random.default_rng(count).poisson(1.5, size=(count, 20)).astype(float)
    vectors[: count // 3] = vectors[0]
    points = {**dict(enumerate(vectors)), -1: np.zeros(20)}
    vectors_df = create_df(spark, "id long, vector array<double>", list(points.items()))
    assert_near_neighbours(
        collect_tuples(nearest_by_cosine(vectors_df, 5, block_size=256)), points
    )


def assert_near_neighbours(rows: list[tuple], points: dict[int, np.ndarray]) -> None:
    unit_vectors = {
        point_id: point / np.linalg.norm(point)
        for point_id, point in points.items()
        if point.any()
    }
    k = min(5, len(unit_vectors) - 1)
    matrix = np.array([*unit_vectors.values()])
    neighbours = defaultdict(list)
    for point_id, _, neighbour_id, similarity in sorted(rows):
        assert similarity == pytest.approx(
            unit_vectors[point_id] @ unit_vectors[neighbour_id], abs=1e-12
        )
        neighbours[point_id].append((-similarity, neighbour_id))

    hits = 0
    for point_id, unit_vector in unit_vectors.items():
        assert neighbours[point_id] == sorted(neighbours[point_id])
        assert (
            len({neighbour_id for _, neighbour_id in neighbours[point_id]} - {point_id})
            == len(neighbours[point_id])
            == k
        )
        kth_similarity = np.sort(matrix @ unit_vector)[-1 - k]
        hits += sum(
            -neg_similarity >= kth_similarity - 0.01
            for neg_similarity, _ in neighbours[point_id]
        )
    assert hits >= 0.9 * len(rows)
