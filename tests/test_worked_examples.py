"""Tests against hand-calculated results for a small dataset with ties, nulls and boundary values."""

from datetime import date, datetime
from math import log, sqrt

import pytest

from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, line, collect_tuples
from tillvoice.plans.backfill import month_ends
from tillvoice.queries import catalog

QUERIES = catalog()
LEXICON = [("good", 1), ("bad", -1)]

# Customers 1, 2 and 3 spend 15, 15 and 40. Customer 4 has a null price and date; 5 has no reviews.
SAMPLE_TABLES = {
    "user_purchase": [
        line(1, 2, "5", "2022-01-31 23:59", "1", "A", country="X"),
        line(1, 2, "5", "2022-01-31 23:59", "1", "A", country="X"),
        line(1, -1, "5", "2022-02-06 10:00", "C2", "A", country="X"),
        line(2, 3, "5", "2022-02-07 00:00", "3", "A", country="X"),
        line(2, 1, None, "2022-04-01 00:00", "4", "B", country=None),
        line(3, 1, "40", "2022-02-01 00:00", "5", "B", country="X"),
        line(4, 1, None, None, None, "a", country="x"),
        line(None, 1, "7", "2022-02-01 08:00", "6", "A", country="X"),
        line(5, 1, "1", "2023-01-01 00:00", "7", "C", country=" "),
    ],
    "purchase_delivery": [
        line(1, 1, "4", invoice="1", ds=date(2023, 1, 1)),
        line(6, 2, "3", invoice="9", ds=date(2023, 1, 1)),
        line(6, 1, "1", invoice=None, ds=date(2023, 1, 1)),
        line(6, 1, None, invoice="9", ds=date(2023, 1, 2)),
    ],
    "movie_review": [
        (0, 1, "good good film"),
        (1, 1, "good bad"),
        (2, 1, None),
        (3, 2, "The BAD film"),
        (4, 3, "good"),
        (5, 4, ""),
        (6, 9, "good,"),
        (7, None, "the"),
    ],
    "review_label": [
        (review_id, "rater", vote)
        for review_id, votes in enumerate(
            [[True, True, False], [True, False], [True], [False, None]]
        )
        for vote in votes
    ],
    "sentiment_term": LEXICON,
}

EXPECTED = {
    "cohort_retention": [
        (date(2022, 1, 1), True, 0, 1, 1, 1.0),
        (date(2022, 2, 1), True, 0, 2, 2, 1.0),
        (date(2022, 2, 1), True, 2, 1, 2, 0.5),
        (date(2023, 1, 1), False, 0, 1, 1, 1.0),
    ],
    "customer_rfm_scores": [
        (1, 329, 2, 15, 2, 2, 1),
        (2, 275, 2, 15, 4, 2, 1),
        (3, 334, 1, 40, 1, 1, 4),
    ],
    "spend_decile_reviews": [
        (1, 1, 40, 1, 1, 1),
        (3, 1, 15, 1, 3, 1),
        (6, 1, 15, 1, 1, 0),
        (8, 1, 1, 0, 0, 0),
    ],
    "metric_correlation_matrix": [
        ("lines", "positives", 3, 0.0, 0.0),
        ("lines", "reviews", 3, sqrt(3) / 2, sqrt(3) / 2),
        ("lines", "spend", 3, -sqrt(3) / 2, -sqrt(3) / 2),
        ("positives", "reviews", 3, 0.5, 0.5),
        ("positives", "spend", 3, 0.5, 0.5),
        ("reviews", "spend", 3, -0.5, -0.5),
    ],
    "spend_rank_inflation": [
        (1, 15, 45, 2, 1, 1),
        (2, 15, 15, 2, 3, -1),
        (3, 40, 40, 1, 2, -1),
    ],
    "join_coverage_audit": [
        ("both", 4, 7, 6, 70, 13),
        ("purchases_only", 1, 1, 0, 1, 0),
        ("reviews_only", 1, 0, 1, 0, 0),
        ("no_id", 0, 1, 1, 7, 0),
    ],
    "daily_country_revenue": [
        ("X", date(2022, 1, 31), 20, 0, 1, 20),
        ("X", date(2022, 2, 1), 47, 0, 1, 67),
        ("X", date(2022, 2, 6), -5, -5, 1, 62),
        ("X", date(2022, 2, 7), 15, 0, 1, 57),
        (None, date(2022, 4, 1), 0, 0, 1, 0),
        (" ", date(2023, 1, 1), 1, 0, 1, 1),
    ],
    "top_customers_by_country": [
        ("X", 1, 3, 40, 1),
        ("X", 2, 1, 15, 3),
        ("X", 3, 2, 15, 1),
        (None, 1, 2, None, 1),
        ("x", 1, 4, None, 1),
        (" ", 1, 5, 1, 0),
    ],
    "delivery_reconciliation": [
        (date(2023, 1, 1), 1, 1, 3, 1, -9),
        (date(2023, 1, 2), 0, 1, 1, 0, -6),
    ],
    "sentiment_term_weights": [
        ("good", 2, 0, log(15 / 6)),
        ("film", 1, 1, log(10 / 12)),
        ("bad", 0, 1, log(5 / 12)),
    ],
    "review_keywords": [
        (0, 1, "good", 2 * log(7 / 4)),
        (0, 2, "film", log(7 / 3)),
        (1, 1, "bad", log(7 / 3)),
        (1, 2, "good", log(7 / 4)),
        (3, 1, "bad", log(7 / 3)),
        (3, 2, "film", log(7 / 3)),
        (4, 1, "good", log(7 / 4)),
        (6, 1, "good,", log(7 / 2)),
    ],
    "product_buyer_sentiment": [
        ("A", 2, 2, 4, 1, 0.25),
        ("B", 2, 2, 2, 1, 0.5),
        ("a", 1, 1, 1, 0, 0.0),
        ("C", 1, 0, 0, 0, None),
    ],
    "purchase_column_profile": [
        ("invoice_number", 9, 1, 7, 2, 0, 2),
        ("stock_code", 9, 0, 4, 5, 0, 1),
        ("detail", 9, 9, 0, 0, 0, 0),
        ("quantity", 9, 0, 4, 5, None, None),
        ("invoice_date", 9, 1, 7, 2, None, None),
        ("unit_price", 9, 2, 4, 4, None, None),
        ("customer_id", 9, 1, 5, 3, None, None),
        ("country", 9, 1, 3, 6, 1, 1),
    ],
    "reviewed_purchase_lines": [
        ("1", "A", 1, 10, 3, 2),
        ("1", "A", 1, 10, 3, 2),
        ("C2", "A", 1, -5, 3, 2),
        ("3", "A", 2, 15, 1, 1),
        ("4", "B", 2, None, 1, 1),
        ("5", "B", 3, 40, 1, 1),
        (None, "a", 4, None, 1, 0),
    ],
    "metrics_backfill": [
        (date(2022, 1, 31), 1, 60, 4, 6),
        *[
            (ds, *row)
            for ds in month_ends(2022)[1:]
            for row in [(1, 45, 6, 9), (3, 40, 1, 1)]
        ],
        *[(ds, 2, 15, 1, 1) for ds in (date(2022, 2, 28), date(2022, 3, 31))],
        *[(ds, 2, 15, 2, 2) for ds in month_ends(2022)[3:]],
    ],
    "connector_publish": [
        (1, 3, 15, 0, datetime(2022, 2, 6, 10), 3, 2),
        (2, 2, 15, 0, datetime(2022, 4, 1, 0), 1, 1),
        (3, 1, 40, 0, datetime(2022, 2, 1, 0), 1, 1),
        (4, 1, 0, 0, None, 1, 0),
        (5, 1, 1, 0, datetime(2023, 1, 1, 0), 0, 0),
        (9, 0, 0, 0, None, 1, 1),
        (None, 1, 7, 0, datetime(2022, 2, 1, 8), 1, 1),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop_dir, name):
    assert_same_rows(collect_tuples(QUERIES[name](spark, shop_dir)), EXPECTED[name])


def test_spearman_is_robust_to_outlier_and_constant_metric_has_no_correlation(
    spark, tmp_path
):
    tables = {
        "user_purchase": [line(1, price="1"), line(2, price="2"), line(3, price="100")],
        "movie_review": [
            (n, customer_id, None) for n, customer_id in enumerate([1, 2, 2, 3, 3, 3])
        ],
    }
    matrix = QUERIES["metric_correlation_matrix"](spark, write_tables(tmp_path, tables))
    expected = [("reviews", "spend", 3, 99 / sqrt(2 * (10_005 - 103**2 / 3)), 1.0)]
    assert_same_rows(
        collect_tuples(matrix.dropna(how="all", subset=["pearson", "spearman"])),
        expected,
    )


def test_top_customers_breaks_ties_by_lowest_customer_id(spark, tmp_path):
    prices = [None, "1", "1", "2", "3", "4", "5"]
    tables = {"user_purchase": [line(n, price=price) for n, price in enumerate(prices)]}
    top_customers = QUERIES["top_customers_by_country"](
        spark, write_tables(tmp_path, tables)
    )
    assert sorted(collect_tuples(top_customers["pos", "customer_id"])) == [
        (1, 6),
        (2, 5),
        (3, 4),
        (4, 3),
        (5, 1),
    ]


def test_hash_collisions_occur_only_at_smallest_bucket_count(spark, tmp_path):
    # With 20 buckets, "good" and "hero" hash to bucket 8 and "bad" to bucket 16.
    texts = ["good bad the", "GOOD hero ", "", None]
    tables = {"movie_review": [(n, 1, text) for n, text in enumerate(texts)]}
    audit = QUERIES["hash_collision_audit"](spark, write_tables(tmp_path, tables))
    assert sorted(collect_tuples(audit)) == [
        (20, 3, 2, 2, 2),
        (1024, 3, 3, 0, 1),
        (262144, 3, 3, 0, 1),
    ]
