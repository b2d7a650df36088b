"""Tests for behaviour metrics and reports against hand-calculated results."""

from decimal import Decimal

import pytest

from tests.support import create_df, line, create_purchases_df, collect_tuples
from tillvoice.operators import metrics, reports
from tillvoice.schemas import BEHAVIOUR_METRICS, SCORED_REVIEW

# Customer ID -> (quantity and price of each purchase line, sentiment flag of each review).
EXAMPLE = {
    1: ([(2, "2.5"), (1, "10")], [True, True, False]),
    2: ([(3, "4"), (-1, "4")], [True]),
    3: ([(1, "8")], [False]),
    4: ([(5, "1")], []),
    5: ([(None, "3")], [True]),
    6: ([(1, "0.001")], [None]),
    7: ([(4, "5")], [True, True]),
    9: ([], [True]),
    None: ([(1, "99")], [True]),
}


@pytest.fixture(scope="module")
def inputs(spark):
    purchase_rows = [
        line(customer_id, *purchase)
        for customer_id, (purchases, _) in EXAMPLE.items()
        for purchase in purchases
    ]
    review_rows = [
        (customer_id, flag)
        for customer_id, (_, reviews) in EXAMPLE.items()
        for flag in reviews
    ]
    return create_purchases_df(spark, purchase_rows), create_df(
        spark, SCORED_REVIEW, review_rows
    )


def test_metrics_aggregate_all_purchase_review_pairs(inputs):
    assert sorted(collect_tuples(metrics.behaviour_metrics(*inputs))) == [
        (1, 45, 4, 6),
        (2, 8, 2, 2),
        (3, 8, 0, 1),
        (5, None, 1, 1),
        (6, Decimal("0.001"), 0, 1),
        (7, 40, 2, 2),
    ]


def test_uninflated_metrics_avoid_join_fan_out(inputs):
    assert sorted(collect_tuples(metrics.uninflated_metrics(*inputs)))[:2] == [
        (1, 15, 2, 3),
        (2, 8, 1, 1),
    ]


@pytest.mark.parametrize(
    ("metric", "leaders"),
    [("amount_spent", [1, 7, 2, 3, 6]), ("num_positive_reviews", [1, 2, 7, 5, 3])],
)
def test_top_customers_sorts_nulls_last_and_breaks_ties_by_id(inputs, metric, leaders):
    top_customers = reports.top_customers(metrics.behaviour_metrics(*inputs), metric)
    assert [row.customer_id for row in top_customers.collect()] == leaders


def test_correlation(inputs):
    (value,) = reports.correlation(metrics.behaviour_metrics(*inputs)).first()
    assert value == pytest.approx(0.766724, abs=1e-6)


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        [(1, 1)],
        [(None, 1), (2, 2)],
        [(1, 3), (2, 3)],
        [(Decimal("0.1"), n) for n in range(50)],
    ],
    ids=["no rows", "one row", "one complete row", "constant count", "constant spend"],
)
def test_undefined_correlation_is_null(spark, pairs):
    metrics_df = create_df(
        spark, BEHAVIOUR_METRICS, [(0, spend, 0, count) for spend, count in pairs]
    )
    assert collect_tuples(reports.correlation(metrics_df)) == [(None,)]


def test_diff_metrics_uses_null_safe_equality(spark):
    old_metrics = create_df(
        spark, BEHAVIOUR_METRICS, [(1, None, 1, 1), (2, None, 1, 1), (3, 5, 1, 1)]
    )
    new_metrics = create_df(
        spark, BEHAVIOUR_METRICS, [(1, None, 1, 1), (2, 0, 1, 1), (4, 5, 1, 1)]
    )
    changes = metrics.diff_metrics(old_metrics, new_metrics)[
        "customer_id", "change_type"
    ]
    assert dict(collect_tuples(changes)) == {2: "updated", 3: "deleted", 4: "inserted"}
