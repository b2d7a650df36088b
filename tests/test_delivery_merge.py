"""Tests that delivery merges are order-independent, idempotent and recover from interruptions."""

from datetime import date

import pytest

from tests.support import (
    Interrupted,
    collect_multiset,
    fail_once,
    create_df,
    line,
    create_purchases_df,
    collect_tuples,
)
from tillvoice.plans import publish
from tillvoice.plans.delivery_merge import MetricsStore, PurchaseStore, merge_deliveries
from tillvoice.schemas import PURCHASE_DELIVERY, SCORED_REVIEW
from tillvoice.sources.warehouse import Namespace

INITIAL_PURCHASES = [
    line(1, 1, invoice="a"),
    line(1, 2, invoice="a"),
    line(2, 4, invoice="b"),
    line(1, 8, invoice=None),
]
DELIVERIES = {
    1: [line(1, 16, invoice="a"), line(1, 32, invoice=None), line(4, 1, invoice="c")],
    2: [line(3, 64, invoice="b"), line(3, 64, invoice="b"), line(1, 32, invoice=None)],
    3: [line(1, 100, invoice="a"), line(None, 1, invoice="c")],
}
DELIVERY_ORDERINGS = [[[1, 2, 3]], [[1], [2], [2], [3]], [[3], [1, 2], [1]]]

# Customer 2's only invoice is reassigned to customer 3. Customer 4's only invoice is inserted,
# then overwritten with a null customer ID.
EXPECTED_METRICS = [(1, 172, 4, 4), (3, 128, 2, 2)]


def deliveries(spark, days):
    rows = [
        {**row, "ds": date(2023, 1, day)} for day in days for row in DELIVERIES[day]
    ]
    return create_df(spark, PURCHASE_DELIVERY, rows)


@pytest.fixture
def metrics_store(spark, tmp_path):
    store = MetricsStore(spark, str(tmp_path))
    reviews = create_df(
        spark, SCORED_REVIEW, [(customer_id, True) for customer_id in (1, 2, 3, 4)]
    )
    store.load(create_purchases_df(spark, INITIAL_PURCHASES), reviews)
    return store


@pytest.mark.parametrize("runs", DELIVERY_ORDERINGS)
def test_purchase_merge_is_order_independent_and_idempotent(spark, tmp_path, runs):
    store = PurchaseStore(spark, str(tmp_path))
    store.load(create_purchases_df(spark, INITIAL_PURCHASES))
    for days in runs:
        store.merge(deliveries(spark, days))
    assert collect_multiset(
        store.read().selectExpr("invoice_number", "quantity", "day(ds)")
    ) == {
        ("a", 100, 3): 1,
        ("b", 64, 2): 2,
        ("c", 1, 3): 1,
        (None, 8, None): 1,
        (None, 32, 1): 1,
        (None, 32, 2): 1,
    }


@pytest.mark.parametrize("runs", DELIVERY_ORDERINGS)
def test_metrics_merge_is_order_independent_and_idempotent(spark, metrics_store, runs):
    assert sorted(collect_tuples(metrics_store.read())) == [(1, 11, 3, 3), (2, 4, 1, 1)]
    for days in runs:
        metrics_store.merge(deliveries(spark, days))
    assert sorted(collect_tuples(metrics_store.read())) == EXPECTED_METRICS


@pytest.mark.parametrize("stops_at", ["ledger", "totals", "table"])
@pytest.mark.parametrize(
    "next_runs", [[[1, 2], [3]], [[1, 2, 3]]], ids=["repeated", "overtaken"]
)
def test_next_run_recovers_from_interrupted_merge(
    spark, metrics_store, stops_at, next_runs
):
    fail_once(getattr(metrics_store, stops_at), "upsert")
    with pytest.raises(Interrupted):
        metrics_store.merge(deliveries(spark, [1, 2]))
    for days in next_runs:
        metrics_store.merge(deliveries(spark, days))
    assert sorted(collect_tuples(metrics_store.read())) == EXPECTED_METRICS


def test_merge_writes_only_affected_customers(spark, metrics_store, tmp_path):
    metrics_store.merge(deliveries(spark, [3]))
    (changes_path,) = tmp_path.glob("metrics/*-changes")
    assert collect_tuples(
        spark.read.parquet(str(changes_path)).select("customer_id")
    ) == [(1,)]


def test_reports_reflect_merges_across_sessions_until_full_refresh(
    spark, tmp_path, either_plan
):
    def create_namespace(suffix: str) -> Namespace:
        return Namespace(spark, "spark_catalog", tmp_path.name + suffix).create(
            str(tmp_path / "db")
        )

    def merge_and_read_top_spend(days: list[int], namespace: Namespace) -> list[tuple]:
        merge_deliveries(deliveries(spark, days), str(tmp_path / "store"), namespace)
        return collect_tuples(namespace.read(publish.TOP_SPEND_VIEW))

    first_namespace = create_namespace("first")
    first_namespace.overwrite(
        publish.REVIEW_TABLE, create_df(spark, SCORED_REVIEW, [(1, True), (3, True)])
    )
    first_namespace.overwrite(
        publish.PURCHASE_TABLE, create_purchases_df(spark, INITIAL_PURCHASES)
    )
    assert merge_and_read_top_spend([1], first_namespace) == [(1, 56)]

    second_namespace = create_namespace("second")
    assert merge_and_read_top_spend([2, 3], second_namespace) == [(1, 172), (3, 128)]
    assert second_namespace.read(publish.PURCHASE_TABLE).count() == 7

    second_namespace.overwrite(
        publish.PURCHASE_TABLE, create_purchases_df(spark, [line(3, 5, invoice="z")])
    )
    assert merge_and_read_top_spend([3], second_namespace) == [(1, 100), (3, 5)]
