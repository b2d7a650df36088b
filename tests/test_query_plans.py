"""Tests for the physical plan properties that let queries scale to large inputs."""

import re

import pytest

from tests.support import LARGE_INPUT_SETTINGS, settings
from tillvoice.queries import catalog

QUERIES = catalog()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name: str) -> str:
        with settings(
            spark, {**LARGE_INPUT_SETTINGS, "spark.sql.maxMetadataStringLength": "999"}
        ):
            QUERIES[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_metrics_aggregate_before_join_and_prune_columns(plan_of):
    plan = plan_of("top_customers_by_spend")
    post_join_plan, pre_join_plan = plan.split("SortMergeJoin")
    assert (
        "TakeOrderedAndProject" in post_join_plan and "Aggregate" not in post_join_plan
    )
    assert (
        pre_join_plan.count("functions=[partial_")
        == pre_join_plan.count("Exchange")
        == 2
    )
    assert "IsNotNull(customer_id)" in plan and "IsNotNull(cid)" in plan
    assert get_scanned_columns(plan) == {"customer_id", "quantity", "unit_price", "cid"}


@pytest.mark.parametrize("name", ["join_coverage_audit", "cohort_retention"])
def test_review_counts_prune_text_column(plan_of, name):
    assert "review_str" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["top_customers_by_country", "review_keywords", "review_csv_scan"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["spend_rank_inflation", "customer_rfm_scores", "spend_decile_reviews"]
)
def test_global_ranks_use_range_partitioned_windows(plan_of, name):
    partition_keys = re.findall(r"windowspecdefinition\((\w+)", plan_of(name))
    assert partition_keys and set(partition_keys) == {"_range"}


@pytest.mark.parametrize(
    "name",
    ["review_terms", "hashed_term_frequency", "tfidf_features", "lexicon_sentiment"],
)
def test_text_is_tokenized_once_in_jvm_without_keyed_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("split(") == 1
    assert not re.search("hashpartitioning|Join|EvalPython", plan)
