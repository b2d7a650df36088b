"""Tests that every query with a reference SQL statement returns exactly the same result."""

import inspect

import pytest

from tests.support import LARGE_INPUT_SETTINGS, assert_equals_sql, settings
from tillvoice.queries import catalog

QUERIES = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, any_dir, name):
    assert_equals_sql(QUERIES[name](spark, any_dir), any_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "purchase_csv_load",
        "reviewed_purchase_lines",
        "review_keywords",
        "product_buyer_sentiment",
        "purchase_delivery_upsert",
        "metrics_incremental_merge",
        "metrics_snapshot_changes",
    ],
)
def test_salted_joins_match_reference_sql(spark, awkward_dir, name):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_equals_sql(
            QUERIES[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
        )


def test_every_query_has_docstring_and_standard_signature():
    for query in QUERIES.values():
        assert query.__doc__
        assert list(inspect.signature(query).parameters) == ["spark", "data_dir"]
