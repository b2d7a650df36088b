import pytest
from hypothesis import settings

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import create_df

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def labels_of(spark):
    return lambda rows: create_df(spark, "doc_id long, label int", list(rows))
