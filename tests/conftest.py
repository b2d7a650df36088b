import pytest

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_INPUT_SETTINGS, get_data_dir, settings, start_session


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="folder of sample tables in TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(params=["small input", "large input"])
def either_plan(request, spark):
    """Run a test once with broadcast joins and once with the query plans used for large inputs."""
    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "large input" else {}
    ):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir(request):
    return get_data_dir(request.config.getoption("--sample", default="sf0.01"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(request.param)
