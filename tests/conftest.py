import os

import hypothesis
import pytest

from hitmill.session import build_session
from tests.odd_warehouse import write_edge_case_warehouse
from tests.support import LARGE_SCALE_PLAN_SETTINGS, spark_settings

hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample warehouse path."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small warehouse with edge-case values and skewed keys, and return its path."""
    return write_edge_case_warehouse(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, sample_dir):
    """Parametrize a test over the edge-case warehouse and a realistic sample warehouse."""
    return odd_dir if request.param == "odd" else sample_dir(0.01)


@pytest.fixture
def large_scale_plans(spark):
    """Force small test tables to use the query plans chosen for large tables."""
    with spark_settings(spark, LARGE_SCALE_PLAN_SETTINGS):
        yield
