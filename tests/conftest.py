import os

import pytest

from lull.session import CHECKPOINT_DIR, build_session
from tests.brute_force.timers import Tables
from tests.made_up_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession with task retries and a time zone that has a DST transition in the test week."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Disable artifact isolation so the many test sessions can share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _written(tmp_path_factory, rows_by_table):
    folder = tmp_path_factory.mktemp("tables")
    write_tables(folder, rows_by_table)
    return Tables(folder)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Edge-case tables, including one hot id that exceeds the default event limit."""
    return _written(tmp_path_factory, generate_edge_case_rows(seed=1, flood=10_050))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return _written(tmp_path_factory, {})


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
