import os
from pathlib import Path

import pytest

from tests.support import golden, sessions
from tests.support.odd_data import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    return sessions.local_session()


@pytest.fixture(scope="session")
def large_spark(spark):
    return sessions.large_scale_session(spark)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample data, which covers three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("golden"), **golden.tables())
