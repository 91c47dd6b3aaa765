import os
from pathlib import Path

import pytest
from tests import datasets

DATA_FOLDERS = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic sample tables with roughly 10,000 rows each."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables: nulls, duplicates, ties, skewed keys and special characters."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an empty version of every table."""
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=DATA_FOLDERS)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
