import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from claimscope.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="claimscope-tests")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table stores."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_store(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_store(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
