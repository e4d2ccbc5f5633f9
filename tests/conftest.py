import os

import pytest

from siteledger.session import local_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="siteledger-tests")


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
