import os
import tempfile

import pytest

from tripmart.session import local_session


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tripmart-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(cores="*", shuffle_partitions=8, scratch=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_tiny():
    return data_root("sf0.001")
