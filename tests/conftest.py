import os

import pytest

from ironbook.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("ironbook-tests", cores=4, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
