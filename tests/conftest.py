import os

import pytest

from sparkrec.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("sparkrec-tests", cores="4")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")
