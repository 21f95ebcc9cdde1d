import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from orderly.session import local_session

    s = local_session(cores=4, shuffle_partitions=4, app="orderly-tests")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tables_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tables_mid(data_root):
    return os.path.join(data_root, "sf0.01")
