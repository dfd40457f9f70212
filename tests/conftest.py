import os

import pytest

from ledgerline.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    return local_session(8, "ledgerline-tests")


@pytest.fixture(scope="session")
def small():
    """The smallest generated tables."""
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def medium():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return f"{DATA_ROOT}/odd"
