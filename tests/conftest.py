import os
import tempfile

import pytest

from crease.session import checkpoint_root, local_session
from crease.sources.tables import load_tables


def data_dir(scale: str) -> str:
    """A folder of feed tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    checkpoint_root(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small(spark):
    return load_tables(spark, data_dir("sf0.01"))


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="crease-test-")
