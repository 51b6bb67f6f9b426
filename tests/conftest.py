import os
import tempfile

import pytest

from shelfwatch.session import build_session

TABLE_NAMES = ["watchlist", "watchlist_edits", "page_responses", "listing_snapshot",
               "product_catalog", "product_changes"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "shelfwatch-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shelfwatch-test-")
