import os
import sys
import tempfile

import pytest

from keelson.session import build_session

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="keelson-test-checkpoints-")
    warehouse = tempfile.mkdtemp(prefix="keelson-test-warehouse-")
    session = build_session(
        "keelson-tests", master="local[4]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g",
                    "spark.sql.warehouse.dir": warehouse, "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    """The small scale-factor folder used by most tests."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """Tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
