import os
import tempfile

import pytest

from churnscope.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 must be given; no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnscope-tests-")
    session = build_session(
        master="local[4]",
        app_name="churnscope-tests",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": scratch + "/shared",
            "spark.sql.warehouse.dir": scratch + "/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="churnscope-out-")
