import os
import tempfile

import pytest

from clickwise.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="clickwise-test-ckpt-")
    session = build_session(
        master="local[4]",
        app_name="clickwise-tests",
        shuffle_partitions=8,
        checkpoint_dir=checkpoints,
        extra_conf={
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="clickwise-test-wh-"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
