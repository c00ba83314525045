import os
import tempfile

import pytest

from gigloom.session import OUTPUT_DIR_KEY, build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app="gigloom-tests")
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="gigloom-tests-")
    session.conf.set(OUTPUT_DIR_KEY, scratch)
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
