import os
import tempfile

import pytest

from eventlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventlens-tests-")
    session = build_session(
        "eventlens-tests", master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest scale."""
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    """Small tables with nulls, repeated rows and repeated keys."""
    return f"{data_root()}/odd"
