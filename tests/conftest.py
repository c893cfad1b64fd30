import os
import tempfile

import pytest

from eventide.session import build_session


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventide-tests-")
    session = build_session(master="local[4]", app_name="eventide-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(tables_root(), "odd")
