import os
import tempfile

import pytest

from tidewatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="tidewatch-tests",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.tidewatch.model": "made-up-model"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
