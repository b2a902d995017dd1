import os
import tempfile

import pytest

from pressmetrics.session import get_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-checkpoint-", dir="/tmp")
    session = get_session("pressmetrics-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoint,
    })
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")
