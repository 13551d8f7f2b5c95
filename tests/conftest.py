import os
import tempfile

import pytest

from salecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, extra={"spark.driver.memory": "6g"})
    conf = session.sparkContext.getConf()
    if not conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salecast-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="salecast-test-")
