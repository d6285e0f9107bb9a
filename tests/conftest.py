import os
import tempfile

import pytest

from tillwise.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables (``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillwise-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder below the session's checkpoint directory."""
    root = spark.conf.get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix="t-", dir=root)
