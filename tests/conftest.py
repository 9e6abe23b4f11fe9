import tempfile

import pytest

from roomwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", app_name="roomwise-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roomwise-tests-"))
    yield session
    session.stop()
