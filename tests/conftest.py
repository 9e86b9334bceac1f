"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from loanlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="loanlens-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-test-checkpoints-"))
    yield session
    session.stop()
