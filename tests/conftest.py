"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidepool.config import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; deliberately no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="tidepool-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.getCheckpointDir().isPresent():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidepool-test-", dir="/tmp")
