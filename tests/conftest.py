"""Shared fixtures: one local Spark session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from bookwise.session import local_session

    work = tempfile.mkdtemp(prefix="bookwise-test-")
    session = local_session(cores=4, shuffle_partitions=4, checkpoint_dir=work)
    yield session
    session.stop()
