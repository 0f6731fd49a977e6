"""Shared fixtures: one local Spark session, and the sample data folders.

The folder holding the sample data (with ``sf0.001``, ``sf0.01``, ``sf0.1``
and the small ``odd`` copy full of NULLs and repeated keys) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from cancellens.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="cancellens-tests-")
    session = build_session(
        "cancellens-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample folder")
    return path
