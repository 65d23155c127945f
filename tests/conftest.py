"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable ``TEST_DATA_DIR``; tests that read data skip without it.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from omnisales.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(
        cores=8, shuffle_partitions=8, app="omnisales-tests",
        checkpoint_dir=tempfile.mkdtemp(prefix="omnisales-test-ckpt-"),
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row data folder")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="omnisales-test-")
