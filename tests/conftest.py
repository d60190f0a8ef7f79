"""Shared fixtures: one local Spark session and the folders of landed tables.

``TEST_DATA_DIR`` names the folder that holds the landed data sets
``sf0.001``, ``sf0.01`` and ``sf0.1`` and the small ``odd`` set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from areastat.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A fresh scratch folder serves as the shared folder in tests; on a
    # cluster the session already names one in spark.checkpoint.dir.
    scratch = tempfile.mkdtemp(prefix="run-areastat-tests-", dir="/tmp")
    session = build_session(
        master="local[8]", app_name="areastat-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.ui.showConsoleProgress": "false",
               "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    """The smallest landed data set."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return f"{data_root}/odd"
