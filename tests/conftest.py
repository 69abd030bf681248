"""Shared fixtures: one local Spark session and the stored tables.

TEST_DATA_DIR names the folder holding the stored table sets (sf0.001,
sf0.01, sf0.1 and the small odd set); it has no default.
"""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from eventide.session import build_session
    session = build_session(master="local[8]", app_name="eventide-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path) -> str:
    """A fresh folder for tables a test builds."""
    return str(tmp_path)
