"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from marketscope.session import checkpoint_dir, local_session

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = local_session(8, 8, extra={"spark.sql.warehouse.dir": str(warehouse)})
    if not checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA_DIR / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA_DIR / "odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(DATA_DIR / "sf0.001")
