"""Shared fixtures: one local Spark session, the test-table folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from gridframe.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gridframe-tests-")
    s = build_session(
        "local[*]", 8,
        **{"spark.checkpoint.dir": f"{scratch}/checkpoints",
           "spark.sql.warehouse.dir": f"{scratch}/warehouse",
           "spark.driver.memory": "6g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="gridframe-case-")
