"""Shared fixtures: one local session and the landing folders under test."""

from __future__ import annotations

import tempfile

import pytest

from compare import data_dir
from dimloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="dimloom-test-")
    session = build_session("local[8]", "dimloom-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")
