"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys

import importlib

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
build_session = importlib.import_module("hydroflux.session").build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hydroflux-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
