"""Shared fixtures: one local Spark session and the folder of lake tables.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and
sf0.1 table folders.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from litlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[4]", spark__sql__shuffle__partitions="8")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")
