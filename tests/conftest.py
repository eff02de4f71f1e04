"""Shared fixtures for Spark sessions and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quaymark.model.tables import Table
from quaymark.operators.skew import BROADCAST_BYTES, HOT_KEY_ROWS
from quaymark.session import start_session
from quaymark.sources.scratch import CHECKPOINT_SETTING
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables

JVM_OPTIONS = (
    "-Xms3g",
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "100",
        # The tests run thousands of tiny queries, so reduce the fixed overhead per query.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a non-UTC session with thresholds low enough to trigger salting and slicing on small tables."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "2000")
    session.conf.set(HOT_KEY_ROWS, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[Table, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def folder_of(tmp_path_factory) -> Callable[[Mapping[Table, Sequence[dict]]], str]:
    """Return a function that writes tables to a new directory. Omitted dimensions get one default row; other omitted tables are empty."""
    return lambda rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )
