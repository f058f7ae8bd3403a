"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from playtrail.operators.joins import BROADCAST_LIMIT_SETTING
from playtrail.session import build_session
from playtrail.sources.stage import Stage
from playtrail.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time, so tests cannot rely on UTC.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Denver",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Skip checksum files, since the tests write thousands of small files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["sf0.01", "odd"])
def sample_dir(data_root, request) -> str:
    """Run a test on the sample tables and, if available, on a variant with nulls and duplicate rows."""
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("the data folder has no odd tables")
    return str(data_root / request.param)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to force the join strategy used for very large tables."""
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once without."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse [1]")


@pytest.fixture
def stage(spark, tmp_path) -> Stage:
    return Stage(spark, tmp_path / "stage [1]")
