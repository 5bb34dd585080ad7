"""Shared test fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chartmill.session import build_session
from chartmill.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.support import as_if_large, changed_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "chartmill-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, so the optimizing JIT compiler (C2) never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                f"-Dderby.system.home={tmp_dir}"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(changed_setting(spark, key, value))


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Force a test to use the code paths for large datasets."""
    with as_if_large(spark):
        yield


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch database."""
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample extracts at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path to realistic extracts of about 1,000 patients."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write extracts consisting mostly of edge cases and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
