"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest

from ledgermart import Ledger, Warehouse
from ledgermart.session import overridden, start_session
from tests.awkward_extracts import write_edge_case_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to verify that results do not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def smallest_extracts() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_extracts() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_extracts(spark, tmp_path_factory) -> str:
    extracts_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_extracts(spark, extracts_dir)
    return extracts_dir


@pytest.fixture(scope="session")
def awkward_ledger(spark, awkward_extracts) -> Ledger:
    return Ledger.from_extracts(spark, awkward_extracts)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:

        def apply_overrides(settings: dict[str, str]) -> None:
            for name, value in settings.items():
                stack.enter_context(overridden(spark, name, value))

        yield apply_overrides


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
