"""Shared fixtures for the Spark session and test data directories."""

import pytest

from coverlake.session import build_session
from coverlake.sources.lake import Lake
from tests.odd_export import EDGE_CASE_TABLES
from tests.support import data_dir, write_export

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "coverlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Ho_Chi_Minh",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def exports(tmp_path_factory):
    """Return the generated, edge-case and empty export directories, keyed by name."""
    return {
        "generated": data_dir("sf0.001"),
        "odd": write_export(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES),
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }
