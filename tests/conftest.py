import os
from pathlib import Path

import pytest

from tabloom.session import build_session
from tests.odd_tables import write_edge_case_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Test jobs are too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def tables():
    """Return the sample data path. Set ``TEST_TABLES`` to select another subdirectory of ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_tables(tables, tmp_path_factory):
    """Return the path to a copy of the sample tables with edge cases injected.

    If ``TEST_TABLES`` is set, the selected tables are used unmodified.
    """
    if "TEST_TABLES" in os.environ:
        return tables
    output_dir = str(tmp_path_factory.mktemp("odd_tables"))
    write_edge_case_tables(tables, output_dir)
    return output_dir


@pytest.fixture
def like_a_cluster(spark):
    """Simulate large inputs by disabling partition coalescing and auto-broadcast, and using small Arrow batches."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
