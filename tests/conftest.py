"""Shared pytest fixtures: Spark sessions, input tables and output directories."""

import os

import pytest

from ledgerpost import Settings
from ledgerpost.session import build_session
from ledgerpost.sinks.outputs import Outputs
from tests.awkward import generate_edge_case_rows
from tests.support import InputTables, account, invoice, statement

# Thresholds low enough that a few rows exercise the code paths for very large tables.
LARGE_SCALE_CONF = {
    "spark.ledgerpost.broadcastBytes": "0",
    "spark.ledgerpost.groupRows": "4",
    "spark.ledgerpost.fanOutRows": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

# Spark's default streaming checkpoint manager spawns a process per local file. This one is much faster locally.
CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
CHECKPOINT_MANAGER_PACKAGE = "org.apache.spark.sql.execution.streaming.checkpointing"

# Thousands of tiny Spark jobs do not benefit from aggressive JIT compilation.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that mimics a cluster: failed tasks are retried and workers cannot import the library."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_JVM_OPTIONS}",
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "2",
            CHECKPOINT_MANAGER_KEY: f"{CHECKPOINT_MANAGER_PACKAGE}.FileSystemBasedCheckpointFileManager",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Create a session that forces the large-table code paths and uses a time zone with daylight saving time."""
    session = spark.newSession()
    for key, value in (
        LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/New_York"}
    ).items():
        session.conf.set(key, value)
    return session


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def sample_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return InputTables(tmp_path_factory.mktemp("awkward")).add(
        **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return InputTables(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def tables(tmp_path):
    return InputTables(tmp_path / "in")


@pytest.fixture
def office(tables):
    """Populate the input tables with accounts that each owe 10. Accounts 9 and 10 can be mailed.

    Account 2 has no statement file, 3 has an unreadable file, 4 has no address and 5 is in another group.
    """
    return tables.add(
        accounts=[
            *map(account, (" 9", "10", " 2", " 3")),
            account(" 4", None),
            account(" 5", p_grp_code="ECOM"),
        ],
        inv_head=[*map(invoice, (" 9", "10", " 2", " 3", " 4", " 5"))],
        statement_files=[
            statement(9),
            statement(10, b""),
            statement(3, None),
            statement(4),
            statement(5),
        ],
    )


@pytest.fixture
def settings(tmp_path):
    return Settings(out_dir=str(tmp_path / "out"))


@pytest.fixture
def outputs(spark, settings):
    return Outputs.of(spark, settings)
